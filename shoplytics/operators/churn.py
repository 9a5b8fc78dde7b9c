"""90-day churn: who stopped buying, and how churn splits by attribute.

A *valid purchase* is an order item created inside ``[start, end]`` (both
inclusive, zone-less) whose status is present and not excluded. A buyer's
idleness is the number of completed 24-hour days from their latest valid
purchase to ``as_of`` (by default ``end``); a buyer idle more than ``days``
days is labelled ``churn``, otherwise ``normal``.

Churn rates come in two families:

* customer rates count labelled *users rows* (repeated rows count each time);
* item rates count labelled *order items* of the buyers, with no date or
  status filter on the items, enriched with product attributes.

Scale notes: every per-user step starts with a grouped aggregate, whose map
side partial aggregation collapses hot users (such as a guest checkout account
holding a large share of all items) before anything is shuffled. The item
reports never materialise the item-level join: items are first counted per
(user, product, price band), so the joins with labels and products touch at
most one row per such combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.expressions import (
    EXCLUDED_STATUSES, band, fraction_half_up, not_excluded, ts_literal, valid_purchase,
    whole_days,
)
from shoplytics.operators import ranking
from shoplytics.sources.store import materialise

START = "2023-01-01 00:00:00"
END = "2023-12-31 00:00:00"
CHURN_DAYS = 90
THRESHOLDS = (30, 60, 90, 120, 180, 270)

AGE_EDGES = (15, 24, 64)
AGE_LABELS = ("children", "youth", "adult")
AGE_DEFAULT = "senior"

PRICE_EDGES = (100, 300, 700)
PRICE_LABELS = ("0-100$", "101-300$", "301-700$")
PRICE_DEFAULT = "701-1000$"

ITEM_COLUMNS = ["id", "order_id", "user_id", "product_id", "inventory_item_id",
                "status", "created_at", "shipped_at", "delivered_at",
                "returned_at", "sale_price"]
USER_COLUMNS = ["id", "first_name", "last_name", "email", "age", "gender",
                "state", "street_address", "postal_code", "city", "country",
                "latitude", "longitude", "traffic_source", "created_at"]
RATE_COLUMNS = ["number_all", "number_churn", "churn_perc"]


def age_group(age: Column) -> Column:
    """children (<=15), youth (<=24), adult (<=64), else senior; NULL is senior."""
    return band(age, AGE_EDGES, AGE_LABELS, AGE_DEFAULT)


def price_group(price: Column) -> Column:
    """Sale price band with inclusive upper edges; NULL falls in the top band."""
    return band(price, PRICE_EDGES, PRICE_LABELS, PRICE_DEFAULT)


def valid_purchases(items: DataFrame, start=START, end=END,
                    excluded=EXCLUDED_STATUSES) -> DataFrame:
    return items.filter(valid_purchase(start, end, excluded=excluded))


def last_purchase(items: DataFrame, start=START, end=END, as_of=None,
                  excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``user_id, latest_date, days_idle`` for every buyer with a valid purchase."""
    as_of_ts = ts_literal(as_of if as_of is not None else end)
    latest = (valid_purchases(items.select("user_id", "created_at", "status"),
                              start, end, excluded)
              .groupBy("user_id")
              .agg(F.max("created_at").alias("latest_date")))
    return latest.withColumn("days_idle", whole_days(F.col("latest_date"), as_of_ts))


def churn_labels(last: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Adds ``cus_category``: 'churn' when idle more than ``days`` days."""
    return last.withColumn(
        "cus_category",
        F.when(F.col("days_idle") > F.lit(days), "churn").otherwise("normal"))


def buyer_labels(items: DataFrame, start=START, end=END, as_of=None,
                 days: int = CHURN_DAYS, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``user_id, latest_date, days_idle, cus_category`` in one step."""
    return churn_labels(last_purchase(items, start, end, as_of, excluded), days)


def yearly_labels(items: DataFrame, start=None, end=None, days: int = CHURN_DAYS,
                  excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``year, user_id, latest_date, days_idle, cus_category`` for every year with a valid purchase.

    Each year is a period of its own, up to the first instant of 31 December.
    ``start`` and ``end`` bound the history; a year that ``end`` cuts off is judged at ``end``.
    """
    year_end = F.make_timestamp_ntz(F.col("year"), F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0))
    if end is not None:
        year_end = F.least(year_end, ts_literal(end))
    bought = items.filter(not_excluded("status", excluded)).select(
        F.year("created_at").alias("year"), "user_id", "created_at").filter(F.col("created_at") <= year_end)
    if start is not None:
        bought = bought.filter(F.col("created_at") >= ts_literal(start))
    latest = bought.groupBy("year", "user_id").agg(F.max("created_at").alias("latest_date"))
    return churn_labels(latest.withColumn("days_idle", whole_days(F.col("latest_date"), year_end)), days)


def active_customers(users: DataFrame, items: DataFrame, start=START, end=END,
                     excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Users rows (repeats kept) whose id made at least one valid purchase."""
    buyers = (valid_purchases(items.select("user_id", "created_at", "status"),
                              start, end, excluded)
              .select("user_id").distinct())
    return users.join(buyers, users["id"] == buyers["user_id"], "left_semi")


def labelled_customers(users: DataFrame, labels: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Every users row whose id has a label, with ``cus_category`` and the ``keys`` of labels appended."""
    lab = labels.select(F.col("user_id").alias("_label_user"), "cus_category", *keys)
    joined = users.join(lab, users["id"] == lab["_label_user"], "inner")
    return joined.select(*[users[c] for c in users.columns], "cus_category", *keys)


def churn_rate(df: DataFrame, dim: str, label: str = "cus_category",
               weight: str | None = None, keep_empty: bool = False,
               ascending: bool = False, limit: int | None = None) -> DataFrame:
    """``dim, number_all, number_churn, churn_perc`` for one dimension.

    One conditional aggregate replaces the "all" and "churned" aggregates and
    the join between them. NULL groups and groups without a churner are left
    out unless ``keep_empty``. ``churn_perc`` is a fraction rounded half up to
    two decimals. Rows are ordered by rate (descending unless ``ascending``),
    ties by the dimension value; ``limit`` keeps the first rows only.
    """
    w = F.col(weight) if weight else F.lit(1)
    agg = df.groupBy(dim).agg(
        F.sum(w).cast("bigint").alias("number_all"),
        F.sum(F.when(F.col(label) == "churn", w).otherwise(F.lit(0))).cast("bigint")
        .alias("number_churn"))
    if not keep_empty:
        agg = agg.filter(F.col(dim).isNotNull() & (F.col("number_churn") > 0))
    out = agg.select(dim, "number_all", "number_churn",
                     fraction_half_up(F.col("number_churn"), F.col("number_all"))
                     .alias("churn_perc"))
    order = F.col("churn_perc").asc() if ascending else F.col("churn_perc").desc()
    out = out.orderBy(order, F.col(dim).asc_nulls_first())
    return out.limit(limit) if limit is not None else out


def multi_dimension_rates(df: DataFrame, dims: list[str], label: str = "cus_category",
                          weight: str | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Churn rates of several dimensions in a single shuffle, for each value of ``keys``.

    Uses grouping sets, so the input is read and exchanged once for all
    dimensions. Returns ``[keys], dimension, value, number_all, number_churn,
    churn_perc`` with NULL values and churn-free groups left out.
    """
    w = F.col(weight) if weight else F.lit(1)
    agg = df.groupingSets([[*keys, d] for d in dims], *keys, *dims).agg(
        F.sum(w).cast("bigint").alias("number_all"),
        F.sum(F.when(F.col(label) == "churn", w).otherwise(F.lit(0))).cast("bigint")
        .alias("number_churn"),
        F.grouping_id().alias("_gid"))
    n = len(dims)
    name = None
    value = None
    for i, d in enumerate(dims):
        gid = (2 ** n - 1) - 2 ** (n - 1 - i)
        cond = F.col("_gid") == F.lit(gid)
        name = F.when(cond, d) if name is None else name.when(cond, d)
        v = F.col(d).cast("string")
        value = F.when(cond, v) if value is None else value.when(cond, v)
    out = agg.select(*keys, name.alias("dimension"), value.alias("value"),
                     "number_all", "number_churn")
    out = out.filter(F.col("value").isNotNull() & (F.col("number_churn") > 0))
    return out.withColumn("churn_perc", fraction_half_up(F.col("number_churn"),
                                                         F.col("number_all")))


def top_churn_countries(labelled: DataFrame, k: int = 10) -> DataFrame:
    """``country, number``: the ``k`` countries with most churned customer rows."""
    return (labelled.filter(F.col("cus_category") == "churn")
            .groupBy("country").agg(F.count(F.lit(1)).alias("number"))
            .orderBy(F.col("number").desc(), F.col("country").asc_nulls_first())
            .limit(k))


def with_age_group(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("age_group", age_group(F.col("age")))


def labelled_items(items: DataFrame, products: DataFrame, labels: DataFrame,
                   item_key: str = "user_id") -> DataFrame:
    """Order items of labelled buyers with label and product attributes.

    ``item_key="user_id"`` attaches each item to its buyer's label. The
    variant ``item_key="id"`` matches the label's user id against the item
    id instead, which labels at most one (usually unrelated) item per user;
    it reproduces reports that were built with that join.
    """
    lab = labels.select(F.col("user_id").alias("_label_user"), "cus_category")
    labelled = items.join(lab, items[item_key] == lab["_label_user"], "inner")
    prod = products.select(F.col("id").alias("_product_id"), "category",
                           F.col("name").alias("product_name"), "brand")
    joined = labelled.join(prod, labelled["product_id"] == prod["_product_id"], "left")
    return joined.select(*ITEM_COLUMNS, "cus_category", "category", "product_name", "brand")


def labelled_item_counts(items: DataFrame, products: DataFrame, labels: DataFrame,
                         item_key: str = "user_id", keys: tuple[str, ...] = ()) -> DataFrame:
    """Labelled items pre-counted per (buyer, product, price band).

    Returns ``cus_category, category, product_name, brand, department,
    distribution_center_id, price_group, n`` where ``n`` is the number of labelled item rows of that
    combination (an item matching k product rows counts k times, as in the
    row-level join), after the ``keys`` of labels. All item reports aggregate ``n`` instead of rows.
    """
    counted = (items.select(F.col(item_key).alias("_key"), "product_id",
                            price_group(F.col("sale_price")).alias("price_group"))
               .groupBy("_key", "product_id", "price_group")
               .agg(F.count(F.lit(1)).alias("n")))
    lab = labels.select(F.col("user_id").alias("_label_user"), "cus_category", *keys)
    labelled = counted.join(lab, counted["_key"] == lab["_label_user"], "inner")
    prod = products.select(F.col("id").alias("_product_id"), "category", F.col("name").alias("product_name"),
                           "brand", "department", "distribution_center_id")
    joined = labelled.join(prod, labelled["product_id"] == prod["_product_id"], "left")
    return joined.select(*keys, "cus_category", "category", "product_name", "brand",
                         "department", "distribution_center_id", "price_group", "n")


def item_churn_rate(counts: DataFrame, dim: str, **kwargs) -> DataFrame:
    """Item churn rate of one dimension from :func:`labelled_item_counts`."""
    return churn_rate(counts, dim, weight="n", **kwargs)


def rate_histogram(rates: DataFrame, dim: str, count_name: str,
                   more_than: int | None = None) -> DataFrame:
    """How many distinct dimension values share each rounded churn rate."""
    out = rates.groupBy("churn_perc").agg(F.count_distinct(dim).alias(count_name))
    if more_than is not None:
        out = out.filter(F.col(count_name) > F.lit(more_than))
    return out.orderBy(F.col("churn_perc").desc())


def product_frequency(counts: DataFrame) -> DataFrame:
    """``product_name, frequency``: labelled items per product name (NULL kept)."""
    return (counts.groupBy("product_name")
            .agg(F.sum("n").cast("bigint").alias("frequency")))


def frequency_histogram(freq: DataFrame) -> DataFrame:
    """``frequency, n_product``: non-NULL names per frequency, most common first."""
    return (freq.groupBy("frequency")
            .agg(F.count("product_name").alias("n_product"))
            .orderBy(F.col("n_product").desc(), F.col("frequency").asc()))


def repeat_purchase_intervals(items: DataFrame, start=START, end=END,
                              excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Median whole days between consecutive valid orders of each buyer.

    An order's time is its earliest valid item. Returns ``user_id, orders,
    median_gap_days`` (the interpolated median of the gaps, NULL for a single
    order), the input for choosing a churn threshold from the data.

    Consecutive orders are found without a per-buyer window, which would put
    a hot buyer's whole history in one task: the orders are numbered in the
    global order (buyer, time, order) by range partitions, and each order is
    joined with the one numbered just before it. The medians aggregate whole
    days, so each partial aggregate holds one counter per distinct gap.
    """
    orders = (valid_purchases(items.select("user_id", "order_id", "created_at", "status")
                              .filter(F.col("user_id").isNotNull()), start, end, excluded)
              .groupBy("user_id", "order_id")
              .agg(F.min("created_at").alias("order_time")))
    base = materialise(orders)
    order = [("user_id", False), ("order_time", False), ("order_id", False)]
    numbered = ranking.global_positions(base, order, "_pos")
    before = numbered.select((F.col("_pos") + 1).alias("_pos"),
                             F.col("user_id").alias("_prev_user"),
                             F.col("order_time").alias("_prev_time"))
    gaps = (numbered.join(before, "_pos")
            .filter(F.col("user_id") == F.col("_prev_user"))
            .select("user_id", whole_days(F.col("_prev_time"), F.col("order_time"))
                    .alias("gap")))
    medians = gaps.groupBy("user_id").agg(
        F.percentile(F.col("gap"), F.lit(0.5)).alias("median_gap_days"))
    counts = base.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return counts.join(medians, "user_id", "left").select("user_id", "orders", "median_gap_days")


def churn_threshold_sweep(last: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Churn share of buyers for several idle-day thresholds, in one pass."""
    aggs = [F.count(F.lit(1)).alias("number_all")]
    aggs += [F.count_if(F.col("days_idle") > F.lit(t)).alias(f"c{i}")
             for i, t in enumerate(thresholds)]
    one = last.agg(*aggs)
    stack = ", ".join(f"{int(t)}, c{i}" for i, t in enumerate(thresholds))
    out = one.selectExpr("number_all",
                         f"stack({len(thresholds)}, {stack}) as (threshold, number_churn)")
    return out.select(F.col("threshold").cast("int"),
                      F.col("number_all").cast("bigint"),
                      F.col("number_churn").cast("bigint"),
                      F.coalesce(fraction_half_up(F.col("number_churn"), F.col("number_all")),
                                 F.lit(0.0)).alias("churn_perc")).orderBy("threshold")


def monthly_churn_snapshots(items: DataFrame, year: int = 2023, days: int = CHURN_DAYS,
                            excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Churn rate of buyers as of 00:00 on the last day of each month of ``year``.

    Each purchase is assigned to the first snapshot that can see it; the
    latest purchase per (user, snapshot bucket) is aggregated map-side first,
    then carried forward to the later snapshots (at most twelve rows a user).
    """
    start = f"{year}-01-01 00:00:00"
    end = f"{year}-12-31 00:00:00"
    ts = F.col("created_at")
    month_end = F.to_timestamp_ntz(F.last_day(ts).cast("string"))
    bucket = (F.month(ts) + F.when(ts > month_end, 1).otherwise(0)).cast("int")
    per_bucket = (valid_purchases(items.select("user_id", "created_at", "status"),
                                  start, end, excluded)
                  .groupBy("user_id", bucket.alias("bucket"))
                  .agg(F.max("created_at").alias("latest")))
    spread = per_bucket.select(
        "user_id", "latest",
        F.explode(F.sequence(F.col("bucket"), F.lit(12))).alias("month"))
    per_month = spread.groupBy("user_id", "month").agg(F.max("latest").alias("latest"))
    as_of = F.to_timestamp_ntz(
        F.last_day(F.make_date(F.lit(year), F.col("month"), F.lit(1))).cast("string"))
    flagged = per_month.withColumn("churn", whole_days(F.col("latest"), as_of) > F.lit(days))
    agg = flagged.groupBy("month").agg(F.count(F.lit(1)).alias("number_all"),
                                      F.count_if("churn").alias("number_churn"))
    months = items.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(F.broadcast(agg), "month", "left")
    return out.select(
        "month",
        F.coalesce(F.col("number_all"), F.lit(0)).cast("bigint").alias("number_all"),
        F.coalesce(F.col("number_churn"), F.lit(0)).cast("bigint").alias("number_churn"),
        F.coalesce(fraction_half_up(F.col("number_churn"), F.col("number_all")),
                   F.lit(0.0)).alias("churn_perc")).orderBy("month")
