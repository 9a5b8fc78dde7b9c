"""Monthly cohort retention.

A user's cohort is the month of their first non-excluded purchase *ever*
(``first_date``); only users whose first purchase lies in ``[start, end]``
join a cohort, so earlier customers never appear as new ones. A cohort row is
a non-excluded item of a cohort user created inside the window; its month
index counts calendar months from the cohort month (the first month is 1, so
31 January to 1 February is index 2).

Scale notes: the cell aggregates never join items back to users. Items are
first reduced to one row per (user, calendar month) -- first purchase time,
in-window revenue and in-window item count -- with map-side partial
aggregation, which collapses hot users before the shuffle. Each user's first
purchase then comes from a window over at most one row per month of history,
and a cell's distinct buyers are simply the (user, month) rows that fall in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.expressions import (
    EXCLUDED_STATUSES, month_index, month_label, not_excluded, percent_half_up,
    ts_literal,
)

START = "2023-01-01 00:00:00"
END = "2023-12-31 00:00:00"
PERIODS = 12


def _in_window(start, end):
    return F.col("created_at").between(ts_literal(start), ts_literal(end))


def first_purchase_dates(items: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``user_id, first_date``: the earliest non-excluded purchase of each user."""
    return (items.filter(not_excluded("status", excluded))
            .groupBy("user_id").agg(F.min("created_at").alias("first_date")))


def cohort_users(items: DataFrame, start=START, end=END, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Users whose first purchase ever lies in the window, with that time."""
    return first_purchase_dates(items, excluded).filter(
        F.col("first_date").between(ts_literal(start), ts_literal(end)))


def first_purchases(items: DataFrame, start=START, end=END,
                    excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``created_at, first_date, user_id, sale_price`` for every non-excluded
    item (any date) of a cohort user."""
    users = cohort_users(items, start, end, excluded).withColumnRenamed("user_id", "_cohort_user")
    kept = items.filter(not_excluded("status", excluded)).select("created_at", "user_id", "sale_price")
    joined = kept.join(users, kept["user_id"].eqNullSafe(users["_cohort_user"]), "inner")
    return joined.select("created_at", "first_date", "user_id", "sale_price")


def cohort_index(first: DataFrame, start=START, end=END) -> DataFrame:
    """``cohort_date, index, user_id, sale_price`` for cohort rows in the window."""
    rows = first.filter(_in_window(start, end))
    return rows.select(month_label(F.col("first_date")).alias("cohort_date"),
                       month_index(F.col("created_at"), F.col("first_date")).alias("index"),
                       "user_id", "sale_price")


def user_months(items: DataFrame, start=START, end=END, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """One row per (user, calendar month) of non-excluded items.

    Columns: ``user_id, month, first_in_month, revenue, n_in_window,
    first_date`` where revenue and count cover items inside the window and
    ``first_date`` is the user's first purchase over all months.
    """
    in_window = _in_window(start, end)
    per_month = (items.filter(not_excluded("status", excluded))
                 .groupBy("user_id", F.date_trunc("month", F.col("created_at")).alias("month"))
                 .agg(F.min("created_at").alias("first_in_month"),
                      F.sum(F.when(in_window, F.col("sale_price"))).alias("revenue"),
                      F.count_if(in_window).alias("n_in_window")))
    by_user = Window.partitionBy("user_id")
    return per_month.withColumn("first_date", F.min("first_in_month").over(by_user))


def cohort_cells(months: DataFrame, start=START, end=END, periods: int = PERIODS,
                 extra_keys: list[str] | None = None) -> DataFrame:
    """``[extra keys], cohort_date, index, revenue, customer`` from :func:`user_months`."""
    extra_keys = extra_keys or []
    rows = months.filter(F.col("first_date").between(ts_literal(start), ts_literal(end))
                         & (F.col("n_in_window") > 0))
    rows = rows.select(*extra_keys, month_label(F.col("first_date")).alias("cohort_date"),
                       month_index(F.col("month"), F.col("first_date")).alias("index"),
                       "user_id", "revenue")
    return (rows.filter(F.col("index") <= F.lit(periods))
            .groupBy(*extra_keys, "cohort_date", "index")
            .agg(F.sum("revenue").cast("double").alias("revenue"),
                 F.count("user_id").cast("bigint").alias("customer")))


def cohort_activity(items: DataFrame, start=START, end=END, periods: int = PERIODS,
                    excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Revenue and distinct buyers per (cohort month, month index)."""
    return cohort_cells(user_months(items, start, end, excluded), start, end, periods)


def cohort_matrix(activity: DataFrame, periods: int = PERIODS, value: str = "customer",
                  prefix: str = "t", keys: list[str] | None = None,
                  cast: str = "bigint") -> DataFrame:
    """One row per cohort with ``t1..t{periods}``; 0 where a cell is absent or NULL."""
    keys = keys or ["cohort_date"]
    cols = [F.coalesce(F.sum(F.when(F.col("index") == F.lit(k), F.col(value))), F.lit(0))
            .cast(cast).alias(f"{prefix}{k}") for k in range(1, periods + 1)]
    return activity.groupBy(*keys).agg(*cols).orderBy(*keys)


def cohort_revenue_matrix(activity: DataFrame, periods: int = PERIODS) -> DataFrame:
    """One row per cohort with revenue ``r1..r{periods}``; 0 where none."""
    return cohort_matrix(activity, periods, value="revenue", prefix="r", cast="double")


def cohort_retention(matrix: DataFrame, periods: int = PERIODS, keys: list[str] | None = None) -> DataFrame:
    """Each ``tk`` as ``100 * tk / t1`` rounded half up to two decimals."""
    keys = keys or ["cohort_date"]
    return matrix.select(*keys, *[percent_half_up(F.col(f"t{k}"), F.col("t1")).alias(f"t{k}")
                                  for k in range(1, periods + 1)]).orderBy(*keys)


def cohort_revenue_retention(revenue: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Each ``rk`` of a revenue matrix as ``100 * rk / r1``, rounded to two decimals.

    Revenue is a double, so the rounding is Spark's half-up ``round`` of the
    double quotient. A cohort whose first month earned nothing gets NULL.
    """
    return revenue.select(
        "cohort_date",
        *[F.round(F.try_divide(F.col(f"r{k}") * F.lit(100.0), F.col("r1")), 2).alias(f"r{k}")
          for k in range(1, periods + 1)]).orderBy("cohort_date")


def customer_value(items: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Lifetime value of every buyer over the whole purchase history.

    A purchase is an item with a known buyer and time and a counted status.
    Returns ``user_id, first_purchase, last_purchase, orders, items, revenue,
    months_active`` where ``months_active`` counts calendar months from the
    first purchase to the last, both included. One grouped aggregate: the
    partial aggregation collapses a hot buyer before the shuffle, and the
    distinct order count is aggregated per (buyer, order) first.
    """
    bought = (items.select("user_id", "order_id", "created_at", "status", "sale_price")
              .filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
                      & not_excluded("status", excluded)))
    agg = bought.groupBy("user_id").agg(
        F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("sale_price").alias("revenue"))
    months = ((F.year("last_purchase") - F.year("first_purchase")) * 12
              + F.month("last_purchase") - F.month("first_purchase") + 1)
    return agg.select("user_id", "first_purchase", "last_purchase",
                      F.col("orders").cast("bigint"), F.col("items").cast("bigint"),
                      "revenue", months.cast("int").alias("months_active"))


def user_countries(users: DataFrame) -> DataFrame:
    """``user_id, country``; NULL when a user's stored rows disagree."""
    distinct = users.select("*").dropDuplicates()
    return (distinct.groupBy(F.col("id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("_rows"), F.first("country").alias("_country"))
            .select("user_id", F.when(F.col("_rows") == 1, F.col("_country")).alias("country")))


def cohort_retention_by_country(items: DataFrame, users: DataFrame, start=START, end=END,
                                periods: int = PERIODS, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Retention matrix per (country, cohort month): ``t1..t12`` and ``r2..r12``."""
    months = user_months(items, start, end, excluded)
    countries = user_countries(users).withColumnRenamed("user_id", "_uid")
    located = months.join(countries, months["user_id"] == countries["_uid"], "left").drop("_uid")
    cells = cohort_cells(located, start, end, periods, extra_keys=["country"])
    matrix = cohort_matrix(cells, periods, keys=["country", "cohort_date"])
    rates = [percent_half_up(F.col(f"t{k}"), F.col("t1")).alias(f"r{k}")
             for k in range(2, periods + 1)]
    return matrix.select("country", "cohort_date", *[f"t{k}" for k in range(1, periods + 1)],
                         *rates).orderBy(F.col("country").asc_nulls_first(), "cohort_date")


def dashboard_cells(items: DataFrame, start=START, end=END, periods: int = PERIODS,
                    excluded=EXCLUDED_STATUSES) -> DataFrame:
    """The cells of :func:`cohort_activity` with ``customer`` as a double.

    Items are reduced to one row per (user, month) first, after which counting
    the buyers of a cell exactly costs no more than estimating them.
    """
    return cohort_activity(items, start, end, periods, excluded).select(
        "cohort_date", "index", "revenue", F.col("customer").cast("double"))


def full_history(items: DataFrame, start=None, end=None, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Every monthly cohort in every later month of the history.

    Columns ``cohort_date, month_index, customer, revenue, retention``, one row
    per month in which the cohort bought; retention is a percentage of its
    first month's buyers. ``start`` and ``end`` bound the first purchases;
    ``end`` also ends the history.
    """
    known = F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & not_excluded("status", excluded)
    if end is not None:
        known &= F.col("created_at") <= ts_literal(end)
    months = (items.filter(known).groupBy("user_id", F.trunc("created_at", "month").alias("month"))
              .agg(F.min("created_at").alias("first"), F.sum("sale_price").alias("revenue")))
    months = months.withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
    if start is not None:
        months = months.filter(F.col("first") >= ts_literal(start))
    cells = months.groupBy(month_label(F.col("first")).alias("cohort_date"),
                           month_index(F.col("month"), F.col("first")).alias("month_index")).agg(
        F.count(F.lit(1)).alias("customer"), F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
    # a cohort has one row per month from here on
    at_first = F.max(F.when(F.col("month_index") == 1, F.col("customer"))).over(Window.partitionBy("cohort_date"))
    return cells.withColumn("retention", percent_half_up(F.col("customer"), at_first)).orderBy("cohort_date", "month_index")
