"""How buyers come, return, fall silent and come back.

A valid purchase has a time and a counted status. Every step starts with an
aggregate per buyer and day or month, which shrinks a hot buyer (such as a guest
checkout account) inside each task before anything is shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.expressions import (
    EXCLUDED_STATUSES, month_label, not_excluded, ts_literal, valid_purchase, whole_days,
)
from shoplytics.operators import churn, ranking


def _purchases(items: DataFrame, excluded) -> DataFrame:
    return items.select("user_id", "created_at", "status").filter(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & not_excluded("status", excluded))


def second_purchase_curve(items: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``day, at_risk, returned, returned_share``: how soon first-time buyers buy again.

    A buyer returns on the next calendar date with a valid purchase after the
    first one. Buyers who haven't returned were watched until the last date of
    the table. ``returned_share`` is the Kaplan-Meier estimate of the share that
    has returned after so many days: it counts buyers only while they were
    watched, so recent ones don't bias it. Days on which nobody returned are
    left out.
    """
    bought = _purchases(items, excluded).select("user_id", F.to_date("created_at").alias("date"))
    # each task keeps two dates per buyer before the shuffle
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    first_two = bought.distinct().withColumn("_nth", nth).filter(F.col("_nth") <= 2)
    buyers = first_two.groupBy("user_id").agg(
        F.min("date").alias("first"), F.max(F.when(F.col("_nth") == 2, F.col("date"))).alias("second"))
    last = bought.agg(F.max("date")).scalar()
    days = (buyers.groupBy(F.datediff(F.coalesce("second", last), "first").alias("day"))
            .agg(F.count("second").alias("returned"), F.count(F.lit(1)).alias("watched")))
    # one row per number of days from here on, so no more than the history has days
    still = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("at_risk", F.sum("watched").over(still)).filter(F.col("returned") > 0)
            .select("day", "at_risk", "returned",
                    (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)).alias("returned_share")))


def customer_flow_by_month(items: DataFrame, days: int = churn.CHURN_DAYS, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """``month, new_customers, reactivated, lapsed, active`` for every month of the history.

    At an instant a buyer is active if the latest valid purchase before it lies
    at most ``days`` whole days back. Each month's active buyers are those of the
    month before, plus new and reactivated ones, minus lapsed ones.

    The last purchase of each buyer and month tells at which month ends the buyer
    is active; overlapping spans merge when these month ends are made distinct.
    """
    months = (_purchases(items, excluded)
              .groupBy("user_id", F.trunc("created_at", "month").alias("month"))
              .agg(F.max("created_at").alias("latest")))
    months = months.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    start_of = lambda month: month.cast("timestamp_ntz")
    ends = F.filter(F.transform(F.sequence(F.lit(1), F.lit(days // 28 + 2)), lambda k: F.add_months("month", k)),
                    lambda end: whole_days(F.col("latest"), start_of(end)) <= days)
    active = months.select("user_id", "first", F.explode(ends).alias("end")).distinct()
    # an active month end closes one month and opens the next
    sides = active.select("user_id", "first", F.explode(F.array(
        F.struct(F.add_months("end", -1).alias("month"), F.lit(0).alias("opens"), F.lit(1).alias("closes")),
        F.struct(F.col("end").alias("month"), F.lit(1).alias("opens"), F.lit(0).alias("closes")))).alias("side"))
    buyers = sides.groupBy("user_id", "first", "side.month").agg(
        F.max("side.opens").alias("opens"), F.max("side.closes").alias("closes"))
    is_new = F.col("month") == F.col("first")
    counts = buyers.groupBy("month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if((F.col("closes") > F.col("opens")) & ~is_new).alias("reactivated"),
        F.count_if(F.col("closes") < F.col("opens")).alias("lapsed"),
        F.sum("closes").alias("active"))
    calendar = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(counts, "month", "left").select(
        month_label(F.col("month")).alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_customers", "reactivated", "lapsed", "active")]
    ).orderBy("month")


def win_back_list(items: DataFrame, products: DataFrame, users: DataFrame, start=churn.START, end=churn.END,
                  as_of=None, days: int = churn.CHURN_DAYS, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Churned buyers of a period who can be reached by email.

    Columns ``user_id, first_name, email, country, latest_date, spend,
    favourite_category``: what they spent in the period and the category of most
    of their purchases (the first by name among equals, NULL if none is known).
    Repeated rows of users and products count once, those of items each time.
    """
    # one row per buyer and product leaves each task, also for a guest account
    bought = (items.filter(F.col("user_id").isNotNull() & valid_purchase(start, end, excluded=excluded))
              .groupBy("user_id", "product_id")
              .agg(F.max("created_at").alias("latest"), F.sum("sale_price").alias("spend"), F.count(F.lit(1)).alias("n")))
    last = ts_literal(as_of if as_of is not None else end)
    buyers = (bought.groupBy("user_id").agg(F.max("latest").alias("latest_date"), F.sum("spend").alias("spend"))
              .filter(whole_days(F.col("latest_date"), last) > days))
    categories = products.filter(F.col("category").isNotNull()).select(
        F.col("id").alias("product_id"), "category").distinct()
    favourites = (bought.select("user_id", "product_id", "n").join(categories, "product_id")
                  .groupBy("user_id", "category").agg(F.sum("n").alias("n"))
                  .groupBy("user_id").agg(F.min(F.struct(-F.col("n"), F.col("category").alias("name"))).alias("best")))
    reachable = users.filter(F.col("email").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(
        F.max(F.struct("first_name", "email", "country")).alias("person"))
    return buyers.join(reachable, "user_id").join(favourites, "user_id", "left").select(
        "user_id", "person.first_name", "person.email", "person.country", "latest_date",
        F.coalesce("spend", F.lit(0)).cast("decimal(28,4)").alias("spend"),
        F.col("best.name").alias("favourite_category"))


def campaign_groups(customers: DataFrame, seed: int = 1, share: float = 0.1) -> DataFrame:
    """``user_id, country, test_group``: who is left out of a campaign, to measure its effect.

    In every country the same share of customers is held back (``hold_back``,
    the others ``contact``), rounded half up to whole customers. A hash of seed and
    id decides, so the groups don't depend on the order of rows, nor those of one
    country on customers of another.
    """
    drawn = customers.select("user_id", "country", F.xxhash64(F.lit(seed), "user_id").alias("_draw"))
    placed = ranking.global_positions(drawn, [("country", False), ("_draw", False), ("user_id", False)])
    held = F.round(F.lit(Decimal(str(share))) * F.count(F.lit(1)), 0).cast("bigint")
    countries = placed.groupBy(F.col("country").alias("_country")).agg((F.min("_pos") + held).alias("_until"))
    return placed.join(countries, F.col("country").eqNullSafe(F.col("_country"))).select(
        "user_id", "country", F.when(F.col("_pos") < F.col("_until"), "hold_back").otherwise("contact").alias("test_group"))


def first_order_effects(items: DataFrame, products: DataFrame, days: int = churn.CHURN_DAYS,
                        excluded=EXCLUDED_STATUSES) -> DataFrame:
    """What in a buyer's first order goes with coming back.

    Columns ``factor, value, buyers, came_back, came_back_share``. Factors are
    the order's outcome (returned, else cancelled, else kept), whether anything
    in it was sold below its retail price, and each category in it. A buyer came
    back if another order has a valid purchase within ``days`` whole days of the
    first purchase. Buyers not watched for longer than that are left out.
    """
    dated = items.filter(F.col("created_at").isNotNull()).select(
        "user_id", "order_id", "product_id", "created_at", "status", "sale_price")
    latest = dated.agg(F.max("created_at")).scalar()
    firsts = (dated.groupBy("user_id").agg(F.min(F.struct("created_at", "order_id")).alias("first"))
              .filter(whole_days(F.col("first.created_at"), latest) > days))
    known = dated.join(firsts, "user_id")
    in_first = F.col("order_id") == F.col("first.order_id")
    again = (~in_first & (F.col("created_at") > F.col("first.created_at")) & not_excluded("status", excluded)
             & (whole_days(F.col("first.created_at"), F.col("created_at")) <= days))
    buyers = known.groupBy("user_id").agg(
        F.max(again).cast("int").alias("came_back"),
        F.coalesce(F.max(in_first & (F.col("status") == "Returned")), F.lit(False)).alias("returned"),
        F.coalesce(F.max(in_first & (F.col("status") == "Cancelled")), F.lit(False)).alias("cancelled"))
    goods = products.select(F.col("id").alias("product_id"), "category", "retail_price").distinct()
    basket = known.filter(in_first).join(goods, "product_id", "left")
    reduced = basket.groupBy("user_id").agg(
        F.coalesce(F.max(F.col("sale_price") < F.col("retail_price")), F.lit(False)).alias("reduced"))
    factor = lambda name, value: ["user_id", F.lit(name).alias("factor"), value.alias("value")]
    outcome = F.when(F.col("returned"), "returned").when(F.col("cancelled"), "cancelled").otherwise("kept")
    values = (buyers.select(*factor("outcome", outcome))
              .unionAll(reduced.select(*factor("discount", F.when(F.col("reduced"), "yes").otherwise("no"))))
              .unionAll(basket.filter(F.col("category").isNotNull()).select(*factor("category", F.col("category"))).distinct()))
    counts = values.join(buyers.select("user_id", "came_back"), "user_id").groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("came_back").cast("bigint").alias("came_back"))
    return counts.withColumn("came_back_share", F.col("came_back") / F.col("buyers"))
