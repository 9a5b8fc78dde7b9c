"""What is bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.expressions import EXCLUDED_STATUSES, not_excluded


def bought_together(items: DataFrame, products: DataFrame, attribute: str = "category",
                    excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Pairs of values of a product attribute that occur in the same order.

    Columns ``{attribute}_a, {attribute}_b, orders_both, orders_a, orders_b,
    lift``, the first value before the second in code point order. ``lift`` says
    how many times more often the two meet than if they were bought
    independently. Orders count once for each value, however many items have it.

    Orders that hold the same set of values are counted before pairs are made,
    so the number of pairs depends on the sets that occur, not on the orders.
    """
    values = products.filter(F.col(attribute).isNotNull()).select(
        F.col("id").alias("product_id"), F.col(attribute).alias("value")).distinct()
    contents = (items.filter(not_excluded("status", excluded) & F.col("order_id").isNotNull())
                .select("order_id", "product_id").distinct()
                .join(values, "product_id").select("order_id", "value").distinct())
    sets = (contents.groupBy("order_id").agg(F.array_sort(F.collect_list("value")).alias("values"))
            .groupBy("values").agg(F.count(F.lit(1)).alias("orders")))
    # one row per value, and one with the number of all orders as its total
    single = sets.select(F.explode("values").alias("value"), "orders").groupBy("value").agg(F.sum("orders").alias("n"))
    total = sets.agg(F.sum("orders")).scalar()
    later = sets.select("orders", "values", F.posexplode("values").alias("place", "a")).select(
        "orders", "a", F.explode(F.slice("values", F.col("place") + 2, F.size("values"))).alias("b"))
    pairs = later.groupBy("a", "b").agg(F.sum("orders").alias("both"))
    return (pairs.join(single.select(F.col("value").alias("a"), F.col("n").alias("n_a")), "a")
            .join(single.select(F.col("value").alias("b"), F.col("n").alias("n_b")), "b")
            .select(F.col("a").alias(f"{attribute}_a"), F.col("b").alias(f"{attribute}_b"),
                    F.col("both").alias("orders_both"), F.col("n_a").alias("orders_a"), F.col("n_b").alias("orders_b"),
                    (F.col("both").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
