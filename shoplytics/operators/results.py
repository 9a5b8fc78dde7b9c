"""What the shop earns each month, and what returned and cancelled goods cost it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.expressions import EXCLUDED_STATUSES, month_label, not_excluded
from shoplytics.operators.churn import price_group

PRODUCT_DIMENSIONS = ("category", "brand", "product_name", "department", "price_group")
_MONEY = "decimal(28,4)"


def returns_analysis(items: DataFrame, products: DataFrame) -> DataFrame:
    """Returned and cancelled items of every value of five product dimensions.

    Columns ``dimension, value, items, returned, cancelled, return_rate,
    returned_value, cancelled_value``. The rate is the share of the items not
    cancelled that came back, NULL if all were cancelled. Every item counts once
    in each dimension; one without a known product has a NULL value there.
    """
    returned, cancelled = F.col("status") == "Returned", F.col("status") == "Cancelled"
    # one row per product and price band leaves each task, however often it sells
    counts = items.groupBy("product_id", price_group(F.col("sale_price")).alias("price_group")).agg(
        F.count(F.lit(1)).alias("items"), F.count_if(returned).alias("returned"), F.count_if(cancelled).alias("cancelled"),
        F.sum(F.when(returned, F.col("sale_price"))).alias("returned_value"),
        F.sum(F.when(cancelled, F.col("sale_price"))).alias("cancelled_value"))
    attributes = products.select(F.col("id").alias("product_id"), "category", "brand",
                                 F.col("name").alias("product_name"), "department").distinct()
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in PRODUCT_DIMENSIONS]))
    total = lambda c: F.sum(c).cast("bigint").alias(c)
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(_MONEY).alias(c)
    sums = (counts.join(attributes, "product_id", "left").withColumn("_d", values)
            .groupBy("_d.dimension", "_d.value")
            .agg(total("items"), total("returned"), total("cancelled"), money("returned_value"), money("cancelled_value")))
    rate = F.try_divide(F.col("returned").cast("double"), F.col("items") - F.col("cancelled"))
    return sums.select("dimension", "value", "items", "returned", "cancelled", rate.alias("return_rate"),
                       "returned_value", "cancelled_value")


def monthly_sales(items: DataFrame, products: DataFrame, users: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Sales of every month, for each buyer country (level 'country') and the whole shop (level 'shop').

    Columns ``month, level, country, items, orders, buyers, new_buyers, revenue,
    gross_profit``. New buyers made their first valid purchase in the month.
    Profit counts items whose price and cost are both known. Repeated rows of
    products and users count once, those of items each time.
    """
    bought = items.filter(F.col("created_at").isNotNull() & not_excluded("status", excluded)).select(
        "user_id", "order_id", "product_id", "sale_price", month_label(F.col("created_at")).alias("month"))
    # a guest account's items become one row per month and product before they are joined
    per_product = bought.groupBy("month", "user_id", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("sale_price").alias("revenue"), F.count("sale_price").alias("priced"))
    costs = products.groupBy(F.col("id").alias("product_id")).agg(F.max("cost").alias("cost"))
    per_buyer = per_product.join(costs, "product_id", "left").groupBy("month", "user_id").agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") - F.col("priced") * F.col("cost")).alias("profit"))
    is_first = F.col("month") == F.min("month").over(Window.partitionBy("user_id"))
    buyers = per_buyer.select("month", "user_id", F.lit(None).cast("bigint").alias("order_id"), "items", "revenue", "profit",
                              F.lit(1).alias("buyers"), is_first.cast("int").alias("new_buyers"))
    orders = bought.select("month", "user_id", "order_id").distinct()
    countries = users.groupBy(F.col("id").alias("user_id")).agg(F.max("country").alias("country"))
    facts = buyers.unionByName(orders, allowMissingColumns=True).join(countries, "user_id", "left")
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    money = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast(_MONEY).alias(name)
    level = F.when(F.grouping("country") == 1, "shop").otherwise("country")
    report = facts.groupingSets([["month", "country"], ["month"]], "month", "country").agg(
        level.alias("level"), number("items"), F.count_distinct("order_id").alias("orders"), number("buyers"),
        number("new_buyers"), money("revenue", "revenue"), money("profit", "gross_profit"))
    return report.select("month", "level", "country", "items", "orders", "buyers", "new_buyers", "revenue", "gross_profit")
