"""Customers of the wholesaler, known only by the name on their order lines, and gaps in those lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.sales import DECIMAL_TYPE


def _customer() -> Column:
    return F.lower("customername").alias("customer")


def _total_sales() -> Column:
    return F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("sales")


def sales_customers(typed: DataFrame) -> DataFrame:
    """One row per customer of the typed sales lines, whatever the case of the name.

    Columns ``customer, spellings, first_order, last_order, order_lines, sales,
    phone, city, country, contactfullname``. The contact data come together from
    one line of the last order date.
    """
    contact = ["phone", "city", "country", "contactfullname"]
    found = typed.groupBy(_customer()).agg(
        F.count_distinct("customername").alias("spellings"), F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"), F.count(F.lit(1)).alias("order_lines"), _total_sales(),
        F.max(F.struct("orderdate", *contact)).alias("_line"))
    return found.select("customer", "spellings", "first_order", "last_order", "order_lines", "sales",
                        *[f"_line.{c}" for c in contact])


def overdue_customers(typed: DataFrame) -> DataFrame:
    """Customers silent for longer than between any two of their orders before.

    Columns ``customer, order_dates, last_order, usual_gap, longest_gap,
    days_silent, sales``; the usual gap is the median. Silence is measured up
    to the latest order date of the table. Customers with one order date are
    left out, as nothing is known of their rhythm.
    """
    dated = typed.filter(F.col("orderdate").isNotNull())
    dates = dated.groupBy(_customer(), "orderdate").agg(F.sum("sales").alias("sales"))
    before = F.lag("orderdate").over(Window.partitionBy("customer").orderBy("orderdate"))
    customers = dates.withColumn("gap", F.datediff("orderdate", before)).groupBy("customer").agg(
        F.count(F.lit(1)).alias("order_dates"), F.max("orderdate").alias("last_order"),
        F.percentile("gap", F.lit(0.5)).alias("usual_gap"), F.max("gap").alias("longest_gap"), _total_sales())
    latest = dated.agg(F.max("orderdate")).scalar()
    silent = customers.withColumn("days_silent", F.datediff(latest, "last_order"))
    return silent.filter(F.col("days_silent") > F.col("longest_gap")).select(
        "customer", "order_dates", "last_order", "usual_gap", "longest_gap", "days_silent", "sales")


def repair_sales(typed: DataFrame) -> DataFrame:
    """The typed sales lines with gaps filled from their other fields and lines.

    Of quantity, price and sales, the only one missing follows from the other
    two (to 4 decimals, half up), unless that divides by zero or doesn't fit the
    column. A missing order date is that of the order's other lines, if they
    agree. A value that is there never changes.
    """
    quantity, price, amount = F.col("quantityordered"), F.col("priceeach"), F.col("sales")
    fitting = lambda value: F.round(value, 4).try_cast(DECIMAL_TYPE)
    filled = lambda column, value: F.coalesce(column, fitting(value))
    dates = typed.filter(F.col("orderdate").isNotNull()).groupBy("ordernumber").agg(
        F.min("orderdate").alias("_first"), F.max("orderdate").alias("_last"))
    agreed = dates.filter(F.col("_first") == F.col("_last")).select("ordernumber", F.col("_first").alias("_date"))
    new: dict[str, Column] = {
        "quantityordered": filled(quantity, F.try_divide(amount, price)),
        "priceeach": filled(price, F.try_divide(amount, quantity)),
        "sales": filled(amount, quantity * price),
        "orderdate": F.coalesce("orderdate", "_date"),
    }
    return typed.join(agreed, "ordernumber", "left").select(
        *[new[c].alias(c) if c in new else F.col(c) for c in typed.columns])
