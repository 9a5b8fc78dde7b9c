"""Cohort retention reports over an order-item folder.

The cohorts of 2023 unless ``window`` gives another ``start`` and ``end``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import cohorts
from shoplytics.sources import tables


def first_purchases(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Non-excluded items of users whose first purchase ever is in 2023."""
    return cohorts.first_purchases(tables.order_items(spark, data_dir), **window)


def cohort_index(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Cohort month and month index of each 2023 item of a 2023 cohort user."""
    return cohorts.cohort_index(cohorts.first_purchases(tables.order_items(spark, data_dir), **window), **window)


def cohort_activity(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Revenue and distinct buyers per cohort cell."""
    return cohorts.cohort_activity(tables.order_items(spark, data_dir), **window)


def cohort_matrix(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Distinct buyers per cohort and month index t1..t12."""
    return cohorts.cohort_matrix(cohort_activity(spark, data_dir, **window))


def cohort_revenue_matrix(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Revenue per cohort and month index r1..r12."""
    return cohorts.cohort_revenue_matrix(cohort_activity(spark, data_dir, **window))


def cohort_revenue_retention(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Revenue of each cohort month as a percentage of the cohort's first month."""
    return cohorts.cohort_revenue_retention(cohort_revenue_matrix(spark, data_dir, **window))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: first and last purchase, orders, items, revenue, months active."""
    return cohorts.customer_value(tables.order_items(spark, data_dir))


def cohort_retention_by_country(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Retention matrix per buyer country and cohort."""
    return cohorts.cohort_retention_by_country(tables.order_items(spark, data_dir),
                                               tables.users(spark, data_dir), **window)


def approx_cohort_customers(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Cohort cells for dashboards, with distinct buyers as a double."""
    return cohorts.dashboard_cells(tables.order_items(spark, data_dir), **window)
