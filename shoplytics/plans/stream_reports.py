"""Streaming jobs over a data folder.

The order item and sales tables of the folder are read as file streams; the
checkpoints and sinks live under the shared folder, so running a job again
resumes where it stopped and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.plans.storage import table_root
from shoplytics.sources import tables
from shoplytics.streaming import jobs


def _root(spark: SparkSession, data_dir: str) -> str:
    return table_root(spark, data_dir, "streams")


def streaming_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid 2023 purchase per buyer, maintained from the item stream."""
    return jobs.last_purchase(spark, tables.table_path(data_dir, "order_item"), _root(spark, data_dir))


def streaming_dedup_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order item row once, from the item stream."""
    return jobs.dedup_order_items(spark, tables.table_path(data_dir, "order_item"),
                                  _root(spark, data_dir))


def streaming_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort cells maintained from the item stream, late rows included."""
    return jobs.cohort_activity(spark, tables.table_path(data_dir, "order_item"),
                                _root(spark, data_dir))


def streaming_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows ingested as export files arrive."""
    return jobs.sales_ingest(spark, tables.table_path(data_dir, "sales_raw"), _root(spark, data_dir))


def streaming_rfm_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-customer RFM totals maintained from the sales line stream."""
    return jobs.rfm_metrics(spark, tables.table_path(data_dir, "sales_raw"), _root(spark, data_dir),
                            as_of=as_of)
