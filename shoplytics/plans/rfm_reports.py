"""RFM reports over a folder holding ``sales_raw`` and ``segment_score``.

``as_of`` (the date recency is measured to) defaults to the session's current
date; scores and segments do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import rfm, sales
from shoplytics.sources import tables


def _metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    clean = sales.clean_sales(sales.typed_sales(tables.sales_raw(spark, data_dir)))
    return rfm.rfm_metrics(clean, as_of)


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = rfm.rfm_codes(rfm.rfm_scores(_metrics(spark, data_dir)))
    return rfm.rfm_segments(codes, tables.segment_score(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return _metrics(spark, data_dir, as_of)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores per customer, 5 best."""
    return rfm.rfm_scores(_metrics(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores from sampled boundaries."""
    return rfm.approx_rfm_scores(_metrics(spark, data_dir))


def rfm_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-digit RFM code per customer."""
    return rfm.rfm_codes(rfm.rfm_scores(_metrics(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of each customer by exact code match."""
    return _segments(spark, data_dir)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment, smallest first."""
    return rfm.segment_counts(_segments(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean recency, frequency, monetary value per segment."""
    scored = rfm.rfm_scores(_metrics(spark, data_dir), keep_metrics=True)
    return rfm.segment_profile(scored, tables.segment_score(spark, data_dir))


def unmatched_rfm_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held by customers but missing from the lookup."""
    codes = rfm.rfm_codes(rfm.rfm_scores(_metrics(spark, data_dir)))
    return rfm.unmatched_codes(codes, tables.segment_score(spark, data_dir))


def load_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated segment lookup (fails on malformed or repeated codes)."""
    return rfm.validate_lookup(tables.segment_score(spark, data_dir))


def shop_rfm_segments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """RFM scores, code and segment of the shop's buyers from order items."""
    return rfm.shop_rfm(tables.order_items(spark, data_dir),
                        tables.segment_score(spark, data_dir), as_of)


def rfm_segment_migration(spark: SparkSession, data_dir: str, start="2022-12-31", end="2023-12-31") -> DataFrame:
    """How the shop's buyers moved between RFM segments from one date to another."""
    return rfm.segment_migration(tables.order_items(spark, data_dir), tables.segment_score(spark, data_dir), start, end)
