"""Keyed upserts of order item batches.

Rows with a NULL key go to quarantine; the remaining rows are reduced to one row
per key (the largest row by value, so the choice is deterministic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_null_keys(batch: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """``(rows with a key, rows without)``."""
    return batch.filter(F.col(key).isNotNull()), batch.filter(F.col(key).isNull())


def one_row_per_key(rows: DataFrame, key: str = "id") -> DataFrame:
    """The largest row (by value) of each key; partial aggregation friendly."""
    others = [c for c in rows.columns if c != key]
    reduced = rows.groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return reduced.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*rows.columns)


def newest_rows(log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """For each key, the row with the largest ``order`` value (a log sequence).

    An aggregate (``max_by``), so it combines map-side before the shuffle.
    """
    others = [c for c in log.columns if c not in keys]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*log.columns)
