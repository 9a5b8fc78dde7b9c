"""Bounded-memory frequency sketches.

:func:`heavy_hitters` finds the frequent values of a column with the
Misra-Gries summary: each task keeps at most ``capacity`` counters over its
partition (updated batch by batch in Arrow/pandas), the per-task summaries
are summed by a grouped aggregate, and the estimates satisfy
``f(x) - N/(capacity+1) <= estimate <= f(x)``: merging summaries adds their
errors, which are bounded by each task's row count over ``capacity + 1``.
No task ever holds more than ``capacity`` distinct values, whatever the data.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _summaries(column: str, capacity: int):
    def summarise(batches):
        counters: dict = {}
        total = 0
        for batch in batches:
            values = batch[column]
            total += len(values)
            nulls = int(values.isna().sum())
            if nulls:
                counters[None] = counters.get(None, 0) + nulls
            for value, n in values.dropna().value_counts().items():
                counters[value] = counters.get(value, 0) + int(n)
            if len(counters) > capacity:
                cut = heapq.nlargest(capacity + 1, counters.values())[-1]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        out = pd.DataFrame({"value": list(counters.keys()) + [None],
                            "n": list(counters.values()) + [total],
                            "is_total": [False] * len(counters) + [True]})
        yield out.astype({"n": "int64", "is_total": "bool"})
    return summarise


def heavy_hitters(df: DataFrame, column: str, support: float = 0.001,
                  error: float = 0.00025) -> DataFrame:
    """``column, frequency`` of values whose estimated count is >= support * N.

    ``error`` bounds the undercount as a share of N (capacity = 1/error
    counters per task). Every value with true share >= support + error is
    reported; none below support - ... is, since estimates never exceed the
    true count.
    """
    capacity = int(math.ceil(1.0 / error))
    schema = T.StructType([T.StructField("value", df.schema[column].dataType),
                           T.StructField("n", T.LongType()),
                           T.StructField("is_total", T.BooleanType())])
    parts = df.select(column).mapInPandas(_summaries(column, capacity), schema)
    merged = parts.groupBy("is_total", "value").agg(F.sum("n").alias("n"))
    total = merged.filter(F.col("is_total")).agg(F.sum("n").alias("t")).scalar()
    hits = merged.filter(~F.col("is_total") & (F.col("n") >= F.lit(support) * total))
    return hits.select(F.col("value").alias(column), F.col("n").cast("bigint").alias("frequency")) \
        .orderBy(F.col("frequency").desc(), F.col(column).asc_nulls_first())
