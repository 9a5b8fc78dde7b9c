"""Streaming jobs over order items and the sales export.

Each ``run_*`` function takes the input path (a Parquet file or a folder of
files that keeps receiving new files), a shared output root, and optional
``max_files_per_trigger``; it processes everything available (trigger
``availableNow``) and returns the result view. Restarting with the same root
resumes from the checkpoint: files already processed are not read again, and a
batch that was being written is written again without its rows counting twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.functions.expressions import (
    date_literal, not_excluded, ts_literal, valid_purchase, whole_days,
)
from shoplytics.operators import churn, cohorts, sales
from shoplytics.sources import schemas
from shoplytics.streaming.runtime import (
    append_to, current_state, file_stream, run, update_state, use_rocksdb,
)


def _roots(root: str, name: str, *period) -> tuple[str, str]:
    """Checkpoint and sink of a job; each period analysed has state of its own."""
    root = root.rstrip("/")
    if period:
        name += "-" + "-".join(re.sub(r"[^0-9A-Za-z]", "", str(p)) for p in period)
    return f"{root}/{name}/checkpoint", f"{root}/{name}/sink"


# ------------------------------------------------------------ deduplication

def dedup_order_items(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each distinct order item row once; late rows are never dropped.

    The set of rows already emitted lives in the streaming state (no
    watermark, so no row is ever considered too late).
    """
    use_rocksdb(spark)
    checkpoint, sink = _roots(root, "dedup_order_items")
    stream = file_stream(spark, source, schemas.ORDER_ITEM, max_files_per_trigger)
    run(append_to(stream.dropDuplicates(), sink), checkpoint)
    return spark.read.schema(schemas.ORDER_ITEM).parquet(sink)


# ------------------------------------------------------------ last purchase

def last_purchase(spark: SparkSession, source: str, root: str, start=churn.START, end=churn.END,
                  as_of=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each buyer's latest valid purchase; late rows update the state."""
    use_rocksdb(spark)
    checkpoint, sink = _roots(root, "last_purchase", start, end)
    stream = file_stream(spark, source, schemas.ORDER_ITEM, max_files_per_trigger)
    latest = (stream.filter(valid_purchase(start, end))
              .groupBy("user_id").agg(F.max("created_at").alias("latest_date")))
    run(update_state(latest, sink), checkpoint)
    current = current_state(spark, sink, "user_id long, latest_date timestamp_ntz", ["user_id"])
    as_of_ts = ts_literal(as_of if as_of is not None else end)
    return current.withColumn("days_idle", whole_days(F.col("latest_date"), as_of_ts))


# ---------------------------------------------------------- cohort activity

_MONTHS = ("user_id long, month timestamp_ntz, first_in_month timestamp_ntz, revenue decimal(28,4), "
           "n_in_window long")


def cohort_activity(spark: SparkSession, source: str, root: str, start=cohorts.START,
                    end=cohorts.END, periods: int = cohorts.PERIODS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Cohort cells kept current as items (late ones included) arrive.

    The state is one row per (user, calendar month): first purchase time,
    in-window revenue and item count. Each batch adds the state rows it has
    changed. The cells are computed from the newest ones when all input is
    read, so a late row that moves a first purchase revises all its cells.
    """
    use_rocksdb(spark)
    checkpoint, state_sink = _roots(root, "cohort_user_months", start, end)
    stream = file_stream(spark, source, schemas.ORDER_ITEM, max_files_per_trigger)
    in_window = F.col("created_at").between(ts_literal(start), ts_literal(end))
    months = (stream.filter(not_excluded("status"))
              .groupBy("user_id", F.date_trunc("month", F.col("created_at")).alias("month"))
              .agg(F.min("created_at").alias("first_in_month"),
                   F.sum(F.when(in_window, F.col("sale_price"))).cast("decimal(28,4)").alias("revenue"),
                   F.count_if(in_window).alias("n_in_window")))

    run(update_state(months, state_sink), checkpoint)
    state = current_state(spark, state_sink, _MONTHS, ["user_id", "month"])
    state = state.withColumn("first_date", F.min("first_in_month").over(Window.partitionBy("user_id")))
    return cohorts.cohort_cells(state, start, end, periods)


# ------------------------------------------------------------- sales ingest

_ERRORS = "ordernumber_text string, customername string, column string, raw_value string"


def _start_quarantine(stream: DataFrame, root: str, name: str):
    checkpoint, quarantine = _roots(root, name)
    return run(append_to(sales.parse_errors(stream), quarantine), checkpoint, until_done=False)


def sales_ingest(spark: SparkSession, source: str, root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Retype the sales export as files arrive; bad rows go to quarantine.

    The two outputs are streams of their own that run side by side, so each
    keeps its place in the input.
    """
    checkpoint, typed_sink = _roots(root, "sales_ingest")
    stream = file_stream(spark, source, schemas.SALES_RAW, max_files_per_trigger)

    quarantine_query = _start_quarantine(stream, root, "sales_quarantine")
    run(append_to(sales.typed_sales(stream), typed_sink), checkpoint)
    quarantine_query.awaitTermination()
    return spark.read.schema(schemas.SALES).parquet(typed_sink)


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows written by :func:`sales_ingest`."""
    return spark.read.schema(_ERRORS).parquet(_roots(root, "sales_quarantine")[1])


# -------------------------------------------------------------- RFM metrics

_TOTALS = ("customername string, quantityordered decimal(18,4), complete boolean, n long, last_date date, "
           "sales_sum decimal(28,4)")


def rfm_metrics(spark: SparkSession, source: str, root: str, as_of=None, k: float = 1.5,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer recency, frequency and monetary totals from the line stream.

    Outlier fences depend on every line, so the state keeps totals per
    (customer, quantity, complete?) -- small because quantities repeat -- and
    the fences are applied when the result is read: the quantity histogram
    of all typed lines gives the exact quartiles, and only complete lines
    inside the fences are summed per customer. Unparseable lines go to a
    quarantine sink.
    """
    use_rocksdb(spark)
    checkpoint, state_sink = _roots(root, "rfm_state")
    stream = file_stream(spark, source, schemas.SALES_RAW, max_files_per_trigger)
    quarantine_query = _start_quarantine(stream, root, "rfm_quarantine")
    typed = sales.typed_sales(stream)
    complete = F.lit(True)
    for c in schemas.SALES_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    state = (typed.groupBy("customername", "quantityordered", complete.alias("complete"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("orderdate").alias("last_date"),
                  F.sum("sales").cast("decimal(28,4)").alias("sales_sum")))
    run(update_state(state, state_sink), checkpoint)
    quarantine_query.awaitTermination()
    current = current_state(spark, state_sink, _TOTALS, ["customername", "quantityordered", "complete"])
    return metrics_from_state(current, as_of, k)


def metrics_from_state(current: DataFrame, as_of=None, k: float = 1.5) -> DataFrame:
    """``customername, r, f, m`` from per (customer, quantity) totals."""
    hist = (current.filter(F.col("quantityordered").isNotNull())
            .groupBy("quantityordered").agg(F.sum("n").alias("n")))
    qs = hist.agg(F.percentile(F.col("quantityordered").cast("double"), [0.25, 0.75],
                               F.col("n")).alias("_q"))
    fences = sales._fences_from_quartiles(qs, k)
    lower = fences.select("lower").scalar()
    upper = fences.select("upper").scalar()
    q = F.col("quantityordered").cast("double")
    kept = current.filter(F.col("complete") & (q >= lower) & (q <= upper))
    as_of_col = F.current_date() if as_of is None else date_literal(as_of)
    return (kept.groupBy("customername")
            .agg(F.max("last_date").alias("_last"), F.sum("n").alias("f"),
                 F.sum("sales_sum").alias("_m"))
            .select("customername",
                    F.datediff(as_of_col, F.col("_last")).cast("int").alias("r"),
                    F.col("f").cast("bigint"), F.col("_m").cast("double").alias("m")))
