"""Streaming jobs equal their batch reports, across file batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import churn, cohorts, quality, rfm, sales
from shoplytics.sources import schemas, tables
from shoplytics.streaming import jobs
from tests.compare import normalise, spark_rows


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files named in arrival order (late rows last)."""
    os.makedirs(folder, exist_ok=True)
    numbered = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    for p in range(parts):
        numbered.filter(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(folder, f"part-{p:03d}"))
    return folder


def staged(spark, sample_dir, name, parts=4):
    df = tables.read_named(spark, sample_dir, name)
    base = tempfile.mkdtemp(prefix="shoplytics-stream-")
    src = os.path.join(base, "input")
    # sub-folders become separate files of one source folder
    flat = os.path.join(base, "flat")
    split_into_files(spark, df, src, parts)
    os.makedirs(flat)
    for p in sorted(os.listdir(src)):
        for f in os.listdir(os.path.join(src, p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, p, f), os.path.join(flat, f"{p}-{f}"))
    return df, flat, os.path.join(base, "out")


def test_last_purchase_over_batches_and_restart(spark, sf001):
    df, src, out = staged(spark, sf001, "order_item")
    partial = jobs.last_purchase(spark, src, out, max_files_per_trigger=1)
    again = jobs.last_purchase(spark, src, out, max_files_per_trigger=2)
    expected = normalise(spark_rows(churn.last_purchase(df)))
    assert normalise(spark_rows(again)) == expected
    assert normalise(spark_rows(partial)) == expected


@pytest.mark.parametrize("run,table", [(jobs.last_purchase, "order_item"), (jobs.cohort_activity, "order_item"),
                                       (jobs.dedup_order_items, "order_item"), (jobs.sales_ingest, "sales_raw")])
def test_files_that_come_later_and_a_stop_before_the_commit(spark, sf001, run, table):
    df, src, out = staged(spark, sf001, table, parts=3)
    later = os.path.join(os.path.dirname(src), "later")
    os.makedirs(later)
    files = sorted(os.listdir(src))
    os.rename(os.path.join(src, files[-1]), os.path.join(later, files[-1]))
    run(spark, src, out, max_files_per_trigger=1)
    # the last batch was written, but Spark stopped before it noted that
    for folder, _, names in list(os.walk(out)):
        if os.path.basename(folder) == "commits":
            last = max(int(n) for n in names if n.isdigit())
            for name in (f"{last}", f".{last}.crc"):
                os.rename(os.path.join(folder, name), os.path.join(later, f"commit-{len(os.listdir(later))}"))
    os.rename(os.path.join(later, files[-1]), os.path.join(src, files[-1]))
    got = run(spark, src, out, max_files_per_trigger=1)
    batch = {jobs.last_purchase: churn.last_purchase, jobs.cohort_activity: cohorts.cohort_activity,
             jobs.dedup_order_items: quality.distinct_rows, jobs.sales_ingest: sales.typed_sales}[run]
    assert normalise(spark_rows(got)) == normalise(spark_rows(batch(df)))


def test_dedup_equals_distinct(spark, sf001):
    df, src, out = staged(spark, sf001, "order_item")
    got = jobs.dedup_order_items(spark, src, out, max_files_per_trigger=1)
    assert normalise(spark_rows(got)) == normalise(spark_rows(quality.distinct_rows(df)))


def test_cohort_activity_revises_cells(spark, sf001):
    df, src, out = staged(spark, sf001, "order_item")
    got = jobs.cohort_activity(spark, src, out, max_files_per_trigger=1)
    assert normalise(spark_rows(got)) == normalise(spark_rows(cohorts.cohort_activity(df)))


def test_sales_ingest_exactly_once(spark, sf001):
    df, src, out = staged(spark, sf001, "sales_raw")
    jobs.sales_ingest(spark, src, out, max_files_per_trigger=1)
    got = jobs.sales_ingest(spark, src, out, max_files_per_trigger=1)
    assert normalise(spark_rows(got)) == normalise(spark_rows(sales.typed_sales(df)))
    assert jobs.sales_quarantine(spark, out).count() == sales.parse_errors(df).count()


def test_rfm_metrics_stream(spark, sf001):
    df, src, out = staged(spark, sf001, "sales_raw")
    got = jobs.rfm_metrics(spark, src, out, as_of="2025-06-30", max_files_per_trigger=1)
    expected = rfm.rfm_metrics(sales.clean_sales(sales.typed_sales(df)), as_of="2025-06-30")
    assert normalise(spark_rows(got)) == normalise(spark_rows(expected))


def test_each_period_has_its_own_stream(spark, sf001):
    df, src, out = staged(spark, sf001, "order_item", parts=2)
    for year in (2023, 2022):
        period = f"{year}-01-01 00:00:00", f"{year}-12-31 00:00:00"
        assert normalise(spark_rows(jobs.last_purchase(spark, src, out, *period))) == normalise(spark_rows(churn.last_purchase(df, *period)))


def test_the_state_of_many_batches_is_compacted(spark, sf001, monkeypatch):
    from shoplytics.sources import parts
    from shoplytics.streaming import runtime
    monkeypatch.setattr(runtime, "BATCHES", 3)
    df, src, out = staged(spark, sf001, "order_item", parts=4)
    got = jobs.last_purchase(spark, src, out, max_files_per_trigger=1)
    assert normalise(spark_rows(got)) == normalise(spark_rows(churn.last_purchase(df)))
    sinks = [f for f, _, _ in os.walk(out) if os.path.basename(f) == "sink"]
    assert [len(parts.live_parts(spark, sink)) for sink in sinks] == [1]
