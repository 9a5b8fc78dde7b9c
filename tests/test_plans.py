"""Plan shape: built-in expressions only, scans pruned, hot keys split."""

import pytest

from shoplytics.cli import REPORTS
from shoplytics.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CHEAP = ["churn_by_traffic_source", "churn_by_brand", "cohort_activity", "duplicate_order_items",
         "quantity_outliers", "last_purchase", "orphan_order_items", "key_violations"]


def test_no_python_udfs_in_relational_reports(spark, sf001):
    for name in CHEAP:
        plan = plan_of(REPORTS[name](spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


#: Settings under which a join splits even the small partitions of a test.
EAGER_TO_SPLIT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("name", ["labelled_items", "churn_by_brand", "churn_by_distribution_center", "orphan_order_items"])
def test_items_of_a_hot_buyer_are_split(spark, sf001, tmp_path, name):
    for table in ("order_item", "products", "users"):
        tables.read_named(spark, sf001, table).repartition(8).write.parquet(f"{tmp_path}/{table}.parquet")
    before = {k: spark.conf.get(k, None) for k in EAGER_TO_SPLIT}
    for k, v in (EAGER_TO_SPLIT | {"spark.sql.files.openCostInBytes": "1g"}).items():
        spark.conf.set(k, v)
    try:
        df = REPORTS[name](spark, str(tmp_path))
        df.collect()
        assert "skew=true" in plan_of(df)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_scan_reads_only_needed_columns(spark, sf001):
    df = REPORTS["last_purchase"](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,status:string,created_at:timestamp_ntz>" in plan
    assert "PushedFilters" in plan and "created_at" in plan.split("PushedFilters")[1][:300]
