"""Heavy hitters against brute force; models against held-out data."""

import random

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import churn, models, rfm, sales, sketches
from shoplytics.sources import tables


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    # one value holds a third of the rows, a few are common, many are rare
    values = ["hot"] * 3000 + [f"warm{i}" for i in range(20) for _ in range(150)]
    values += [f"rare{rng.randint(0, 5000)}" for _ in range(3000)] + [None] * 40
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(6)
    n = len(values)
    support, error = 0.01, 0.002
    got = {r["name"]: r["frequency"] for r in sketches.heavy_hitters(df, "name", support, error).collect()}
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    for name, est in got.items():
        assert exact[name] - error * n <= est <= exact[name]
        assert est >= support * n
    for name, f in exact.items():
        if f >= (support + error) * n:
            assert name in got


def test_churn_model_beats_chance_on_held_out_buyers(spark, sf001):
    items = tables.order_items(spark, sf001)
    labels = churn.buyer_labels(items)
    features = models.buyer_features(items, tables.users(spark, sf001), labels).cache()
    scores, auc = models.churn_model(features)
    assert scores.count() == labels.count()
    assert auc > 0.6
    assert scores.filter(~F.col("churn_probability").between(0, 1)).count() == 0


def test_features_do_not_see_the_last_90_days(spark, sf001):
    items, users = tables.order_items(spark, sf001), tables.users(spark, sf001)
    labels = churn.buyer_labels(items).cache()
    cutoff = F.lit("2023-10-02 00:00:00").cast("timestamp_ntz")
    late = F.col("created_at") > cutoff
    changed = (items.filter(~late | (F.col("id") % 2 == 0) | F.col("created_at").isNull())
               .withColumn("sale_price", F.when(late, F.col("sale_price") * 0).otherwise(F.col("sale_price")).cast("decimal(18,4)"))
               .withColumn("status", F.when(F.col("returned_at") > cutoff, "Complete").otherwise(F.col("status"))))
    first, second = (models.buyer_features(i, users, labels) for i in (items, changed))
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_clusters_need_every_metric(spark):
    rows = [("a", 1, 2, 3.0), ("b", 2, 3, None), ("c", 5, 1, 2.0)]
    with pytest.raises(Exception):
        models.rfm_clusters(spark.createDataFrame(rows, "customername string, r int, f long, m double"), k=2).collect()


def test_rfm_clusters_cover_every_customer(spark, sf001):
    clean = sales.clean_sales(sales.typed_sales(tables.sales_raw(spark, sf001)))
    metrics = rfm.rfm_metrics(clean, as_of="2025-01-01").cache()
    clusters = models.rfm_clusters(metrics, k=3)
    assert clusters.count() == metrics.count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}
