"""RFM scoring: exact distributed tiles, codes, segments, approximate tiles."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.operators import ranking, rfm


def metrics_g3(spark):
    rows = [("a", 10, 5, 500.0), ("b", 10, 1, 100.0), ("c", 30, 1, 700.0), ("d", 50, 3, 300.0),
            ("e", 70, 3, 200.0), ("f", 90, 9, 600.0), ("g", 200, 2, 400.0)]
    return spark.createDataFrame(rows, "customername string, r int, f long, m double")


def test_golden_codes(spark):
    codes = rfm.rfm_codes(rfm.rfm_scores(metrics_g3(spark)))
    got = {r["customername"]: r["rfm"] for r in codes.collect()}
    assert got == {"a": "443", "b": "511", "c": "315", "d": "222", "e": "231", "f": "154",
                   "g": "122"}


@pytest.mark.parametrize("n", [1, 2, 5, 7, 13, 100, 257])
def test_distributed_tiles_equal_ntile(spark, n):
    rng = random.Random(n)
    rows = [(f"c{i:04d}", rng.randint(0, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "name string, v int").repartition(5)
    ours = ranking.exact_ntile(df, [("v", True), ("name", False)], 5, "tile")
    ref = df.withColumn("ref", F.ntile(5).over(Window.orderBy(F.col("v").desc(), "name")))
    joined = ours.join(ref, ["name", "v"])
    assert joined.count() == n
    assert joined.filter(F.col("tile") != F.col("ref")).count() == 0


def test_tile_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame([(f"c{i}", i % 3) for i in range(23)], "name string, v int")
    tiles = ranking.exact_ntile(df, [("v", False), ("name", False)], 5, "t")
    sizes = [r["count"] for r in tiles.groupBy("t").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 23


def test_positions_of_a_million_rows_with_other_columns(spark):
    """Every position once, also where Spark does not share a shuffle between its uses."""
    rows = spark.range(1_000_000).select("id", (F.xxhash64("id") % 1000).alias("v"), F.rand(1).alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ranking.global_positions(rows, [("v", False), ("id", False)], "at", "all")
        assert got.columns == ["id", "v", "other", "at", "all"]
        one = got.agg(F.count_distinct("at"), F.min("at"), F.max("at"), F.max("all")).first()
        assert tuple(one) == (1_000_000, 0, 999_999, 1_000_000)
        step = got.select("v", (F.col("at") + 1).alias("at")).alias("a").join(got.select("v", "at").alias("b"), "at")
        assert step.filter("a.v > b.v").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_segments_lookup_and_counts(spark):
    codes = rfm.rfm_codes(rfm.rfm_scores(metrics_g3(spark)))
    lookup = spark.createDataFrame([("x", "443"), ("y", "511"), ("y", "511")], "segment string, scores string")
    seg = rfm.rfm_segments(codes, lookup)
    assert sorted((r["customername"], r["segment"]) for r in seg.collect()) == [
        ("a", "x"), ("b", "y"), ("b", "y")]
    counts = [(r["segment"], r["count"]) for r in rfm.segment_counts(seg).collect()]
    assert counts == [("x", 1), ("y", 2)]
    unmatched = {r["rfm"]: r["customers"] for r in rfm.unmatched_codes(codes, lookup).collect()}
    assert set(unmatched) == {"315", "222", "231", "154", "122"}


def test_lookup_validation(spark):
    good = rfm.default_segment_lookup(spark)
    assert good.count() == 125
    assert rfm.validate_lookup(good) is good
    bad = spark.createDataFrame([("a", "111"), ("b", "111"), ("c", "61x")], "segment string, scores string")
    with pytest.raises(ValueError, match="111"):
        rfm.validate_lookup(bad)
    many = spark.createDataFrame([("a", f"{i}") for i in range(600, 630)] + [("a", "111\n")], "segment string, scores string")
    with pytest.raises(ValueError) as error:
        rfm.validate_lookup(many)
    assert all(str(i) in str(error.value) for i in range(600, 630)) and "111" in str(error.value)
    assert rfm.missing_codes(bad).count() == 124


def test_approx_scores_properties(spark):
    rng = random.Random(3)
    rows = [(f"c{i:05d}", rng.randint(0, 400), rng.randint(1, 30), round(rng.uniform(10, 9000), 2))
            for i in range(3000)]
    metrics = spark.createDataFrame(rows, "customername string, r int, f long, m double")
    exact = rfm.rfm_scores(metrics)
    approx = rfm.approx_rfm_scores(metrics, sample_rows=1500)
    joined = exact.alias("e").join(approx.alias("a"), "customername")
    for s in ["r_score", "f_score", "m_score"]:
        assert joined.filter(F.abs(F.col(f"e.{s}") - F.col(f"a.{s}")) > 1).count() == 0
        shares = [r["count"] / 3000 for r in approx.groupBy(s).count().collect()]
        assert all(0.18 <= x <= 0.22 for x in shares), shares
    scored = approx.join(metrics, "customername")
    pairs = scored.alias("x").join(scored.alias("y"), F.col("x.f") < F.col("y.f"))
    assert pairs.filter(F.col("x.f_score") > F.col("y.f_score")).count() == 0
