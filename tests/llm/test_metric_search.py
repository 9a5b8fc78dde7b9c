import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import metric_search
from shoplytics.llm.metric_search import nearest_vectors


@pytest.mark.parametrize("part_rows,queries", [(8192, 4096), (300, 17)])
def test_results_equal_those_of_all_pairs(spark, monkeypatch, part_rows, queries):
    monkeypatch.setattr(metric_search, "PART_ROWS", part_rows)
    monkeypatch.setattr(metric_search, "BLOCK_QUERIES", queries)
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(8, 12))
    vectors = centers[rng.integers(0, 8, 1500)] * rng.uniform(0.5, 1.5, (1500, 1)) + rng.normal(size=(1500, 12)) / 5
    vectors[::3] = vectors[0]  # a third of all rows are copies
    vectors = vectors.astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    got = sorted(map(tuple, nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect()))
    whole = np.floor(vectors.astype(float) * 64)
    expected = []
    for q in range(0, 1500, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert got == expected


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [1.0]),
            (6, [-1.0, 2.0]), (None, [1.0, 1.0]), (7, [])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(docs, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert list(map(tuple, got)) == [(0, 1, 5, 4096), (0, 2, 7, 0), (0, 3, 6, -4096)]
    assert nearest_vectors(docs.limit(0), F.lit(True)).collect() == []
