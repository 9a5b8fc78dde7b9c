"""Hard negatives equal those of all pairs, and score intervals hold."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows, anchor, positives, negatives):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = []
    for a in filter(anchor, whole):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for s, p in [(s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:positives]:
            fits = [(t, n) for t, n in ranked if whole[n][0] != whole[a][0] and 80 * -s <= 100 * -t <= 100 * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def made_rows(count, size, seed=5):
    """Invented vectors in loose groups, with repeated ones and odd rows."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, size))
    rows = [(i, int(rng.integers(3)), (centers[i % 6] + rng.normal(size=size) * 0.7).round(2).tolist(), "x") for i in range(count)]
    rows += [(count + i, 1, rows[0][2], None) for i in range(12)]  # ties
    nan = float("nan")
    return rows + [(None, 1, [1.0], None), (901, None, [1.0] * size, None), (902, 1, None, None), (903, 1, [1.0, None], None),
                   (904, 1, [nan] * size, None), (905, 2, [math.inf], None), (906, 2, [], None), (907, 2, [0.0] * size, None), (908, 1, [3.0], None)]


@pytest.mark.parametrize("size,part_rows", [(10, 8192), (100, 50)])
def test_equals_all_pairs(spark, monkeypatch, size, part_rows):
    monkeypatch.setattr(hn, "PART_ROWS", part_rows)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    rows = made_rows(300, size)
    table = spark.createDataFrame(rows, SCHEMA)
    got = hn.hard_negatives(table.union(table), F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    expected = plain(rows, lambda i: i % 5 == 0, 3, 4)
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == expected


def test_intervals_hold_and_tell_rows_apart():
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(400, 128)) * 256)
    near = rows[:20] + np.floor(rng.normal(size=(20, 128)) * 20)
    low, high = hn.score_intervals(near, *hn.encode(rows))
    scores = near @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    own = scores[np.arange(20), np.arange(20), None]
    assert (high < 0.8 * own).mean() > 0.9


def test_best_are_taken_from_allowed_pairs_only():
    rng = np.random.default_rng(11)
    scores, allowed = rng.integers(-5, 5, (30, 200)).astype(float), rng.random((30, 200)) < rng.choice([0, 0.01, 0.9], (30, 1))
    rows, columns = hn._best(scores, allowed, 4)
    expected = [(i, j) for i in range(30) for j in sorted(np.flatnonzero(allowed[i]), key=lambda j: (-scores[i, j], j))[:4]]
    assert sorted(zip(rows.tolist(), columns.tolist())) == sorted(expected)


def test_large_ids_stay_exact(spark):
    first = 2 ** 62 + 1
    rows = [(first + i, label, vector, None) for i, label, vector, _ in made_rows(60, 10) if i is not None]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, positives=2, negatives=2)
    expected = plain(rows, lambda i: i % 5 == 0, 2, 2)
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_a_whole_share_finds_equal_scores_also_below_zero(spark):
    rows = [(1, 1, [1.0], None), (2, 1, [-2.0], None), (3, 2, [-2.0], None), (4, 2, [-1.0], None)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1, share=1.0)
    assert [tuple(r) for r in got.collect()] == [(1, 2, 1, 3, -2 * 256 ** 2, -2 * 256 ** 2)]


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
