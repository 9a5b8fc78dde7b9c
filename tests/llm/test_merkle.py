"""The manifest equals a plain version, and finds what a copy has lost."""

import hashlib
from collections import defaultdict

import pytest

from shoplytics.llm import merkle

COLUMNS = ["doc_id", "source", "text"]
H = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def climb(level, at):
    """(root, siblings of the node at a place, up to the root)."""
    siblings = []
    while len(level) > 1:
        run = level[at // 3 * 3 : at // 3 * 3 + 3]
        siblings += run[: at % 3] + run[at % 3 + 1 :]
        level = [H(level[i : i + 3]) for i in range(0, len(level), 3)]
        at //= 3
    return level[0], siblings


def plain(rows):
    """(leaf, subroot, root, proof) of every row, by row."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    roots = [climb([leaf(r) for r in groups[n]], 0)[0] for n in names]
    out = []
    for k, n in enumerate(names):
        hashes = [leaf(r) for r in groups[n]]
        root, above = climb(roots, k)
        for i, row in enumerate(groups[n]):
            out.append((row[0], hashes[i], roots[k], root, H(climb(hashes, i)[1] + above)))
    return sorted(out, key=str)


# invented rows: null and repeated values, empty and long texts, groups of 1 to 31 rows
ROWS = [(i, [None, "", "a", "é", "z"][i % 5 if i % 7 else 2], [None, "", "one\ntwo", "é" * 3000][i % 4]) for i in range(60)]
ROWS += [(60, "alone", "x"), (7, "a", "same id"), (7, "a", "same id"), (None, "a", "no id")]


@pytest.mark.parametrize("rows,block_levels", [(ROWS, 1), (ROWS, 8), (ROWS[:1], 8), ([r for r in ROWS if r[1] == "a"], 1)])
def test_manifest_equals_a_plain_version(spark, monkeypatch, rows, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** block_levels)
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = merkle.check_copy(merkle.build_manifest(table, COLUMNS), table, COLUMNS).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == plain(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_lost_and_changed_rows_are_found(spark):
    table = spark.createDataFrame(ROWS[:30], "doc_id long, source string, text string")
    copy = table.where("doc_id <> 5").selectExpr("doc_id", "source", "replace(text, '\n', '') AS text", "1 AS hash", "2 AS leaf")
    got = {r["doc_id"]: r for r in merkle.check_copy(merkle.build_manifest(table, COLUMNS), copy, COLUMNS).collect()}
    assert len(got) == 30
    assert {i for i, r in got.items() if not r["verified"]} == {5} | {i for i, _, t in ROWS[:30] if t and "\n" in t}
    assert got[5]["folded_root"] is None


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, source string, text string")
    manifest = merkle.build_manifest(table, COLUMNS)
    assert manifest.root is None and merkle.check_copy(manifest, table, COLUMNS).count() == 0


def test_levels_are_climbed_together(spark):
    """The number of stages doesn't follow the number of levels."""
    table = spark.createDataFrame([(i, "ab"[i > 90], "x") for i in range(100)], "doc_id long, source string, text string")
    spark.sparkContext.setJobGroup("climb", "manifest and check")
    try:
        assert merkle.check_copy(merkle.build_manifest(table, COLUMNS), table, COLUMNS).where("verified").count() == 100
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("climb") for s in status.getJobInfo(job).stageIds if status.getStageInfo(s)}
    assert 0 < len(stages) < 150
