from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplytics.llm.mixing import mix_sources, split_budget


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["a", "x"], 10), (["a", "y"], 1000), (["b", "x"], 1000), (["b", "z"], 1000), (["c", "x"], 5)],
                                   "path array<string>, tokens long")
    got = {tuple(r.path): r.budget for r in split_budget(leaves, [{"b": 3.0}, {"z": 0}], 400, 2).collect()}
    # c can use 10 of its 80; a and b share the rest 1 : 3. In a, x can use 20; y gets the rest.
    assert got == pytest.approx({("a", "x"): 20, ("a", "y"): 77.5, ("b", "x"): 292.5, ("b", "z"): 0, ("c", "x"): 10})


def test_budgets_are_met_by_whole_documents(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 4 else "de", f"s{i % 3}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    total = sum(1 + i % 7 for i in range(4000))
    mixed = mix_sources(docs, levels, {"lang": {"de": 1, "en": 1}}, total)
    got = mixed.collect()
    assert mixed.columns == [*docs.columns, "n_tokens", "epoch"]
    tokens = Counter()
    for r in got:
        tokens[r.lang, r.source] += r.n_tokens
    assert all(total / 6 - 8 < n <= total / 6 for n in tokens.values())
    seen = Counter((r.doc_id, r.epoch) for r in got)
    assert max(seen.values()) == 1 and {r.epoch for r in got if r.lang == "en"} == {0}
    assert {r.epoch for r in got if r.lang == "de"} == {0, 1, 2} or {r.epoch for r in got if r.lang == "de"} == {0, 1}
    assert sorted(got) == sorted(mix_sources(docs.repartition(7), levels, {}, total).collect())


def test_odd_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (2, None, "x"), (3, "", "x"), (4, "a " * 100_000, "y")]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, text string, lang string, epoch int, path string")
    levels = {"lang": F.col("lang")}
    got = mix_sources(docs, levels, {}).collect()
    assert Counter(r.lang for r in got)[None] == 8 and all(r.lang != "x" for r in got)
    assert mix_sources(docs.limit(0), levels, {}).collect() == []
