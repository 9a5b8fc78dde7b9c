import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import class_ngrams
from shoplytics.llm.class_ngrams import exchange_classes, score_texts


def made_up_texts(n):
    """Texts in which nouns and verbs of two made-up languages take turns."""
    rng = random.Random(8)
    for i in range(n):
        language = "ab"[i % 2]
        yield i, " ".join(f"{language}{'nv'[k % 2]}{int(rng.paretovariate(0.7)) % 3000}" for k in range(rng.randrange(1, 60)))


@pytest.mark.parametrize("frequent", [1 << 17, 50])
def test_counts_are_exact_and_classes_help(spark, monkeypatch, frequent):
    monkeypatch.setattr(class_ngrams, "FREQUENT", frequent)
    monkeypatch.setattr(class_ngrams, "OWN_WORDS", min(frequent, class_ngrams.OWN_WORDS)) if frequent > 1000 else None
    rows = [*made_up_texts(2000), (1, None), (1, ""), (1, None), (7, "New WORD new")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(4)
    got = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = lambda text: (text or "").lower().split() + [None]
    train = Counter(t for i, text in rows if i % 5 for t in tokens(text))
    total, distinct = sum(train.values()), len(train)
    expected = sorted((i, i % 5 == 0, len(tokens(t)), sum(train[w] > 0 for w in tokens(t)), total, round(sum(
        math.log10((train[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t)), 6)) for i, t in rows)
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)


@pytest.mark.parametrize("frequent", [1 << 17, 1010])
def test_words_below_the_most_frequent_have_classes_of_their_own(spark, monkeypatch, frequent):
    monkeypatch.setattr(class_ngrams, "FREQUENT", frequent)
    rng = random.Random(5)
    # made-up nouns and verbs take turns; 600 rare ones, all with the same ending, occur three times each
    rare = [(f"n{k}end", f"v{k}end") for k in range(300)] * 3
    texts = [" ".join(f"n{rng.randrange(500)} v{rng.randrange(500)}" for _ in range(20)) for _ in range(1000)]
    texts += [f"n{rng.randrange(500)} v{rng.randrange(500)} {n} v{rng.randrange(500)} n{rng.randrange(500)} {v}" for n, v in rare]
    held = ["n1 v1 n7end v2 n3 v8end", "n1 v1 v7end v2 n3 n8end"]  # in turn, and with the rare words exchanged
    docs = spark.createDataFrame([*enumerate(held), *enumerate(texts, 2)], "doc_id long, text string")
    good, bad = score_texts(docs, F.col("doc_id") > 1).where("held_out").orderBy("doc_id").collect()
    assert good.base_score == pytest.approx(bad.base_score) and good.score > bad.score + 2


def test_exchange_finds_groups_that_take_turns():
    follows = np.zeros((9, 9))
    follows[:4, 4:8] = 5 + np.arange(16).reshape(4, 4) % 3
    follows[4:8, :4] = 5
    follows[8, :4] = follows[4:8, 8] = 2
    label = exchange_classes(follows, 3)
    assert len(set(label[:4])) == len(set(label[4:8])) == 1 and len(set(label)) == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.col("doc_id") > 0).collect() == []
    one = spark.createDataFrame([(0, "a b")], "doc_id long, text string")
    assert score_texts(one, F.col("doc_id") > 0).first()[:5] == (0, True, 3, 0, 0)


def test_rows_of_a_word_may_lie_in_several_batches(spark, capsys):
    """Each word has one row with all its uses, and few rows are exchanged for it."""
    texts = spark.createDataFrame([("a b a c",)] * 40, "text string").repartition(8)
    known = np.sort(class_ngrams.find_words(pa.array(["a b"])).hash)
    follows = np.ones((class_ngrams.END + 1, class_ngrams.END + 1))
    label = np.arange(class_ngrams.END + 1) % (class_ngrams.CLASSES - 1)
    label[-1] = class_ngrams.CLASSES - 1
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = class_ngrams.likeliest_classes(texts, known, np.full(2, -1), label, follows)
        got = sorted(r.n for r in found.collect())
        capsys.readouterr()
        found.explain()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert got == [40, 40, 80]
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "context" not in plan  # a row per word, not one per word and neighbour
