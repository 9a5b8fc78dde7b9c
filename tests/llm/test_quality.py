import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplytics.llm.quality import binomial_tail, judge_quality, measure_texts

SPACE = "[\x20\x09-\x0d]"


def counts(text):
    """The counts of a text, written plainly."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a b c", "a a a a", "x y z x y z", "é# <b> c\n\n d\r\nd\r\n", "a\x1cb \x0b c"]
    texts += ["".join(rng.choice(["ab", "c", "é", "#", " ", "  ", "\n", "\t"]) for _ in range(n)) for n in range(0, 400, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = measure_texts(docs).orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert list(map(tuple, got)) == [counts(t) for t in texts]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (40, 3000)]
    exact = [sum(math.comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(k + 1)) for k, n in cases]
    rows = spark.createDataFrame(cases, "k long, n long").select(F.exp(binomial_tail(F.col("k"), F.col("n"), 0.02)))
    assert all(math.isclose(r[0], e, rel_tol=1e-9) for r, e in zip(rows.collect(), exact))


def made_up_documents(n):
    """Good texts, a few of them with symbols, and bad ones full of symbols; made up for the test."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    for i in range(n):
        bad = i % 5 == 0
        mark = "#" if bad or i % 1000 == 1 else ""
        yield i, "en" if i % 2 else "de", " ".join(rng.choice(words) + mark for _ in range(60)), int(not bad)


def test_bad_documents_go_and_good_ones_stay(spark):
    rows = spark.createDataFrame(list(made_up_documents(12_000)), "doc_id long, lang string, text string, quality int")
    labels = rows.where("doc_id % 3 > 0").select("doc_id", "quality")
    got = judge_quality(rows.drop("quality"), labels).join(rows.select("doc_id", "quality"), "doc_id")
    shares = {r.quality: r.kept for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[0] == 0 and shares[1] > 0.99


def test_too_few_labels_reject_nothing_but_base_failures(spark):
    rows = [(i, None, t, i % 2) for i, (_, _, t, _) in enumerate(made_up_documents(40))] + [(0, "en", None, None), (0, "en", "a b", 1)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int")
    got = judge_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(r.kept != r.base_failed for r in got)
    assert sum(r.base_failed for r in got) == 2
    assert judge_quality(docs.limit(0), labels.limit(0)).collect() == []
