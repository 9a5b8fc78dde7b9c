import random

from shoplytics.llm import language
from shoplytics.llm.language import identify_languages, in_fold, learn_languages

#: Syllables of made-up languages; two share an alphabet.
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ein öl ung ach", "cc": "до не ра ми то"}


def made_up_texts(n):
    rng = random.Random(5)
    return [(i, lang, " ".join("".join(rng.choices(s.split(), k=3)) for _ in range(rng.randrange(3, 40))))
            for i, (lang, s) in enumerate(list(SYLLABLES.items()) * n)]


def test_held_out_texts(spark):
    docs = spark.createDataFrame(made_up_texts(60), "doc_id long, lang string, text string")
    model = learn_languages(docs.where(~in_fold("doc_id", 4, 2)))
    got = identify_languages(docs.where(in_fold("doc_id", 4, 2)), model).collect()
    assert len(got) > 20
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)


def test_odd_rows(spark):
    rows = made_up_texts(20) + [(0, None, None), (0, "aa", ""), (1, "aa", "12 !? 3"), (1, "aa", "k"), (2, "aa", "KALO. " * 50_000)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, lang string, text string, score string")
    got = identify_languages(docs, learn_languages(docs)).collect()
    assert len(got) == len(rows)
    odd = {r.text: (r.lang_pred, r.score) for r in got[60:]}
    assert odd[None] == odd[""] == odd["12 !? 3"] == ("und", 0.0)
    assert odd["k"][0] in SYLLABLES and odd["KALO. " * 50_000][0] == "aa"
    none = docs.limit(0)
    assert learn_languages(none) is None
    assert identify_languages(none, None).collect() == []
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_languages_with_few_usable_rows_are_learned(spark, monkeypatch):
    """Most rows of one language are without a letter, more than the sample is large."""
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 20)
    rows = made_up_texts(20) + [(i, "cc", "12 34") for i in range(100, 4100)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert learn_languages(docs).languages == ["aa", "bb", "cc"]
