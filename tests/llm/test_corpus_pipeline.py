import random

import corpus_pipeline


def made_up_documents():
    """Documents of two made-up languages with copies, odd rows and made-up personal data."""
    rng = random.Random(9)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "sch ein öl ung ach".split()}
    for i in range(80):
        lang = "ab"[i % 2] * 2
        text = " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
        yield i, text, lang, f"s{i % 3}", len(text)
        if i % 10 == 0:
            yield i + 1000, text + " Tail", lang, "s0", len(text) + 5
    yield 200, "call +1 (017) 555-7713 " + "kalo " * 30, None, None, None
    yield from [(201, None, "aa", "s1", None), (202, "", "aa", "s1", 0), (None, "12 34", "aa", None, 5), (3, "lomi", None, "s1", 4)]


def test_each_stage(spark):
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.createDataFrame(list(made_up_documents()), "doc_id long, text string, lang string, source string, n_chars long")
    counts, texts = [], {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""))
        counts.append(docs.count())
        if name != "pieces":
            assert docs.columns == names
            texts[name] = {r.text for r in docs.collect()}
    assert counts[:3] == [90, 82, 82] and counts[3] == counts[4] > 40
    assert any("555-7713" in t for t in texts["near duplicates"]) and not any("555-7713" in t for t in texts["personal data"])
    assert all(r.piece_ids for r in docs.collect())


def test_documents_without_languages_stay(spark):
    rows = [(i, text, None, source, n) for i, text, _, source, n in made_up_documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""))
        counts.append(docs.count())
    assert counts[:3] == [90, 82, 82] and counts[3] == counts[4] > 40


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""))
    assert docs.count() == 0


def test_documents_labelled_undetermined_stay(spark):
    rows = [(i, text, "und", source, n) for i, text, _, source, n in made_up_documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 90
