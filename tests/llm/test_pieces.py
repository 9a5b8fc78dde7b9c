import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from shoplytics.llm.pieces import PieceVocabulary, decode_texts, encode_texts

ODD = [None, "", "a", " a", "  a  b ", "\n\n\tx\r\n y", "é ñ 漢字 🙂 \x00\x01", "aaaaaaa baaaab", "tthhee", "ab" * 40 + "\n" + "yz" * 50,
       "def f(x):\n    return x  # ok", "Unbelievable internationalisation!", "long " * 50_000]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_those_of_the_library(model):
    rng = random.Random(4)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("aeinrst  \nTh,.é", k=rng.randrange(90))) for _ in range(3000)]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    vocabulary = PieceVocabulary(model)
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected
    assert vocabulary.encode(pa.array(texts[::-1])).to_pylist() == expected[::-1]


def test_round_trip_over_rows(spark, model):
    docs = spark.createDataFrame([(i % 5, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string")
    got = decode_texts(encode_texts(docs, model), model)
    assert got.columns == ["doc_id", "text", "piece_ids", "decoded"]
    rows = got.collect()
    assert len(rows) == len(ODD) and all(r.text == r.decoded for r in rows)
    assert {r.text: r.piece_ids for r in rows if not r.text} == {None: None, "": []}
    assert encode_texts(docs.limit(0), model).collect() == []
