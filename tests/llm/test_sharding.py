import random
import zlib
from collections import defaultdict

from shoplytics.llm.sharding import shard_documents


def check(rows, got, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (i, len((t or "").encode()) + 16, None if t is None else zlib.crc32(t.encode())) for i, t in rows)
    slots, sizes = defaultdict(list), [0] * shards
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_shards_are_even_and_keep_equal_texts(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcé") * rng.randrange(900) + str(i // 3)) for i in range(6000)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 40).collect()
    sizes = check(rows, got, 40)
    assert max(sizes) < 1.02 * min(sizes)
    together = defaultdict(set)
    texts = dict(rows)
    for r in got:
        together[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in together.values())


def test_a_large_group_of_copies_is_subdivided(spark):
    rows = [(i, "x" * 500 if i % 3 == 0 else f"{i}" * 80) for i in range(6000)]
    sizes = check(rows, shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect(), 10)
    assert max(sizes) < 1.05 * min(sizes)


def test_texts_of_very_uneven_length(spark):
    rng = random.Random(5)
    rows = [(i, f"{i} " + "word " * int(rng.paretovariate(0.9))) for i in range(3000)] + [(-1, "long " * 20_000)]
    check(rows, shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect(), 40)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (1, "a"), (2, ""), (None, "b"), (7, "long " * 100_000)]
    docs = spark.createDataFrame([(*r, 0, "k") for r in rows], "doc_id long, text string, shard int, key string")
    got = shard_documents(docs, 3).collect()
    assert len(got) == len(rows)
    alone = {r.shard: r.size for r in got if r.doc_id == 7}
    assert not set(alone) & {r.shard for r in got if r.doc_id != 7}
    assert shard_documents(docs.limit(0), 3).collect() == []
