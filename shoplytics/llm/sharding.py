"""Shards of near-equal size by sampled splitters.

Keys (hashes of texts) are sampled in proportion to the size of their rows.
Quantiles of the sample part the key space into ranges of about equal size, many
for each shard. Ranges are then measured. From those that came out overfull,
large groups of equal texts are taken as ranges of their own, and a group too
large for half a shard is subdivided by row. Whole ranges fill the shards, the
largest first, each into the emptiest shard; so equal texts stay together unless
there are too many of them.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storing import stored, written

RANGES_PER_SHARD = 64
#: Rows that a range may hold on average; larger tables get more ranges.
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 16
#: Size of a row besides its text.
ROW_BYTES = 16


def _place(key: Column, splitters: list[int]) -> Column:
    """How many of the ordered splitters are at or below key, by binary search."""
    if not splitters:
        return F.lit(0)
    values = F.expr(f"array({','.join(f'bigint({s})' for s in splitters)})")
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(splitters)) & (F.get(values, at + step - 1) <= key), at + step).otherwise(at))


def _fill(ranges: list, shards: int) -> list[tuple[int, int, int, int]]:
    """(range, piece, shard, first slot) for ranges given with their rows and bytes."""
    free = [(0, shard) for shard in range(shards)]
    slots, out = [0] * shards, []
    for r in sorted(ranges, key=lambda r: (-r.bytes, r.range, r.piece)):
        held, shard = heapq.heappop(free)
        heapq.heappush(free, (held + r.bytes, shard))
        out.append((r.range, r.piece, shard, slots[shard]))
        slots[shard] += r.rows
    return out


def shard_documents(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of docs.

    size is the text's UTF-8 bytes plus ROW_BYTES; a null text has no bytes and
    a null checksum. Slots number the rows of a shard from 0 without gaps. Rows
    that repeat an id, or all columns, are rows of their own. An empty table has
    no shards. Other columns are ignored.
    """
    text = F.col(text_column)
    rows = stored(docs.select(
        F.col(id_column).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    ranges = max(shards * RANGES_PER_SHARD, (count or 0) // ROWS_PER_RANGE)
    usual = (total or 0) / ranges

    draw = F.pmod(F.xxhash64("id", "key", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted(r.key for r in rows.where(draw * usual < F.col("size") * SAMPLES_PER_RANGE).select("key").collect())
    splitters = sorted(set(sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))
    # a table of its own: the optimizer would carry the search over splitters into filters that lack the key
    placed = written(rows.withColumn("range", _place(F.col("key"), splitters)))

    # at most `ranges` keys are larger than a usual range
    overfull = placed.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * usual)
    large = (placed.join(F.broadcast(overfull.select("range")), "range", "left_semi")
             .groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > usual).collect())
    shard_bytes = usual * RANGES_PER_SHARD
    own = [(r.key, ranges + i, int(r.bytes // (4 * usual)) + 1 if r.bytes > shard_bytes / 2 else 1)
           for i, r in enumerate(sorted(large))]
    own_ranges = docs.sparkSession.createDataFrame(own, "key long, own int, pieces int")
    parted = placed.join(F.broadcast(own_ranges), "key", "left").select(
        "id", "size", "text_crc32", "key", F.coalesce("own", "range").alias("range"),
        F.coalesce(F.pmod(F.xxhash64("id"), F.col("pieces")), F.lit(0)).cast("int").alias("piece"))

    measured = parted.groupBy("range", "piece").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()
    filled = docs.sparkSession.createDataFrame(_fill(measured, shards), "range int, piece int, shard int, first long")
    order = Window.partitionBy("range", "piece").orderBy("key", "id")
    return (parted.withColumn("row", F.row_number().over(order)).join(F.broadcast(filled), ["range", "piece"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("row") - 1).alias("slot")))
