"""Hard negatives for contrastive training, found by rotated one-bit codes.

A hard negative of an anchor is a row of another label that scores almost as high
as one of the anchor's positives, its nearest rows of the same label.

Each vector is rotated, and of each component only the sign is kept: a code of one
bit per dimension. Stored beside it is the code's alignment, the cosine between
code and vector. An anchor's own components are rounded to eight bits, so its
product with a code is an exact sum of small whole numbers. What the code doesn't
tell of a vector is perpendicular to it, so by the Cauchy-Schwarz inequality the true
score lies in an interval around that estimate. This always holds, not just
probably. Only rows whose interval reaches the scores asked for are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storing import stored
from shoplytics.llm.vectors import is_complete, to_matrix, whole_numbers

#: Rows per part, anchors per block, and anchors that a task looks up at once.
PART_ROWS, BLOCK_ANCHORS, TOGETHER = 8192, 4096, 64
#: Bits to which an anchor's components are rounded.
PLANES = 8


def rotate(vectors: np.ndarray) -> np.ndarray:
    """A fixed random rotation: signs, then a Hadamard transform, twice. The width is a power of two."""
    count, width = vectors.shape
    for signs in np.random.default_rng(7).choice([-1.0, 1.0], (2, width)):
        vectors, half = vectors * signs, 1
        while half < width:
            pairs = vectors.reshape(count, width // (2 * half), 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, width)
            half *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignments, lengths) of the rows; a zero vector is aligned by definition."""
    turned = rotate(vectors)
    lengths = np.sqrt((vectors ** 2).sum(1))
    aligned = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1]) / np.where(lengths > 0, lengths, 1)
    return _words(turned > 0), np.where(lengths > 0, np.minimum(aligned, 1), 1), lengths


def score_intervals(anchors: np.ndarray, codes: np.ndarray, aligned: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(low, high) for the inner product of every anchor with every coded row."""
    turned, width = rotate(anchors), anchors.shape[1]
    least = turned.min(1, keepdims=True)
    step = np.maximum(turned.max(1, keepdims=True) - least, 1e-30) / (2 ** PLANES - 1)
    levels = np.rint((turned - least) / step)
    rounding = np.sqrt(((turned - least - step * levels) ** 2).sum(1, keepdims=True))
    total, sums = np.zeros((len(codes), 1), np.float32), np.zeros((len(anchors), len(codes)), np.float32)
    for w in range(codes.shape[1]):  # 64 dimensions at a time, so that few signs are unpacked at once
        signs = 2 * np.unpackbits(codes[:, w, None].copy().view(np.uint8), axis=1).astype(np.float32) - 1
        total += signs.sum(1, keepdims=True)
        sums += levels[:, 64 * w:64 * w + 64].astype(np.float32) @ signs.T
    product = least * total.T + step * sums
    estimate = product / np.sqrt(width)  # of the anchor's part along the code
    square = (anchors ** 2).sum(1, keepdims=True)
    across = np.sqrt(np.maximum(square - np.maximum(np.abs(estimate) - rounding, 0) ** 2, 0))
    spread = aligned * rounding + np.sqrt(1 - aligned ** 2) * across
    slack = 1e-6 * (1 + np.sqrt(square) * lengths)  # for rounding in floating point
    return lengths * (aligned * estimate - spread) - slack, lengths * (aligned * estimate + spread) + slack


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of each row's highest allowed scores; of equal ones the first columns."""
    best = []
    for row, fits in enumerate(allowed):
        places = np.flatnonzero(fits)  # mostly a few of all columns
        if len(places) > count:
            order = scores[row, places].astype(np.int64) * len(fits) - places
            places = places[np.argpartition(order, len(places) - count)[len(places) - count:]]
        best.append(places)
    return np.repeat(np.arange(len(best)), [len(places) for places in best]), np.concatenate(best)


def _coded(rows: DataFrame, width: int) -> DataFrame:
    """rows with the columns code, aligned and length."""
    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, aligned, lengths = encode(to_matrix(pa.chunked_array([batch.column("vector")]), width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(aligned), pa.array(lengths)],
                names=[*batch.schema.names, "code", "aligned", "length"])

    return rows.mapInArrow(add_codes, f"{_fields(rows)}, code binary, aligned double, length double")


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _search(anchors: DataFrame, rows: DataFrame, parts: int, blocks: int, width: int, count: int, share: float | None) -> DataFrame:
    """The best rows of each part for every anchor: positives, or negatives where share is given.

    Anchors that look for negatives have a list of their positives with scores.
    """
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # both sides come from the same table, so the anchors' columns get names of their own
    left = anchors.withColumn("block", place(blocks)).withColumn("part", every(parts)).toDF(
        *[f"own_{c}" for c in anchors.columns], "own_block", "own_part")
    right = rows.withColumn("part", place(parts)).withColumn("block", every(blocks))
    percent = round(100 * (share or 0))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        right = right.sort_by("id")
        ids, labels = right.column("id").to_numpy(), right.column("label").to_numpy()
        vectors = to_matrix(right.column("vector"), width)
        codes = np.frombuffer(b"".join(right.column("code").to_pylist()), np.uint64).reshape(-1, width // 64)
        aligned, lengths = right.column("aligned").to_numpy(), right.column("length").to_numpy()
        for at in range(0, left.num_rows if len(ids) else 0, TOGETHER):
            some = left.slice(at, TOGETHER)
            own, label = some.column("own_id").to_numpy(), some.column("own_label").to_numpy()
            queries = to_matrix(some.column("own_vector"), width)
            low, high = score_intervals(queries, codes, aligned, lengths)
            same = label[:, None] == labels
            if share is None:
                asked = same & (own[:, None] != ids)
                # as many rows surely score as high as the count-th best lower end
                if len(ids) > count:
                    asked &= high >= -np.partition(-np.where(asked, low, -np.inf), count - 1, axis=1)[:, count - 1, None]
            else:
                positives = some.column("own_positives").to_pylist()
                most = max(map(len, positives))
                near = np.array([[x["id"] for x in p] + [0] * (most - len(p)) for p in positives])
                top = np.array([[x["score"] for x in p] + [np.nan] * (most - len(p)) for p in positives], dtype=float)
                top[percent * top > 100 * top] = np.nan  # no score is between a negative one and a part of it
                asked = ~same & (100 * high >= percent * np.fmin.reduce(top, 1)[:, None]) & (low <= np.fmax.reduce(top, 1)[:, None])
            reached = asked.any(0)
            if not reached.any():
                continue
            scores, asked, reached_ids = queries @ vectors[reached].T, asked[:, reached], ids[reached]
            if share is None:
                i, j = _best(scores, asked, count)
                score = scores[i, j].astype(np.int64)
                found.append(np.stack([own[i], own[i], score, reached_ids[j], score]))
                continue
            for k in range(most):
                i, j = _best(scores, asked & (scores <= top[:, k, None]) & (100 * scores >= percent * top[:, k, None]), count)
                found.append(np.stack([own[i], near[i, k], top[i, k].astype(np.int64), reached_ids[j], scores[i, j].astype(np.int64)]))
        names = ("anchor_id", "positive_id", "positive_score", "near_id", "near_score")
        return pa.table(dict(zip(names, np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1))))

    return left.groupBy("own_part", "own_block").cogroup(right.groupBy("part", "block")).applyInArrow(
        search, "anchor_id long, positive_id long, positive_score long, near_id long, near_score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: float = 0.8,
                   scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    An anchor's positives are its best rows of the same label. For each of them,
    the best rows of other labels are returned that score at most as high, and at
    least share (in whole hundredths) of it. The score is the inner product of
    the vectors, each component times scale and rounded down; equal scores are
    ranked by id. A positive of negative score has no such rows.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part. Of rows that share an id, the one with the largest label
    and vector counts. Shorter vectors end in zeros. Other columns are ignored.
    """
    vector, label = F.col(vector_column), F.col(label_column)
    whole = vectors.where(F.col(id_column).isNotNull() & label.isNotNull() & is_complete(vector)).select(
        F.col(id_column).cast("long").alias("id"), F.struct(label.alias("label"), whole_numbers(vector, scale).alias("vector"),
                                                            F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = whole.groupBy("id").agg(F.max("row").alias("row")).select(
        "id", F.xxhash64("row.label").alias("label"), "row.vector", "row.anchor")
    size = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(64, 1 << max(size - 1, 0).bit_length())
    rows = stored(_coded(rows, width))
    total, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts, blocks = max(1, -(-total // PART_ROWS)), max(1, -(-asked // BLOCK_ANCHORS))
    anchors = rows.where("anchor").select("id", "label", "vector")
    rows = rows.drop("anchor")

    def ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("near_score"), "near_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    same = ranked(_search(anchors, rows, parts, blocks, width, positives, None), ["anchor_id"], positives)
    lists = same.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("near_id").alias("id"), F.col("near_score").alias("score"))).alias("positives"))
    other = _search(stored(anchors.join(lists, "id")), rows, parts, blocks, width, negatives, share)
    return ranked(other, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("near_id").alias("negative_id"), "positive_score", F.col("near_score").alias("negative_score"))
