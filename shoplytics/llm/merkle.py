"""A Merkle tree over a table, to prove that a copy holds the same rows.

Each row is a leaf, the SHA-256 of its values. The leaves of a group (such as a
source), in order of their ids, form a tree: runs of three neighbours are hashed
into a parent until one node is left, the group's root. The groups' roots form a
tree likewise, down to the root of the whole table. Whoever knows this root can
check any row with the few hashes beside its way up.

The leaves of a tree are cut into blocks of 3**BLOCK_LEVELS neighbours. One task
builds the part of the tree above a block, and notes for each of its leaves the way
up to the block's top. The tops are leaves of a tree that is so many times smaller,
which is built likewise, until one node is left. A leaf's way to the root is its way
inside its block, followed by that of the block's top. A copy is checked by hashing
what it has with the siblings along this way.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storing import stored
from shoplytics.operators.ranking import global_positions

FAN = 3
BLOCK_LEVELS = 6
BLOCK = FAN ** BLOCK_LEVELS

# Hashes are kept as their 32 bytes, half as long as text, and turned to hex text to be hashed further.
#: Place among the siblings and their hashes in a row, for each level from below.
WAY = "array<struct<slot: int, siblings: binary>>"


class Manifest(NamedTuple):
    """A built tree: leaves (position, id, hash), ways (position, way, subroot) and the root hash."""

    leaves: DataFrame
    ways: DataFrame
    root: str | None


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of a row, in bytes: each value as its length in bytes, a colon and its text; `-` if null."""
    text = lambda c: F.col(c).cast("string")
    part = lambda c: F.when(F.col(c).isNull(), "-").otherwise(F.concat(F.octet_length(text(c)), F.lit(":"), text(c)))
    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def as_text(hashes: Column) -> Column:
    """Hashes in a row as small hex digits."""
    return F.lower(F.hex(hashes))


def _parents(hashes: list[bytes]) -> list[bytes]:
    """The hashes of the next level."""
    return [hashlib.sha256(b"".join(hashes[i : i + FAN]).hex().encode()).digest() for i in range(0, len(hashes), FAN)]


def _block_ways(hashes: list[bytes], levels: int | None) -> tuple[list[list[dict]], bytes]:
    """The way of each node of a block, and the block's top; levels: None up to the only node left."""
    ways: list[list[dict]] = [[] for _ in hashes]
    below = 1  # leaves below a node
    while len(hashes) > 1 if levels is None else below < FAN ** levels:
        steps = []
        for i in range(len(hashes)):
            start, slot = i - i % FAN, i % FAN
            steps.append({"slot": slot, "siblings": b"".join(hashes[start:i] + hashes[i + 1 : start + FAN])})
        for i, way in enumerate(ways):
            way.append(steps[i // below])
        hashes, below = _parents(hashes), below * FAN
    return ways, hashes[0]


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """(blocks, roots) of the trees over nodes(tree, size, at, hash).

    size is the number of a tree's nodes, at their place from 0; largest is the
    greatest size. Trees are numbered so that the next number is at least size
    away. blocks has a table (tree, size, at, way, top) for each round, roots the
    columns of nodes.
    """
    levels, block = BLOCK_LEVELS, BLOCK

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tree", "ascending"), ("at", "ascending")])
        sizes, hashes = table.column("size").to_pylist(), table.column("hash").to_pylist()
        ways, tops = [], []
        while len(ways) < len(sizes):
            start, size = len(ways), sizes[len(ways)]
            # either whole trees or one block of a larger tree
            found, top = _block_ways(hashes[start : start + size], None if size <= block else levels)
            ways += found
            tops += [top] * len(found)
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("siblings", pa.binary())]))
        return table.select(["tree", "size", "at"]).append_column("way", pa.array(ways, kind)).append_column("top", pa.array(tops, pa.binary()))

    own = F.col("tree") + F.floor(F.col("at") / block) * block
    shared = -1 - F.floor(F.col("tree") / block)  # of small trees that begin close together
    rounds = []
    while largest > 1:
        keyed = nodes.withColumn("block", F.when(F.col("size") > block, own).otherwise(shared))
        rounds.append(stored(keyed.groupBy("block").applyInArrow(climb, f"tree long, size long, at long, way {WAY}, top binary")))
        nodes = rounds[-1].where(F.col("at") % block == 0).select(
            "tree", F.ceil(F.col("size") / block).alias("size"), F.floor(F.col("at") / block).alias("at"), F.col("top").alias("hash"))
        largest = -(-largest // block)
    return rounds, nodes


def _descend(rounds: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The columns of ways(tree, at, way, ...), which starts at the roots, for the nodes of the lowest level."""
    for blocks in reversed(rounds):
        above = ways.withColumnsRenamed({"at": "nth", "way": "more"})
        ways = blocks.withColumn("nth", F.floor(F.col("at") / BLOCK)).join(above, ["tree", "nth"]).select(
            "tree", "at", F.concat("way", "more").alias("way"), *ways.columns[3:])
    return ways


def build_manifest(table: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "source") -> Manifest:
    """The tree over all rows of a table, whose hashes cover the named columns.

    Groups are ordered by name, null first, and rows by id, null first; rows that
    share an id are ordered by their hashes and have leaves of their own. An
    empty table has no root.
    """
    rows = table.select(F.col(group_column).alias("group"), F.col(id_column).alias("id"), row_hash(columns).alias("hash"))
    placed = stored(global_positions(rows, [("group", False), ("id", False), ("hash", False)], "position"))
    trees = placed.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    trees = stored(global_positions(trees, [("tree", False)], "at"))
    groups, largest = (n or 0 for n in trees.agg(F.count("*"), F.max("size")).first())

    # equal groups are joined null-safe; the leaves of a large one may be split over tasks
    leaves = placed.join(trees.drop("at"), placed["group"].eqNullSafe(trees["group"])).select(
        "tree", "size", (F.col("position") - F.col("tree")).alias("at"), "hash")
    rounds, roots = _climb(leaves, largest)
    roots = stored(roots.select("tree", "hash").join(trees.select("tree", F.col("at").alias("place")), "tree"))
    top_rounds, top = _climb(roots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(groups).cast("long").alias("size"), F.col("place").alias("at"), "hash"), groups)
    above = _descend(top_rounds, top.select("tree", "at", F.array().cast(WAY).alias("way")))
    above = roots.join(above.select(F.col("at").alias("place"), "way"), "place").select(
        "tree", F.lit(0).cast("long").alias("at"), "way", F.col("hash").alias("subroot"))
    ways = _descend(rounds, above).select((F.col("tree") + F.col("at")).alias("position"), "way", "subroot")
    root = top.first()
    return Manifest(placed.select("position", "id", "hash"), ways, root and root["hash"].hex())


def check_copy(manifest: Manifest, copy: DataFrame, columns: list[str], id_column: str = "doc_id") -> DataFrame:
    """Whether a copy of the table still holds each row, one result per row of the manifest.

    Columns: the id, leaf, subroot and root as built, proof_sha256 (SHA-256 of all
    siblings on the way up), folded_root (the root that follows from the copy's row)
    and verified. A row that the copy lacks isn't verified and has no folded_root.
    Where several rows of the copy share an id, one with the right content counts
    if there is one, else that of the smallest hash. Rows that only the copy has
    are ignored; other columns don't matter.
    """
    received = copy.select(F.col(id_column).alias("id"), row_hash(columns).alias("received")).distinct()
    leaves = manifest.leaves
    same = received.select(F.col("id").alias("same_id"), F.col("received").alias("same"))
    other = received.groupBy(F.col("id").alias("other_id")).agg(F.min("received").alias("other"))
    found = leaves.join(same, leaves["id"].eqNullSafe(same["same_id"]) & (leaves["hash"] == same["same"]), "left").join(
        other, leaves["id"].eqNullSafe(other["other_id"]), "left").select("position", "id", "hash", F.coalesce("same", "other").alias("received"))

    def parent(hash: Column, step: Column) -> Column:
        before = 32 * step["slot"]
        run = F.concat(F.substring(step["siblings"], F.lit(1), before), hash, F.substring(step["siblings"], before + 1, F.lit(32 * FAN)))
        return F.unhex(F.sha2(as_text(run), 256))

    root = F.lit(manifest.root).cast("string")
    checked = found.join(manifest.ways, "position").select(
        "id", "hash", "subroot", F.aggregate("way", F.expr("X''"), lambda all, step: F.concat(all, step["siblings"])).alias("siblings"),
        as_text(F.aggregate("way", F.col("received"), parent)).alias("folded"))
    return checked.select(
        F.col("id").alias(id_column), as_text(F.col("hash")).alias("leaf"), as_text(F.col("subroot")).alias("subroot"), root.alias("root"),
        F.sha2(as_text(F.col("siblings")), 256).alias("proof_sha256"), F.col("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"))
