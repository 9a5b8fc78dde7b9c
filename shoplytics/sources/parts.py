"""Tables that grow by deliveries and stay fast to read.

Each delivery is a part: a folder of its own, named by its content, so the same
delivery counts once however often it is added. A compaction writes the rows of
many small parts as one new part and notes which parts it stands for. Nothing is
deleted or changed, and a part counts from the moment Spark marks it as finished.
Readers therefore see the same rows before, during and after a compaction, and
whatever broke off counts for nothing.

    <root>/<part>/<run>/rows     the rows
    <root>/<part>/<run>/merged   names of the parts it stands for (compacted parts only)
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.store import finished, run_name

#: Parts that hold this many bytes are large enough to be left as they are.
FULL_PART = 4 << 30
#: Bytes that can be read in the time that opening a file takes, as Spark assumes by default.
OPENING = 4 << 20
_COMPACTED = "compacted-"


def fingerprint(df: DataFrame) -> str:
    """A name for the rows of ``df`` in any order: their number and two sums of hashes."""
    of = lambda seed: F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(38,0)"))
    return "-".join(str(v) for v in df.agg(F.count(F.lit(1)), of(0), of(1)).first())


def add(df: DataFrame, root: str, name: str | None = None, write_again: bool = False) -> bool:
    """Add the rows of ``df`` as one delivery; False if they were there already.

    ``name`` tells deliveries apart instead of their content, where the caller
    knows better, such as the number of a stream's batch. A stream also has to
    ``write_again`` what is there, as Spark expects it to process every batch;
    the delivery still counts once.
    """
    name = name or fingerprint(df)
    if not write_again and finished(df.sparkSession, f"{root}/{name}/*/rows"):
        return False
    df.write.parquet(f"{root}/{name}/{run_name()}/rows")
    return True


def live_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Folders to read, by part name.

    Compactions are followed in order. One counts only if all parts that it
    stands for are still there, so two that ran at the same time do no harm.
    """
    parts: dict[str, str] = {}
    for folder in finished(spark, f"{root}/*/*/rows"):
        parts.setdefault(folder.split("/")[-3], folder)
    live = {name: folder for name, folder in parts.items() if not name.startswith(_COMPACTED)}
    compacted = {name: folder for name, folder in parts.items() if name.startswith(_COMPACTED)}
    if compacted:
        notes = spark.read.schema("part string, merged string").parquet(
            *[f"{folder.removesuffix('/rows')}/merged" for folder in compacted.values()])
        merged: dict[str, set] = {}
        for part, name in notes.collect():  # names only, as many as there were deliveries
            merged.setdefault(part, set()).add(name)
        for name in sorted(compacted):
            if merged[name] <= live.keys():
                live = {k: v for k, v in live.items() if k not in merged[name]} | {name: compacted[name]}
    return live


def read(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows delivered so far; an empty table before the first delivery."""
    folders = list(live_parts(spark, root).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _bytes(spark: SparkSession, folder: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def _due(sizes: dict[str, int], full: int) -> list[str]:
    """The parts worth merging: the smallest ones, up to the last that is no larger than those before it together."""
    small = sorted((name for name in sizes if sizes[name] < full), key=lambda name: (sizes[name], name))
    before, due = 0, 0
    for count, name in enumerate(small, 1):
        if sizes[name] <= max(before, OPENING):
            due = count
        before += sizes[name]
    return small[:due]


def compact(spark: SparkSession, root: str, schema, reduce: Callable[[DataFrame], DataFrame] | None = None,
            full: int = FULL_PART) -> int:
    """Write the rows of small parts as one part; returns how many it merged.

    A part stays as it is if it has ``full`` bytes, or more than all smaller ones
    together. Each time a row is rewritten, its part therefore at least doubles, or
    is too small to be worth opening, and few parts are left however many there were.

    ``reduce`` may drop rows that readers would pass over, such as older rows of
    a key; all parts smaller than ``full`` are then merged, as such rows may be in
    any of them. With fewer than two parts to merge there is nothing to do.
    """
    live = live_parts(spark, root)
    sizes = {name: _bytes(spark, folder) for name, folder in live.items()}
    merged = [name for name in live if sizes[name] < full] if reduce else _due(sizes, full)
    if len(merged) < 2:
        return 0
    run = run_name()
    name = f"{_COMPACTED}{run}-{hashlib.sha1(' '.join(sorted(merged)).encode()).hexdigest()[:12]}"
    spark.createDataFrame([(name, part) for part in merged], "part string, merged string").coalesce(1).write.parquet(
        f"{root}/{name}/{run}/merged")
    rows = spark.read.schema(schema).parquet(*[live[part] for part in merged])
    # few files, each of a good size, however many there were before
    (reduce(rows) if reduce else rows).hint("rebalance").write.parquet(f"{root}/{name}/{run}/rows")
    return len(merged)
