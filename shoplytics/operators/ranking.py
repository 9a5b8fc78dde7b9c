"""Exact global tiles without a single-partition sort.

``ntile(n) OVER (ORDER BY ...)`` with no partition sorts every row in one
task. Here the rows are range-partitioned on the ordering key (Spark's range
partitioner samples the key), sorted inside each range, numbered with the
per-partition counter of ``monotonically_increasing_id``, and shifted by the
sizes of the earlier ranges. The numbered rows are checkpointed first: the
sizes and the rows must come from the same ranges, which Spark would sample
anew for each use. The ordering must be total (end it with a unique column).
The result equals ``F.ntile`` exactly.

Tile of the zero-based position ``i`` among ``N`` rows for ``n`` tiles, with
``q = N div n`` and ``r = N mod n`` (earlier tiles take the remainder):
``i div (q+1) + 1`` when ``i < r*(q+1)``, else ``r + (i - r*(q+1)) div q + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.sources.store import materialise

_LOCAL_BITS = 33


def _sort_exprs(order: list[tuple[str, bool]]) -> list[Column]:
    """Sort orders of ``[(column, descending)]``: NULL first ascending, last descending."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first()
            for c, desc in order]


def _key(order: list[tuple[str, bool]]) -> Column:
    """Struct that sorts ascending exactly like ``order`` [(column, descending)].

    Descending numeric columns are negated so every field sorts ascending.
    """
    fields = []
    for i, (name, descending) in enumerate(order):
        col = F.col(name)
        fields.append((-col if descending else col).alias(f"k{i}"))
    return F.struct(*fields)


def _literal_key(values, types) -> Column:
    return F.struct(*[F.lit(v).cast(t).alias(f"k{i}")
                      for i, (v, t) in enumerate(zip(values, types))])


def _key_types(df: DataFrame, order: list[tuple[str, bool]]) -> list:
    return [f.dataType for f in df.select(_key(order).alias("_key")).schema["_key"].dataType.fields]


def _sort_tuple(t):
    # NULL sorts first, as in Spark's ascending order.
    return tuple((v is not None, v if v is not None else 0) for v in t)


def global_positions(df: DataFrame, order: list[tuple[str, bool]], position: str = "_pos",
                     total: str | None = None) -> DataFrame:
    """Adds the zero-based position of each row in the given total order.

    ``total`` names a column for the number of rows.
    """
    sort = _sort_exprs(order)
    numbered = materialise(df.repartitionByRange(*sort).sortWithinPartitions(*sort)
                           .withColumn("_number", F.monotonically_increasing_id()))
    tagged = numbered.withColumn("_range", F.shiftright("_number", _LOCAL_BITS))
    # One row per range: bounded by the number of partitions.
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    up_to = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_range", (F.sum("_size").over(up_to) - F.col("_size")).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias("_total"))
    place = F.col("_offset") + F.col("_number").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    added = [place.alias(position)] + ([F.col("_total").alias(total)] if total else [])
    return tagged.join(F.broadcast(offsets), "_range").select(*df.columns, *added)


def tile_of_position(pos: Column, n_rows: Column, tiles: int) -> Column:
    """``ntile`` value of a zero-based position (earlier tiles take the remainder)."""
    q = F.floor(n_rows / F.lit(tiles))
    r = n_rows - q * F.lit(tiles)
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big) / q) + 1).cast("int")


def exact_ntile(df: DataFrame, order: list[tuple[str, bool]], tiles: int, out: str) -> DataFrame:
    """Adds ``out`` = ``ntile(tiles) OVER (ORDER BY order)`` computed in parallel.

    ``order`` must be a total order (end it with a unique column).
    """
    positioned = global_positions(df, order, "_pos", "_rows")
    return positioned.select(*df.columns,
                             tile_of_position(F.col("_pos"), F.col("_rows"), tiles).alias(out))


def approx_tile_boundaries(df: DataFrame, order: list[tuple[str, bool]], tiles: int,
                           sample_rows: int = 50_000, n_rows: int | None = None,
                           seed: int = 11) -> list:
    """Keys at which each tile after the first starts, from a bounded sample."""
    keyed = df.select(_key(order).alias("_key"))
    n_rows = n_rows if n_rows is not None else keyed.count()
    if n_rows == 0:
        return []
    fraction = min(1.0, sample_rows / n_rows)
    sample = [tuple(r["_key"]) for r in keyed.sample(fraction=fraction, seed=seed).collect()]
    sample.sort(key=_sort_tuple)
    m = len(sample)
    if m == 0:
        return []
    q, r = divmod(m, tiles)
    starts = []
    pos = 0
    for t in range(tiles - 1):
        pos += q + (1 if t < r else 0)
        starts.append(sample[min(pos, m - 1)])
    return starts


def approx_tile(df: DataFrame, order: list[tuple[str, bool]], tiles: int, out: str,
                sample_rows: int = 50_000, n_rows: int | None = None) -> DataFrame:
    """Adds ``out``: the tile from sampled boundaries (monotone in the key)."""
    starts = approx_tile_boundaries(df, order, tiles, sample_rows, n_rows)
    key = _key(order)
    if not starts:
        return df.withColumn(out, F.lit(1))
    types = _key_types(df, order)
    score = F.lit(1)
    for b in starts:
        score = score + F.when(key >= _literal_key(b, types), 1).otherwise(0)
    return df.withColumn(out, score.cast("int"))


def exact_ntiles(df: DataFrame, orders: dict, tiles: int) -> DataFrame:
    """Several exact tiles (``{out: order}``) of one table, one after another."""
    for name, order in orders.items():
        df = exact_ntile(df, order, tiles, name)
    return df
