"""Data-quality audits: NULL keys, repeated keys, orphans and exact copies.

Audits report; they never delete. The duplicate audit numbers the rows of each
key group in a fixed order (the remaining columns ascending, NULL first) and
reports every row after the first with its ordinal ``stt``.

Scale notes: the keys that repeat are found first, from the key columns alone,
and only their rows go on. Exact copies among them are counted with a grouped
aggregate, so a group made of many identical rows (a re-sent batch, a hot key)
shrinks to one row with a multiplicity before it is shuffled; the window then
works on distinct rows and the ordinals are expanded afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.sources.store import materialise


def null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is NULL, every occurrence, columns unchanged."""
    return df.filter(F.col(key).isNull())


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that several rows share; NULL key values group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")


def duplicate_rows(df: DataFrame, keys: list[str], order_by: list[str] | None = None,
                   ordinal: str = "stt", repeated: DataFrame | None = None) -> DataFrame:
    """Every row after the first of each key group, with its 1-based ordinal.

    Rows of a group are ordered by ``order_by`` (default: the remaining
    columns in table order) ascending with NULL first; text compares by code
    point. NULL key values group together.

    ``repeated`` spares the search for repeated keys where they are stored
    already. It may have some of the key columns only, and values that don't
    repeat, but must not lack any that do.
    """
    columns = df.columns
    rest = order_by if order_by is not None else [c for c in columns if c not in keys]
    repeated = repeated_keys(df, keys) if repeated is None else repeated
    known = [k for k in keys if k in repeated.columns]
    repeated = repeated.select(*[F.col(k).alias(f"_key_{k}") for k in known])
    same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(repeated[f"_key_{k}"]) for k in known])
    counted = df.join(repeated, same, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = (Window.partitionBy(*keys)
         .orderBy(*[F.col(c).asc_nulls_first() for c in rest])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = counted.withColumn("_last", F.sum("_copies").over(w))
    ranged = ranged.filter(F.col("_last") >= 2).withColumn(
        "_first", F.greatest(F.col("_last") - F.col("_copies") + 1, F.lit(2)))
    expanded = ranged.select(*columns, F.explode(F.sequence(F.col("_first"), F.col("_last")))
                             .alias(ordinal))
    return expanded.withColumn(ordinal, F.col(ordinal).cast("int"))


def key_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """``key, rows`` for keys that are NULL or stored more than once."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col(key).isNull() | (F.col("rows") > 1)))


def key_violations(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Primary-key violations of several tables: ``table_name, id, rows``."""
    frames = [key_counts(df.select(key), key)
              .select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("id"),
                      F.col("rows").cast("bigint"))
              for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def orphan_order_items(items: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Items whose product or user is missing (a NULL reference counts as missing).

    The reference tables are reduced to their distinct ids first and stored, so
    each join sees at most one row per id and can split a hot buyer's items.
    """
    pids = materialise(products.select(F.col("id").alias("_pid")).distinct()).withColumn("_has_p", F.lit(True))
    uids = materialise(users.select(F.col("id").alias("_uid")).distinct()).withColumn("_has_u", F.lit(True))
    base = items.select("id", "order_id", "user_id", "product_id")
    joined = (base.join(pids, base["product_id"] == pids["_pid"], "left")
              .join(uids, base["user_id"] == uids["_uid"], "left"))
    flagged = joined.select(
        "id", "order_id", "user_id", "product_id",
        F.col("_has_p").isNull().alias("missing_product"),
        F.col("_has_u").isNull().alias("missing_user"))
    return flagged.filter(F.col("missing_product") | F.col("missing_user"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL. Values and types unchanged."""
    return df.dropDuplicates()
