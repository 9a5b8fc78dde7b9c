"""Tables that jobs store as a whole, written and read by Spark's own Parquet source.

Nothing is overwritten or deleted. Each run writes to a folder of its own, named
by the time it began; the newest folder with a `_SUCCESS` file holds the current
table. How long older ones are kept is up to the cluster. Tables that grow
are kept by :mod:`shoplytics.sources.parts`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a path pattern and that Spark has finished writing, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(file.getPath().getParent()) for file in found or [])


def run_name() -> str:
    """A name of its own for a run; later runs sort after earlier ones."""
    now = time.time_ns()
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}.{now % 10**9:09d}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """The rows of ``df``, written to a new folder below ``root`` and read back."""
    path = f"{root}/{run_name()}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest complete table that :func:`save` has stored below ``root``.

    Runs that broke off or haven't finished are passed over. Without any complete
    one, reading fails. A table stored in partitions needs its ``schema`` to get
    the types of the partition columns back.
    """
    runs = finished(spark, f"{root}/*")
    if not runs:
        raise FileNotFoundError(f"{root} holds no complete table")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(runs[-1])


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    df.write.mode("append").parquet(path, partitionBy=partition_by)


def materialise(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the cluster's checkpoint folder.

    Plans that use them several times, or that must see the same rows each time,
    start from there, also after an executor is lost. A join with them can be
    split where a key is hot, which an aggregate below the join would prevent.
    """
    return df.checkpoint(eager=True)
