"""Copies of rows that outlive lost executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Lets Spark delete the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that the driver and all executors share.

    It is the session's `spark.checkpoint.dir`; only a session without one (a
    local test) gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


@contextmanager
def _freed(df: DataFrame) -> Iterator[DataFrame]:
    """df as a query whose shuffle files go when it ends; its rows must be kept elsewhere."""
    conf = df.sparkSession.conf
    usual = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        yield df.select("*")  # a query takes the setting from the time when it is made
    finally:
        conf.set(FREE_SHUFFLES, usual)


def stored(df: DataFrame) -> DataFrame:
    """The rows of df, computed once; the plan that made them is cut off."""
    shared_folder(df.sparkSession)
    with _freed(df) as query:
        return query.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The rows of df, written as a Parquet table of its own and read back."""
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4()}"
    with _freed(df) as query:
        query.write.parquet(path)
    return df.sparkSession.read.parquet(path)
