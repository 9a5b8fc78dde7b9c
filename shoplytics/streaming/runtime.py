"""Shared plumbing of the streaming jobs: sources, batch sinks and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import upsert
from shoplytics.sources import parts

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH = "_batch"
#: Batches after which the state's log is compacted.
BATCHES = 8


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single file is given as a one-name glob
    (``folder/{name}``), which also keeps matching only that file.
    """
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent = path.rstrip("/").rsplit("/", 1)
        return f"{parent[0]}/{{{parent[1]}}}"
    return path


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream under a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def append_to(stream: DataFrame, sink: str):
    """A writer to Spark's file sink, whose log makes every row appear once."""
    return stream.writeStream.outputMode("append").format("parquet").option("path", sink)


def update_state(stream: DataFrame, sink: str):
    """A writer that adds each batch's changed aggregates, with the batch number, as one part.

    A batch repeated after a stop has the same name and counts once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parts.add(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), sink, f"batch-{batch_id}", write_again=True)

    return stream.writeStream.outputMode("update").foreachBatch(write)


def run(writer, checkpoint: str, until_done: bool = True):
    """Start a configured stream writer on all available input and wait."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if until_done:
        query.awaitTermination()
    return query


def use_rocksdb(spark: SparkSession) -> None:
    """Keep operator state in RocksDB (off-heap, spills to local disk)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def current_state(spark: SparkSession, sink: str, schema: str, keys: list[str]) -> DataFrame:
    """For each key, the aggregates of the newest batch that changed them.

    Superseded rows are dropped from time to time, so reading takes as long as
    the state is large, however many batches there were.
    """
    schema = f"{schema}, {BATCH} long"
    newest = lambda log: upsert.newest_rows(log, keys, BATCH)
    if len(parts.live_parts(spark, sink)) >= BATCHES:
        parts.compact(spark, sink, schema, newest)
    return newest(parts.read(spark, sink, schema)).drop(BATCH)
