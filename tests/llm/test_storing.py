"""Stored rows don't keep the shuffle files of the query that made them."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from shoplytics.llm.storing import FREE_SHUFFLES, stored, written


def shuffle_files(spark):
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", None) or "/tmp"
    return {f for folder in folders.split(",") for f in glob.glob(f"{folder}/**/shuffle_*.data", recursive=True)}


@pytest.mark.parametrize("keep", [stored, written])
def test_shuffle_files_go_when_rows_are_stored(spark, keep):
    before, usual = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    rows = keep(spark.range(1000).repartition(3).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(100):  # Spark deletes them in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert rows.count() == 7 and spark.conf.get(FREE_SHUFFLES) == usual
