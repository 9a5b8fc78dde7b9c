"""Where whole jobs store their tables.

Stored tables live under ``<spark.checkpoint.dir>/shoplytics/<layout>/<dataset>/``,
where ``<dataset>`` is derived from the input folder, so jobs over different
inputs never share a table, and ``<layout>`` names the version of the
on-disk layout (table logs, streaming state), so a release that changes a
layout never resumes from state written in the old one.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

from shoplytics.session import shared_dir


LAYOUT = "layout-4"


def dataset_tag(data_dir: str) -> str:
    clean = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.split("/")[-1]) or "data"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_root(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{shared_dir(spark)}/shoplytics/{LAYOUT}/{dataset_tag(data_dir)}/{table}"
