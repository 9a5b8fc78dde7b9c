"""Vectors of a table as whole numbers, and as matrices inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_numbers(vector: Column, scale: float) -> Column:
    """Each component times scale, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(wrong, F.lit(True))


def to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of a matrix; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
    return out
