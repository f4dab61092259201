"""Vectors of Arrow list columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    wide = vector.cast("array<double>")
    return vector.isNotNull() & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row per vector in double precision; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if len(flat) == width * len(column):
        return flat.reshape(len(column), width)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows
