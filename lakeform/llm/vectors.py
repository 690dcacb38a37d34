"""Vector columns: which rows take part, and their Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers made from components stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 29


def usable_vectors(df: DataFrame, vector_col: str, **others: str) -> DataFrame:
    """The rows whose vector has only finite components, as ``vector`` and the ``others`` (new name=column).

    Vectors are compared with each other, so they need one length: that of
    most rows (the longer one if two are equally frequent). Rows with a vector
    of another length are left out, as are those with a NULL vector or one
    that holds NULL, NaN or an infinite value.
    """
    named = df.select(F.col(f"`{vector_col}`").alias("vector"), *[F.col(f"`{c}`").alias(name) for name, c in others.items()])

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    kept = named.where((F.size("vector") > 0) & F.forall("vector", finite))
    lengths = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    return kept.where(F.size("vector") == (lengths[0].length if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without NULLs as one row of doubles for each list."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def whole_numbers(components: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * component) as 64-bit integers."""
    scaled = np.floor(scale * components)
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"a component is too large: {scale} times its size has to stay below {LARGEST}")
    return scaled.astype(np.int64)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] if rows.ndim > 1 else 0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1), kind))
