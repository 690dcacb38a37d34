"""Estimated distinct counts from one mergeable sketch per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^14 registers: a relative standard error below 1 %, and exact for small groups, which are kept as lists.
SKETCH_BITS = 14


def bounded_distinct(df: DataFrame, keys: list[str], value: str, name: str, bits: int = SKETCH_BITS,
                     extra: list[Column] = ()) -> DataFrame:
    """Per group of ``keys``: ``extra`` aggregates and the distinct count of ``value`` as ``name``.

    The input is read once and summed in parts, so a hot group is not gathered
    in one task. A group whose values are all NULL counts 0.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, bits))
    return df.groupBy(*keys).agg(*extra, F.coalesce(sketch, F.lit(0)).cast("bigint").alias(name))
