"""Listing a landing store as a DataFrame of objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.sources.delimited import qualified


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` as (object_key, size_bytes, last_modified).

    Uses the ``binaryFile`` source without selecting ``content``, so only file
    metadata is read; Spark lists large folders in parallel. Keys are paths
    relative to ``root``. Files whose names start with '_' or '.' are hidden
    from Spark listings and do not appear.
    """
    prefix = qualified(spark, root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.expr(f"substr(path, {len(prefix) + 1})").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
