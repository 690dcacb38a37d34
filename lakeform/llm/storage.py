"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeform.sinks.fs import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not a
    recomputation, and the plan starts anew from here.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(df: DataFrame, size: int, columns: dict[str, Column]) -> DataFrame:
    """``columns`` of ``df`` after ``block``, a number for each ``size`` neighbouring rows of a file.

    A row's block follows from its place in its file, so every scan gives the
    same one. A ``df`` that does not come straight from files is stored first.
    """
    named = [c.alias(name) for name, c in columns.items()]
    try:
        place = df.metadataColumn("_metadata")
        block = F.xxhash64(place["file_path"], F.floor(place["row_index"] / size))
        return df.select(block.alias("block"), *named)
    except AnalysisException:
        return in_blocks(stored(df.select(*named), "rows"), size, {name: F.col(name) for name in columns})
