"""Landing-listing reports over the raw ``landing_listing`` table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.operators import files as ops
from lakeform.sources.raw import read_raw


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "landing_listing")


def files_discover(spark: SparkSession, root: str) -> DataFrame:
    """File manifest of the landing listing: one row per key with its history."""
    return ops.files_discover(listing(spark, root))


def files_route(spark: SparkSession, root: str) -> DataFrame:
    """Target table of every listed key (NULL when no contract takes it)."""
    return ops.files_route(listing(spark, root))


def files_unseen(spark: SparkSession, root: str, ledger_before: datetime = datetime(2024, 4, 1)) -> DataFrame:
    """Keys still to handle, given a ledger of every key listed before ``ledger_before``."""
    lst = listing(spark, root)
    ledger = lst.where(F.col("listed_at") < F.lit(ledger_before)).select("object_key")
    return ops.files_unseen(lst, ledger)


def files_snapshot_winner(spark: SparkSession, root: str) -> DataFrame:
    """For each replaced table: the key it ends up holding, and that key's poll."""
    return ops.files_snapshot_winner(listing(spark, root))


def duplicate_content_files(spark: SparkSession, root: str) -> DataFrame:
    """Etags shared by the first versions of two or more keys."""
    return ops.duplicate_content_files(listing(spark, root))
