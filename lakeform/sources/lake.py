"""The dated CSV lake: ``<root>/<dd_MM_yyyy>/<dataset folder>/``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeform.plans.contract import Contract, contract_schema
from lakeform.sinks.fs import read_small_text


def lake_path(root: str, run_date: date, contract: Contract) -> str:
    """Folder that loads of ``contract`` on ``run_date`` append to."""
    if contract.lake_folder is None:
        raise ValueError(f"{contract.target} has no lake folder")
    return f"{root.rstrip('/')}/{run_date.strftime('%d_%m_%Y')}/{contract.lake_folder}"


POINTER = "_CURRENT"


def live_dir(spark: SparkSession, folder: str) -> str:
    """Folder holding a lake folder's live files.

    Until a compaction swaps in a generation, that is the folder itself;
    afterwards its ``_CURRENT`` pointer names a hidden generation folder.
    Hidden names ('_' prefix) keep generations out of plain folder listings.
    """
    text = read_small_text(spark, f"{folder.rstrip('/')}/{POINTER}")
    return f"{folder.rstrip('/')}/{text.strip()}" if text else folder


def read_lake(spark: SparkSession, root: str, run_date: date, contract: Contract) -> DataFrame:
    """Read one dated lake folder back with the contract's schema and encoding.

    Lake files are headerless, comma-separated, and encoded as the contract
    says; types come from the contract, never inferred. Only the folder of
    ``run_date`` is listed, so other dates cost nothing.
    """
    return (
        spark.read.schema(contract_schema(contract))
        .option("header", False)
        .option("sep", ",")
        .option("encoding", contract.lake_encoding)
        .option("mode", "PERMISSIVE")
        .csv(live_dir(spark, lake_path(root, run_date, contract)))
    )
