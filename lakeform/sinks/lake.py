"""Appending conformed rows to the dated CSV lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeform.plans.contract import Contract
from lakeform.sinks.staged import append_staged


def write_lake(df: DataFrame, path: str, contract: Contract, single_file: bool = False,
               on_staged: Callable[[str], None] | None = None) -> None:
    """Append ``df`` as headerless, comma-separated CSV in the contract's lake encoding.

    Loads on the same date accumulate in the same folder. Writing is parallel
    by default, one file per partition; ``single_file=True`` repartitions to one
    file while keeping the scan and parse parallel. The writer's default
    whitespace trimming is kept, so padded text loses its outer blanks in the
    lake. ``on_staged`` is as in :func:`lakeform.sinks.staged.append_staged`.
    """
    from lakeform.sources.lake import live_dir

    out = df.repartition(1) if single_file else df
    path = live_dir(df.sparkSession, path)
    append_staged(df.sparkSession, lambda folder: write_lake_files(out, folder, contract), path, on_staged)


def write_lake_files(df: DataFrame, folder: str, contract: Contract) -> None:
    """Write ``df`` to a new folder in the format of the lake."""
    df.write.option("header", False).option("sep", ",").option("encoding", contract.lake_encoding).csv(folder)
