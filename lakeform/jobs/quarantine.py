"""Loading with quarantine: clean rows are published, rows with unparseable numbers are set aside."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeform.operators.conformance import flag_rejects
from lakeform.plans.contract import Contract
from lakeform.sinks.lake import write_lake
from lakeform.sinks.tables import TableTarget
from lakeform.sources.lake import lake_path


@dataclass
class QuarantineReport:
    clean_rows: int
    quarantined_rows: int


def load_with_quarantine(
    raw: DataFrame,
    contract: Contract,
    run_date: date,
    lake_root: str,
    tables: TableTarget,
    quarantine_table: str,
    keep: tuple[str, ...] = ("source_key", "line_no"),
) -> QuarantineReport:
    """Append clean conformed rows to the lake and the table; quarantine the others.

    A row is quarantined when a numeric field's raw text is non-blank but
    conforms to NULL; the failing output columns and the whole raw row
    (``raw_row``) go to ``quarantine_table``. The input is conformed once, and
    cached for the three writes.
    """
    flagged = flag_rejects(raw, contract, run_date, keep).persist(StorageLevel.MEMORY_AND_DISK)
    bad = flagged.where(F.size("failed") > 0).select(*keep, "failed", "raw_row")
    rows = flagged.where(F.size("failed") == 0).drop(*keep, "failed", "raw_row")
    write_lake(rows, lake_path(lake_root, run_date, contract), contract)
    tables.append(rows, contract.target)
    tables.append(bad, quarantine_table)
    report = QuarantineReport(rows.count(), bad.count())
    flagged.unpersist()
    return report
