"""Loading landed files through their contract into their sinks.

Append targets (source datasets) go to the dated CSV lake and then to their
operational table; replace targets (warehouse facts and dimensions) replace
their table with one file's rows. Every file is accounted for in the ledger
per sink: loaded with its row count, or failed with the reason. A file that
lacks a required header fails alone; the other files of the batch go on.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.plans.contract import Contract, MissingColumns, column, conform, resolve_columns
from lakeform.sinks.fs import data_files
from lakeform.sinks.lake import write_lake
from lakeform.sinks.ledger import Ledger
from lakeform.sinks.tables import TableTarget, materialize
from lakeform.sources.delimited import SOURCE_FILE, is_hidden, qualified, read_delimited, readable_copy
from lakeform.sources.lake import lake_path

SOURCE_KEY = "_source_key"


@dataclass
class LoadReport:
    """Outcome of one load: rows per loaded key, reason per failed key."""

    target: str
    loaded: dict[str, int] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)
    frame: DataFrame | None = None  # conformed rows of the loaded keys

    def ledger_rows(self, sink: str, batch_id: int, run_date: date) -> list[tuple]:
        stamp = run_date.isoformat()
        rows = [(k, self.target, sink, "loaded", n, batch_id, stamp, None) for k, n in self.loaded.items()]
        rows += [(k, self.target, sink, "failed", None, batch_id, stamp, m) for k, m in self.failed.items()]
        return rows


def _key_column(spark: SparkSession, landing_root: str):
    prefix = qualified(spark, landing_root).rstrip("/") + "/"
    return F.expr(f"substr({SOURCE_FILE}, {len(prefix) + 1})")


def conform_files(
    spark: SparkSession,
    landing_root: str,
    keys: list[str],
    contract: Contract,
    run_date: date,
) -> LoadReport:
    """Read and conform the files ``keys`` under ``landing_root``.

    The returned frame carries a hidden ``_source_key`` column in front of
    the contract columns; ``loaded`` is filled by :func:`count_rows`.
    """
    report = LoadReport(contract.target)
    root = landing_root.rstrip("/")
    visible = [k for k in keys if not is_hidden(k)]
    frames = _conform_groups(spark, {f"{root}/{k}": k for k in visible}, contract, run_date, report)
    frames = [f.select(_key_column(spark, root).alias(SOURCE_KEY), *_data_columns(f)) for f in frames]
    hidden = [k for k in keys if is_hidden(k)]
    base = spark.sparkContext.getCheckpointDir()
    if hidden and base is None:
        for k in hidden:
            report.failed[k] = "hidden file name: set spark.checkpoint.dir so a readable copy can be made"
    elif hidden:
        copies = f"{base.rstrip('/')}/lakeform-copies-{uuid.uuid4().hex[:12]}"
        for k in hidden:
            try:
                copy = readable_copy(spark, f"{root}/{k}", copies)
            except Exception as exc:
                report.failed[k] = f"unreadable: {exc}"
                continue
            for f in _conform_groups(spark, {copy: k}, contract, run_date, report):
                frames.append(f.select(F.lit(k).alias(SOURCE_KEY), *_data_columns(f)))
    if frames:
        report.frame = reduce(lambda a, b: a.unionByName(b), frames)
    return report


def _data_columns(frame: DataFrame) -> list:
    return [column(c) for c in frame.columns if c != SOURCE_FILE]


def _conform_groups(spark, paths: dict[str, str], contract: Contract, run_date: date,
                    report: LoadReport) -> list[DataFrame]:
    """Conformed frames of the readable header groups among ``paths`` (path -> key)."""
    groups, unreadable = read_delimited(spark, list(paths), contract.dialect)
    for p, exc in unreadable.items():
        report.failed[paths[p]] = f"unreadable: {exc}"
    frames = []
    for g in groups:
        if g.frame is None:
            for p in g.paths:
                report.failed[paths[p]] = "no header line"
            continue
        try:
            resolve_columns(g.frame.columns, contract, skip=(SOURCE_FILE,))
        except MissingColumns as exc:
            for p in g.paths:
                report.failed[paths[p]] = str(exc)
            continue
        frames.append(conform(g.frame, contract, run_date, keep=(SOURCE_FILE,)))
        for p in g.paths:
            report.loaded[paths[p]] = 0
    return frames


def count_rows(report: LoadReport) -> None:
    """Fill the per-key row counts (one small aggregate, one row per file)."""
    if report.frame is None:
        return
    for row in report.frame.groupBy(SOURCE_KEY).count().collect():
        report.loaded[row[0]] = row[1]


def _rows(df: DataFrame) -> DataFrame:
    return df.drop(SOURCE_KEY)


def _rows_of(report: LoadReport, keys: dict[str, int]) -> DataFrame:
    """Rows of ``keys``, which are some or all of the report's loaded keys."""
    whole = len(keys) == len(report.loaded)
    return _rows(report.frame if whole else report.frame.where(F.col(SOURCE_KEY).isin(list(keys))))


def append_to_sinks(
    spark: SparkSession,
    report: LoadReport,
    contract: Contract,
    run_date: date,
    lake_root: str,
    tables: TableTarget,
    ledger: Ledger | None = None,
    batch_id: int = 0,
    single_file: bool = False,
    finished: set[tuple[str, str]] | None = None,
) -> dict[str, Exception]:
    """Append the report's rows to the lake and to the table, and record it.

    (key, sink) pairs that are ``finished`` are left out. Where the table's
    target can read staged rows, the lake is written from them, so files are
    parsed once and nothing has to be cached. An error in one sink does not
    hold up the other; errors are returned by sink.

    A stop before an append is staged leaves nothing behind that readers
    see; after it, ``Ledger.finish_staged`` completes the append.
    """
    left = {s: {k: n for k, n in report.loaded.items() if (k, s) not in (finished or ())} for s in ("lake", "table")}
    stamp, errors, begun = run_date.isoformat(), {}, set()

    def record(sink: str, status: str, message: str | None = None) -> None:
        if ledger is not None:
            ledger.record_rows(spark, [(k, contract.target, sink, status, n, batch_id, stamp, message) for k, n in left[sink].items()])

    def append(sink: str, write) -> None:
        if sink in begun or not left[sink]:
            return
        begun.add(sink)
        try:
            write()
            record(sink, "loaded")
        except Exception as exc:
            errors[sink] = exc

    def to_lake(rows: DataFrame) -> None:
        write_lake(rows, lake_path(lake_root, run_date, contract), contract, single_file, lambda f: record("lake", "staged", f))

    def to_table() -> None:
        rows = _rows_of(report, left["table"])

        def staged(name: str) -> None:
            if shared:
                append("lake", lambda: to_lake(tables.staged_rows(spark, name, rows.schema)))
            record("table", "staged", name)

        tables.append(rows, contract.target, staged)

    shared = tables.reads_staged and left["lake"] == left["table"]
    for sink in ("table", "lake") if shared else ("lake", "table"):
        append(sink, to_table if sink == "table" else lambda: to_lake(_rows_of(report, left["lake"])))
    return errors


def load_append(
    spark: SparkSession,
    landing_root: str,
    keys: list[str],
    contract: Contract,
    run_date: date,
    lake_root: str,
    tables: TableTarget,
    ledger: Ledger | None = None,
    batch_id: int = 0,
    single_file: bool = False,
    finished: set[tuple[str, str]] | None = None,
) -> LoadReport:
    """Append files of a source dataset to the lake and to its table.

    Each input is parsed once for both sinks: see :func:`append_to_sinks`. The
    rows are cached only for a table target that can't read what it has staged.
    The first error of a sink is raised once both were tried. With a ledger, keys already done for a sink are skipped for
    that sink, and appends that an earlier run left half done are finished.
    A caller that has seen to this gives the (key, sink) pairs that are
    ``finished``, and the ledger is not read.
    """
    report = conform_files(spark, landing_root, keys, contract, run_date)
    if report.frame is None:
        if ledger is not None:
            ledger.record_rows(spark, report.ledger_rows("lake", batch_id, run_date))
        return report
    if not tables.reads_staged:
        report.frame = report.frame.persist(StorageLevel.MEMORY_AND_DISK)
    count_rows(report)
    if ledger is not None:
        failed = LoadReport(contract.target, failed=report.failed)
        ledger.record_rows(spark, failed.ledger_rows("lake", batch_id, run_date))
        if finished is None:
            ledger.finish_staged(spark, list(report.loaded), batch_id, tables.finish)
            finished = ledger.done_sinks(spark, list(report.loaded))
    errors = append_to_sinks(spark, report, contract, run_date, lake_root, tables, ledger, batch_id, single_file, finished)
    report.frame.unpersist()
    for exc in errors.values():
        raise exc
    report.frame = report.frame.drop(SOURCE_KEY)
    return report


def load_each(
    spark: SparkSession,
    landing_root: str,
    keys: list[str],
    contract: Contract,
    run_date: date,
    lake_root: str,
    tables: TableTarget,
    ledger: Ledger,
    first_batch: int = 0,
    at_once: int = 8,
) -> list[LoadReport]:
    """Append every file by a load of its own, ``at_once`` of them at a time, each with its own lake file.

    What is done already is read from the ledger once for all loads, so the
    time of a load does not grow with the number of loads before it. The first
    load goes alone, since it may have to make the table.
    """
    ledger.fold(spark)
    ledger.finish_staged(spark, keys, first_batch, tables.finish)
    finished = ledger.done_sinks(spark, keys)

    def load(i: int) -> LoadReport:
        return load_append(spark, landing_root, [keys[i]], contract, run_date, lake_root, tables, ledger,
                           first_batch + i, single_file=True, finished=finished)

    first = [load(i) for i in range(len(keys))[:1]]
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return first + list(pool.map(load, range(1, len(keys))))


def load_replace(
    spark: SparkSession,
    landing_root: str,
    key: str,
    contract: Contract,
    run_date: date,
    tables: TableTarget,
    ledger: Ledger | None = None,
    batch_id: int = 0,
    holds: str | None = None,
) -> LoadReport:
    """Replace a warehouse table with the rows of one file, or of a folder of part files.

    The rows are checkpointed first, so a file that fails to read leaves the
    current table in place. ``holds`` is noted with the table.
    """
    root = landing_root.rstrip("/")
    report = conform_files(spark, root, [f[len(root) + 1 :] for f in data_files(spark, f"{root}/{key}")], contract, run_date)
    # One part that can't be read fails the whole.
    report.failed = {key: "; ".join(report.failed.values())} if report.failed else {}
    report.loaded = {}
    if report.frame is not None and not report.failed:
        rows = materialize(_rows(report.frame))
        report.loaded[key] = rows.count()
        tables.replace(rows, contract.target, holds)
        report.frame = rows
    if ledger is not None:
        ledger.record_rows(spark, report.ledger_rows("table", batch_id, run_date))
    return report
