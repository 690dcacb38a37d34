"""Persistent merges: latest-wins upserts and type-2 history, fed file by file.

Each merge reads the stored table, combines it with the rows of files not
yet merged (the ledger remembers merged files, so running again with the same
input changes nothing), checkpoints the result and replaces the table. Upserts
take files in any order. A history is rebuilt from the earliest new snapshot on.

A merge is announced in the ledger before it replaces the table, and the table
notes the merge's name. So after a stop between the two, the next run knows
whether the files are in.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.operators.conformance import merge_latest
from lakeform.sinks.ledger import Ledger
from lakeform.sinks.tables import TableTarget, materialize


def _new_files(spark: SparkSession, keys: list[str], tables: TableTarget, table: str, ledger: Ledger) -> list[str]:
    """Those of ``keys`` that are not merged into ``table``, after recording a merge that a stop left unrecorded."""
    led = ledger.read(spark).where((F.col("sink") == table) & F.col("object_key").isin(keys))
    seen = led.select("object_key", "status", "message", "batch_id", "run_date").collect()
    done = {r.object_key for r in seen if r.status == "loaded"}
    held = tables.holds(spark, table)
    unrecorded = {r.object_key: r for r in seen if r.status == "staged" and r.message == held and r.object_key not in done}
    ledger.record_rows(spark, [(k, table, table, "loaded", None, r.batch_id, r.run_date, None) for k, r in unrecorded.items()])
    return sorted(set(keys) - done - unrecorded.keys())


def _replace_merged(spark: SparkSession, merged: DataFrame, files: list[str], tables: TableTarget, table: str,
                    ledger: Ledger, run_date: date, batch_id: int) -> None:
    name, stamp = f"merge-{uuid.uuid4().hex}", run_date.isoformat()
    ledger.record_rows(spark, [(k, table, table, "staged", None, batch_id, stamp, name) for k in files])
    tables.replace(merged, table, name)
    ledger.record_rows(spark, [(k, table, table, "loaded", None, batch_id, stamp, None) for k in files])


def upsert_files(
    spark: SparkSession,
    rows: DataFrame,
    tables: TableTarget,
    table: str,
    ledger: Ledger,
    keys: list[str],
    order: list[str],
    run_date: date,
    batch_id: int = 0,
) -> DataFrame:
    """Merge the rows of not-yet-merged files into ``table``: per key, the greatest ``order`` wins.

    ``rows`` carries ``source_key`` (the file); every stored row keeps a
    ``versions`` count of the rows merged for its key.
    """
    listed = [r.source_key for r in rows.select("source_key").distinct().collect()]
    files = _new_files(spark, listed, tables, table, ledger)
    if files:
        current = tables.read(spark, table) if tables.exists(spark, table) else None
        updates = rows.where(F.col("source_key").isin(files))
        merged = materialize(merge_latest(current, updates, keys, order))
        _replace_merged(spark, merged, files, tables, table, ledger, run_date, batch_id)
    return tables.read(spark, table)


def merge_snapshot(history: DataFrame | None, snapshot: DataFrame, key: str, attributes: list[str],
                   snapshot_time) -> DataFrame:
    """Merge one full snapshot, newer than everything in ``history``, into a type-2 history.

    Open versions (``valid_to`` NULL) whose attributes are unchanged stay open;
    changed or vanished ones close at ``snapshot_time``; new or changed rows
    open a version from ``snapshot_time``. NULL attributes compare equal.
    """
    snap = snapshot.select(key, *attributes).withColumn("valid_from", F.lit(snapshot_time).cast("timestamp_ntz"))
    snap = snap.withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    if history is None:
        return snap
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    same = F.lit(True)
    for a in attributes:
        same = same & open_[a].eqNullSafe(snap[a])
    matched = open_.join(snap, (open_[key] == snap[key]) & same, "left_semi")
    to_close = open_.join(matched.select(key), key, "left_anti").withColumn(
        "valid_to", F.lit(snapshot_time).cast("timestamp_ntz")
    )
    opened = snap.join(matched.select(key), key, "left_anti")
    return closed.unionByName(matched).unionByName(to_close).unionByName(opened)


def merge_history_files(
    spark: SparkSession,
    snapshots: DataFrame,
    snapshot_times: list[tuple[str, object]],
    tables: TableTarget,
    table: str,
    ledger: Ledger,
    key: str,
    attributes: list[str],
    run_date: date,
    batch_id: int = 0,
) -> DataFrame:
    """Merge snapshot files not yet merged into a persistent type-2 history.

    ``snapshot_times`` lists (source_key, time) of all snapshot files so far,
    whose rows ``snapshots`` holds. The history before the earliest new one
    stays, and the snapshots from there on are merged in order of time (ties by
    key), so files may arrive in any order.
    """
    new = set(_new_files(spark, [k for k, _ in snapshot_times], tables, table, ledger))
    if new:
        order = sorted(snapshot_times, key=lambda e: (e[1], e[0]))
        start = min(t for k, t in order if k in new)
        history = history_before(tables.read(spark, table), start) if tables.exists(spark, table) else None
        for source_key, t in order:
            if t >= start:
                snap = snapshots.where(F.col("source_key") == F.lit(source_key))
                history = materialize(merge_snapshot(history, snap, key, attributes, t))
        _replace_merged(spark, history, sorted(new), tables, table, ledger, run_date, batch_id)
    return tables.read(spark, table)


def history_before(history: DataFrame, time: datetime) -> DataFrame:
    """A type-2 history as it was before anything of ``time`` or later was merged."""
    at = F.lit(time).cast("timestamp_ntz")
    return history.where(F.col("valid_from") < at).withColumn("valid_to", F.when(F.col("valid_to") < at, F.col("valid_to")))
