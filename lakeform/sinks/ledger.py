"""Durable ledger of handled landing keys, per sink.

Every load records one row per file and sink after that sink's write
succeeded, so a restart skips exactly what is done. Identity is the object key
alone, so a file that changes after it was handled is not loaded again.
Appends of files are also recorded when they are complete but not yet visible
("staged"), and a restart finishes those before it writes anything, so no stop
loses or repeats a row.

A record is one small JSON file that the driver writes without a Spark job.
Once ``FOLD_AT`` of them have gathered, they are folded into a Parquet snapshot
and a new log folder begins, so a read costs one snapshot and a bounded number
of small files however many loads there have been. Folded folders stay for the
operator to expire.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeform.sinks.fs import exists, list_names, read_small_text, write_small_text
from lakeform.sinks.staged import publish

LEDGER_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType(), False),
    T.StructField("target", T.StringType(), True),
    T.StructField("sink", T.StringType(), False),  # lake, table or route
    T.StructField("status", T.StringType(), False),  # loaded, skipped, failed, staged
    T.StructField("rows", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("run_date", T.StringType(), True),
    T.StructField("message", T.StringType(), True),  # reason of a failure, or what names a staged append
])

#: Records after which the log is folded into a snapshot.
FOLD_AT = 64

_FIRST = "0"


def _no_rows(spark: SparkSession) -> DataFrame:
    """An empty ledger; made of columns, so reading it starts no Python worker."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


class Ledger:
    """Ledger stored under ``path``; several processes may record, one at a time may fold."""

    def __init__(self, path: str, fold_at: int = FOLD_AT):
        self.path = path.rstrip("/")
        self.fold_at = fold_at

    def _generation(self, spark: SparkSession) -> str:
        return (read_small_text(spark, f"{self.path}/_CURRENT") or _FIRST).strip()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, self._generation(spark))

    def _rows(self, spark: SparkSession, generation: str) -> DataFrame:
        log, snapshot = f"{self.path}/log-{generation}", f"{self.path}/snapshot-{generation}"
        rows = spark.read.schema(LEDGER_SCHEMA).json(log) if exists(spark, log) else _no_rows(spark)
        return rows.union(spark.read.schema(LEDGER_SCHEMA).parquet(snapshot)) if generation != _FIRST else rows

    def record_rows(self, spark: SparkSession, rows: list[tuple]) -> None:
        """Append ledger rows given as tuples in the order of ``LEDGER_SCHEMA`` (a few per file)."""
        if rows:
            names = LEDGER_SCHEMA.fieldNames()
            self._write(spark, "\n".join(json.dumps(dict(zip(names, r))) for r in rows))

    def _write(self, spark: SparkSession, text: str) -> None:
        written = None
        # If the log was folded meanwhile, the fold may have missed this record. Repeated rows do no harm.
        while written != (generation := self._generation(spark)):
            write_small_text(spark, f"{self.path}/log-{generation}/{time.time_ns()}-{uuid.uuid4().hex}.json", text)
            written = generation

    def fold(self, spark: SparkSession) -> None:
        """Fold the log into a snapshot if it has grown long."""
        old = self._generation(spark)
        log = f"{self.path}/log-{old}"
        folded = set(list_names(spark, log))
        if len(folded) < self.fold_at:
            return
        new = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        self._rows(spark, old).distinct().write.parquet(f"{self.path}/snapshot-{new}")
        write_small_text(spark, f"{self.path}/_CURRENT", new)
        # Records that came between the listing and the swap go to the new log.
        for name in sorted(set(list_names(spark, log)) - folded):
            if not name.startswith((".", "_")):
                self._write(spark, read_small_text(spark, f"{log}/{name}"))

    def finish_staged(self, spark: SparkSession, keys: list[str], batch_id: int,
                      finish_table: Callable[[SparkSession, str], None] = publish) -> None:
        """Complete the appends of ``keys`` that stopped after they were staged.

        ``finish_table`` is the table target's way to do so.
        """
        led, wanted = self.read(spark), set(keys)
        loaded = led.where("status = 'loaded'").select("object_key", "sink")
        # Few appends are ever left half done, so their keys are compared here.
        left = led.where("status = 'staged'").join(loaded, ["object_key", "sink"], "left_anti").collect()
        left = [r for r in left if r.object_key in wanted]
        for sink, staged in sorted({(r.sink, r.message) for r in left}):
            (publish if sink == "lake" else finish_table)(spark, staged)
        self.record_rows(spark, [(r.object_key, r.target, r.sink, "loaded", r.rows, batch_id, r.run_date, None) for r in left])

    def done_sinks(self, spark: SparkSession, keys: list[str]) -> set[tuple[str, str]]:
        """(key, sink) pairs already finished among ``keys``: one filtered read."""
        if not keys:
            return set()
        led = self.read(spark).where(F.col("status").isin("loaded", "skipped") & F.col("object_key").isin(keys))
        return {(r.object_key, r.sink) for r in led.select("object_key", "sink").distinct().collect()}

    def done(self, spark: SparkSession, sink: str | None = None) -> DataFrame:
        """Keys finished (loaded or skipped) for ``sink``, or for every sink they need."""
        led = self.read(spark).where(F.col("status").isin("loaded", "skipped"))
        if sink is not None:
            led = led.where(F.col("sink") == sink)
        return led.select("object_key").distinct()

    def handled(self, spark: SparkSession, two_sinks: list[str]) -> DataFrame:
        """Keys that need no more handling: loaded into every sink of their target, or skipped.

        ``two_sinks`` names the targets that go to the lake and to a table;
        any other target has one sink.
        """
        done = self.read(spark).where(F.col("status").isin("loaded", "skipped"))
        needed = F.when(F.col("target").isin(two_sinks), 2).otherwise(1)
        return (
            done.groupBy("object_key", "target").agg(F.count_distinct("sink").alias("sinks"))
            .where(F.col("sinks") >= needed).select("object_key").distinct()
        )
