"""Landing arrivals as a stream, loaded incrementally and restartable from a checkpoint.

Listing records (one per object per poll, as a poller writes them into a
folder) are consumed with the file stream source and appended, exactly once,
to an arrivals table through the checkpointed file sink. Each trigger is
followed by :func:`lakeform.jobs.ingest.ingest_once` over the arrivals, which
loads every key the ledger has not handled. A restart resumes from the
checkpoint and the ledger, so nothing is loaded twice; an idle run loads
nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lakeform.jobs.ingest import IngestSummary, ingest_once
from lakeform.sinks.fs import exists
from lakeform.sinks.ledger import Ledger
from lakeform.sinks.tables import TableTarget

LISTING_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("listed_at", T.TimestampNTZType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("etag", T.StringType()),
])


def stream_arrivals(
    spark: SparkSession,
    listing_dir: str,
    arrivals_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "60 seconds",
):
    """Start the stream copying new listing records into ``arrivals_dir``.

    No file-age limit is applied, so listing files with old modification
    times are still picked up.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(listing_dir)
        .writeStream.format("parquet")
        .option("path", arrivals_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    listing_dir: str,
    work_dir: str,
    landing_root: str,
    lake_root: str,
    tables: TableTarget,
    ledger: Ledger,
    run_date: date,
    batch_id: int,
    max_files_per_trigger: int | None = None,
) -> IngestSummary:
    """Consume every listing record available now, then load what is new."""
    arrivals = f"{work_dir.rstrip('/')}/arrivals"
    q = stream_arrivals(spark, listing_dir, arrivals, f"{work_dir.rstrip('/')}/checkpoint",
                        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if not exists(spark, arrivals):
        return IngestSummary(batch_id)
    listing = spark.read.schema(LISTING_SCHEMA).parquet(arrivals)
    return ingest_once(spark, listing, landing_root, lake_root, tables, ledger, run_date, batch_id)
