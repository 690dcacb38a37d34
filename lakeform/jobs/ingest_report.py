"""Reports of what ingestion did, from the ledger and the sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.sinks.ledger import Ledger


def target_totals(spark: SparkSession, ledger: Ledger, tables, targets: list[str]) -> DataFrame:
    """Per target reached: distinct keys loaded into it and rows now in its table."""
    led = ledger.read(spark).where((F.col("status") == "loaded") & F.col("target").isNotNull())
    files = led.groupBy("target").agg(F.count_distinct("object_key").alias("files"))
    counts = {t: tables.read(spark, t).count() for t in targets if tables.exists(spark, t)}
    # One number for each target: written into the plan, they need no join and no Python workers.
    rows = F.lit(0)
    for t, n in counts.items():
        rows = F.when(F.col("target") == t, n).otherwise(rows)
    return files.select("target", "files", rows.cast("bigint").alias("rows"))
