"""Snapshots of the transit routes.

Each routes file (a landing key) is a full snapshot of the route list; its
time is the key's first listing. Snapshot metadata is one row per file, so it
is small next to the route rows it is joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeform.operators.files import first_listings

ATTRIBUTES = ["ID_AGENCIA", "NOME_ROTA_ID", "DESC_ROTA", "TIPO_ROTA", "COR_ROTA", "COR_TEXTO_ROTA"]


def snapshot_rows(routes: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per snapshot and route (greatest line number), with the snapshot time."""
    snaps = first_listings(listing).select(
        F.col("object_key").alias("source_key"), F.col("first_listed_at").alias("snapshot_time")
    )
    best = F.max(F.struct("line_no", *ATTRIBUTES)).alias("r")
    rows = (
        routes.where(F.col("ID_ROTA").isNotNull())
        .repartition("ID_ROTA")
        .groupBy("source_key", "ID_ROTA")
        .agg(best)
        .select("source_key", "ID_ROTA", *[F.col(f"r.{a}").alias(a) for a in ATTRIBUTES])
    )
    return rows.join(snaps, "source_key")
