"""Access to higher education by municipality, across datasets that spell places differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeform.functions.parsing import place_name


def education_access(exams: DataFrame, loans: DataFrame, grants: DataFrame, quality: DataFrame) -> DataFrame:
    """Exam candidates, loan applications, scholarship grants and mean course quality of every municipality.

    Each input has ``state`` and ``municipality`` as its file spells them, and
    ``quality`` also ``score``. Rows without one of the two are left out. Rows are
    counted by their own spelling first, so names are made comparable once for
    each spelling and not once a row.
    """
    kinds = {"candidates": exams, "loans": loans, "grants": grants, "courses": quality}
    counted = [
        df.groupBy("state", "municipality").agg(
            F.count(F.lit(1)).alias("rows"), *([F.sum("score").alias("total"), F.count("score").alias("scores")] if kind == "courses" else [F.lit(None).cast("double").alias("total"), F.lit(0).cast("long").alias("scores")])
        ).withColumn("kind", F.lit(kind))
        for kind, df in kinds.items()
    ]
    named = reduce(DataFrame.unionByName, counted).withColumns({"state": place_name(F.col("state")), "municipality": place_name(F.col("municipality"))})
    found = named.where("state is not null and municipality is not null").groupBy("state", "municipality").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("rows")).otherwise(0)).alias(kind) for kind in ("candidates", "loans", "grants")],
        F.when(F.sum("scores") > 0, F.sum("total") / F.sum("scores")).alias("mean_idd"),
    )
    aid = F.when(F.col("candidates") > 0, (F.col("loans") + F.col("grants")) / F.col("candidates"))
    return found.withColumn("aid_per_candidate", aid)
