"""Course-quality analytics over the conformed ``IDD`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def course_quality_trend(quality: DataFrame) -> DataFrame:
    yearly = (
        quality.where(F.col("COD_CURSO").isNotNull() & F.col("ANO").isNotNull())
        .groupBy("COD_CURSO", F.col("ANO").alias("year"))
        .agg(F.avg("IDD_CONTINUO").alias("idd"))
    )
    w = Window.partitionBy("COD_CURSO").orderBy("year")
    return yearly.select(
        "COD_CURSO", "year", "idd",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("idd").over(w).alias("prev_idd"),
    ).withColumn("delta", F.col("idd") - F.col("prev_idd"))


def idd_band_distribution(quality: DataFrame) -> DataFrame:
    counts = quality.groupBy("ANO", "COD_AREA", F.col("IDD_FAIXA").alias("band")).agg(
        F.count("*").alias("courses")
    )
    w = Window.partitionBy("ANO", "COD_AREA")
    return counts.withColumn("share", F.col("courses") / F.sum("courses").over(w))


def quality_vs_loans_by_institution(quality: DataFrame, loans: DataFrame) -> DataFrame:
    q = (
        quality.where(F.col("COD_DA_IES").isNotNull() & F.col("ANO").isNotNull())
        .groupBy(F.col("COD_DA_IES").alias("institution_code"), F.col("ANO").alias("year"))
        .agg(F.count("*").alias("courses"), F.avg("IDD_CONTINUO").alias("mean_idd"))
    )
    lo = (
        loans.where(F.col("COD_EMEC_DA_IES").isNotNull() & F.col("ANO_PROCESSO_SELETIVO").isNotNull())
        .groupBy(F.col("COD_EMEC_DA_IES").alias("institution_code"), F.col("ANO_PROCESSO_SELETIVO").alias("year"))
        .agg(F.count("*").alias("loans"))
    )
    return q.join(lo, ["institution_code", "year"], "left").select(
        "institution_code", "year", "courses", "mean_idd", F.coalesce("loans", F.lit(0)).alias("loans")
    )
