"""Student-loan and scholarship analytics over conformed tables.

Every function takes conformed DataFrames (``FIES`` and ``PROUNI`` contracts)
and is a grouped aggregation (partial aggregation before the shuffle), with
windows only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeform.operators.distinct import bounded_distinct


def loans_by_state_year(loans: DataFrame) -> DataFrame:
    return loans.groupBy("UF_RESIDENCIA", "ANO_PROCESSO_SELETIVO").agg(
        F.count("*").alias("applications"),
        F.count(F.when(F.col("SITUACAO_INSCRICAO_FIES") == "CONTRATADA", 1)).alias("contracted"),
        F.avg("RENDA_MENSAL_BRUTA_PER_CAPITA").alias("mean_income_per_capita"),
    )


def financing_share_histogram(loans: DataFrame) -> DataFrame:
    counts = loans.groupBy(
        F.col("ANO_PROCESSO_SELETIVO").alias("year"),
        F.col("PERCENTUAL_DE_FINANCIAMENTO").alias("percent_financed"),
    ).agg(F.count("*").alias("applications"))
    per_year = Window.partitionBy("year")
    return counts.withColumn("share", F.col("applications") / F.sum("applications").over(per_year))


def top_courses_by_applications(loans: DataFrame, top: int = 10) -> DataFrame:
    counts = (
        loans.where(F.col("ANO_PROCESSO_SELETIVO").isNotNull() & F.col("COD_CURSO").isNotNull())
        .groupBy(F.col("ANO_PROCESSO_SELETIVO").alias("year"), "COD_CURSO")
        .agg(F.count("*").alias("applications"), F.min("NOME_CURSO").alias("course_name"))
    )
    order = Window.partitionBy("year").orderBy(F.desc("applications"), F.asc("COD_CURSO"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "year", "rank", "COD_CURSO", "applications", "course_name"
    )


def institution_score_rank(loans: DataFrame) -> DataFrame:
    scored = (
        loans.where(F.col("ANO_PROCESSO_SELETIVO").isNotNull() & F.col("COD_EMEC_DA_IES").isNotNull())
        .groupBy(F.col("ANO_PROCESSO_SELETIVO").alias("year"), "COD_EMEC_DA_IES")
        .agg(F.count("MEDIA_NOTA_ENEM").alias("scored"), F.avg("MEDIA_NOTA_ENEM").alias("mean_score"))
        .where(F.col("scored") > 0)
    )
    # Equal means may differ in their last bits, which depend on the order of the sum.
    order = Window.partitionBy("year").orderBy(F.round("mean_score", 8).desc())
    return scored.withColumn("rank", F.dense_rank().over(order))


def loans_scholarships_by_institution(loans: DataFrame, grants: DataFrame) -> DataFrame:
    lo = (
        loans.where(F.col("COD_EMEC_DA_IES").isNotNull() & F.col("ANO_PROCESSO_SELETIVO").isNotNull())
        .groupBy(F.col("COD_EMEC_DA_IES").alias("institution_code"), F.col("ANO_PROCESSO_SELETIVO").alias("year"))
        .agg(F.count("*").alias("loans"))
    )
    gr = (
        grants.where(F.col("CODIGO_EMEC_IES_BOLSA").isNotNull() & F.col("ANO_CONCESSAO_BOLSA").isNotNull())
        .groupBy(F.col("CODIGO_EMEC_IES_BOLSA").alias("institution_code"), F.col("ANO_CONCESSAO_BOLSA").alias("year"))
        .agg(F.count("*").alias("grants"))
    )
    return lo.join(gr, ["institution_code", "year"], "full").select(
        "institution_code",
        "year",
        F.coalesce("loans", F.lit(0)).alias("loans"),
        F.coalesce("grants", F.lit(0)).alias("grants"),
    )


# Teaching-mode labels that mean distance learning, upper-cased.
DISTANCE_MODES = ["EDUCAÇÃO A DISTÂNCIA", "EAD"]


def scholarships_by_institution_year(grants: DataFrame) -> DataFrame:
    return grants.groupBy(
        F.col("CODIGO_EMEC_IES_BOLSA").alias("institution_code"),
        F.col("ANO_CONCESSAO_BOLSA").alias("year"),
        F.upper("TIPO_BOLSA").alias("scholarship_type"),
    ).agg(
        F.count("*").alias("grants"),
        F.count(F.when(F.upper("MODALIDADE_ENSINO_BOLSA").isin(DISTANCE_MODES), 1)).alias("distance"),
    )


def loan_score_income_regression(loans: DataFrame) -> DataFrame:
    """Least-squares line of mean exam score on log per-capita income, per state."""
    pts = loans.where(
        F.col("MEDIA_NOTA_ENEM").isNotNull() & (F.col("RENDA_MENSAL_BRUTA_PER_CAPITA") > 0)
    ).select(
        "UF_RESIDENCIA",
        F.col("MEDIA_NOTA_ENEM").alias("y"),
        F.log(F.col("RENDA_MENSAL_BRUTA_PER_CAPITA")).alias("x"),
    )
    # Pre-aggregated sums keep the per-state state to a few doubles.
    g = pts.groupBy("UF_RESIDENCIA").agg(
        F.count("*").alias("n"),
        F.var_pop("x").alias("vx"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0))
    return g.select(
        "UF_RESIDENCIA",
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, r2).alias("r2"),
    )


def loan_income_quantiles_approx(loans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of per-capita income per state (rank error <= 1/accuracy)."""
    qs = F.percentile_approx("RENDA_MENSAL_BRUTA_PER_CAPITA", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = loans.groupBy("UF_RESIDENCIA").agg(F.count("RENDA_MENSAL_BRUTA_PER_CAPITA").alias("n"), qs.alias("q"))
    return g.select(
        "UF_RESIDENCIA",
        "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def distinct_students_per_institution_approx(loans: DataFrame) -> DataFrame:
    """Applications and estimated distinct students per institution."""
    return bounded_distinct(
        loans.where(F.col("COD_EMEC_DA_IES").isNotNull()), ["COD_EMEC_DA_IES"], "ID_DO_ESTUDANTE", "students",
        extra=[F.count("*").alias("applications")],
    )
