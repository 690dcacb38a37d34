"""Warehouse integrity checks and enrichment over loaded fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Student-loan fact key columns and the dimension (table, id column) each refers to.
LOAN_FACT_KEYS = [
    ("id_uf_residencia", "DM_ESTADO", "id_estado"),
    ("id_uf_intituicao", "DM_ESTADO", "id_estado"),
    ("id_municipio", "DM_MUNICIPIO", "id_municipio"),
    ("id_municipio_intituicao", "DM_MUNICIPIO", "id_municipio"),
    ("id_intituicao", "DM_INSTITUICAO_ENSINO", "id_codigo_intituicao"),
    ("id_organizacao_academica", "DM_ORGANIZACAO_ACADEMICA", "id_organizacao_academica"),
    ("id_curso", "DM_CURSO", "id_curso"),
    ("id_turno", "DM_TURNO", "id_turno"),
    ("id_grau_curso", "DM_GRAU_CURSO", "id_grau_curso"),
    ("id_tipo_escola", "DM_TIPO_ESCOLA", "id_tipo_escola"),
    ("id_situacao_inscricao_fies", "DM_SITUACAO_INSCRICAO", "id_situacao_inscricao_fies"),
    ("id_etinia", "DM_ETNIA", "id_etnia"),
]


def fact_orphan_keys(fact: DataFrame, dims: DataFrame, keys=LOAN_FACT_KEYS) -> DataFrame:
    """Fact key values with no row in their dimension, with how many fact rows hold them.

    ``dims`` holds every loaded dimension as (table_name, id, label). The fact
    is scanned once: its key columns are unpivoted and counted per (column,
    value) before the anti-join, so the join sees distinct values only.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("fact_column"), F.lit(t).alias("table_name"), F.col(c).alias("value"))
        for c, t, _ in keys
    ])
    values = (
        fact.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("fact_column", "table_name", "value")
        .agg(F.count("*").alias("fact_rows"))
    )
    known = dims.where(F.col("id").isNotNull()).select("table_name", F.col("id").alias("value")).distinct()
    return values.join(known, ["table_name", "value"], "left_anti").select("fact_column", "value", "fact_rows")


def dimension_key_issues(dims: DataFrame) -> DataFrame:
    """Ids that are NULL or repeated in each dimension, with rows and distinct labels."""
    g = dims.groupBy("table_name", "id").agg(F.count("*").alias("rows"), F.count_distinct("label").alias("labels"))
    return g.where(F.col("id").isNull() | (F.col("rows") > 1))


# Enriched output column, fact key, dimension table.
ENRICHMENT = [
    ("estado_residencia", "id_uf_residencia", "DM_ESTADO"),
    ("municipio", "id_municipio", "DM_MUNICIPIO"),
    ("instituicao", "id_intituicao", "DM_INSTITUICAO_ENSINO"),
    ("curso", "id_curso", "DM_CURSO"),
    ("turno", "id_turno", "DM_TURNO"),
    ("situacao", "id_situacao_inscricao_fies", "DM_SITUACAO_INSCRICAO"),
]


def fact_loans_enriched(fact: DataFrame, dims: DataFrame) -> DataFrame:
    """Each fact row with readable labels; a repeated dimension id takes its smallest label.

    Dimensions are reduced to one row per (table, id) first, so joins never
    multiply fact rows; the join strategy (broadcast or shuffle) is left to
    adaptive execution, which measures the reduced dimensions at run time.
    """
    lookup = dims.where(F.col("id").isNotNull()).groupBy("table_name", "id").agg(F.min("label").alias("label"))
    out = fact.select(
        "id_fies", "ano_processo_seletivo", "percentual_de_financiamento", *[k for _, k, _ in ENRICHMENT]
    )
    for name, key, table in ENRICHMENT:
        d = lookup.where(F.col("table_name") == table).select(F.col("id").alias(f"_{name}_id"), F.col("label").alias(name))
        out = out.join(d, out[key] == d[f"_{name}_id"], "left").drop(f"_{name}_id")
    return out.select(
        "id_fies", "ano_processo_seletivo", *[n for n, _, _ in ENRICHMENT], "percentual_de_financiamento"
    )
