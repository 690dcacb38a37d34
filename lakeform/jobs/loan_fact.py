"""Building the student-loan fact: applications with the ids of their dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeform.functions.columns import trimmed
from lakeform.plans.catalog import contract_for

#: Fact column, label column of the application, dimension that has the label.
BY_LABEL = [
    ("id_uf_residencia", "UF_RESIDENCIA", "DM_ESTADO"),
    ("id_uf_intituicao", "UF_DA_IES", "DM_ESTADO"),
    ("id_municipio", "MUNICIPIO_RESIDENCIA", "DM_MUNICIPIO"),
    ("id_municipio_intituicao", "MUNICIPIO_DA_IES", "DM_MUNICIPIO"),
    ("id_etinia", "ETNIA_COR", "DM_ETNIA"),
    ("id_tipo_escola", "TIPO_ESCOLA_ENSINO_MEDIO", "DM_TIPO_ESCOLA"),
    ("id_organizacao_academica", "ORGANIZACAO_ACADEMICA_DA_IES", "DM_ORGANIZACAO_ACADEMICA"),
    ("id_turno", "TURNO_CURSO", "DM_TURNO"),
    ("id_grau_curso", "GRAU_CURSO", "DM_GRAU_CURSO"),
    ("id_situacao_inscricao_fies", "SITUACAO_INSCRICAO_FIES", "DM_SITUACAO_INSCRICAO"),
]
#: Fact columns whose name differs from that of the application's column.
RENAMED = {"id_curso": "COD_CURSO", "id_intituicao": "COD_EMEC_DA_IES", "is_oncluiu_curso_superior": "IS_CONCLUIU_CURSO_SUPERIOR"}
#: Lines that a file has at most, for ids made of file and line.
LINES = 1 << 32


def label_key(label: Column, table: Column) -> Column:
    """What two spellings of a label have in common; '' is NULL. School types may begin with the word 'Escola'."""
    key = F.upper(trimmed(label))
    key = F.when(table == "DM_TIPO_ESCOLA", trimmed(F.regexp_replace(key, "^ESCOLA( |$)", ""))).otherwise(key)
    return F.when(key != "", key)


def build_loan_fact(loans: DataFrame, dims: DataFrame) -> DataFrame:
    """One fact row per application, with ``source_key`` and ``line_no`` in front.

    ``dims`` holds all dimensions as (table_name, id, label). A label that is
    missing from its dimension, or that has several ids there, gives NULL.
    ``id_fies`` is made of the file's number and the line, so it is unique without
    a sort of the rows and the same in every run over the same files.
    """
    known = dims.select("table_name", label_key(F.col("label"), F.col("table_name")).alias("key"), "id").where("key is not null and id is not null")
    known = known.groupBy("table_name", "key").agg(F.min("id").alias("id"), F.max("id").alias("other")).where("id = other").drop("other")
    # One row a file.
    files = loans.select("source_key").distinct().withColumn("_file", F.row_number().over(Window.orderBy("source_key")))
    rows = loans.join(files, "source_key").withColumn("id_fies", F.col("_file").cast("long") * LINES + F.col("line_no"))
    for name, label, table in BY_LABEL:
        ids = known.where(F.col("table_name") == table).select(F.col("key").alias("_key"), F.col("id").alias(name))
        rows = rows.join(ids, label_key(F.col(label), F.lit(table)) == F.col("_key"), "left").drop("_key")
    found = {"id_fies", *(name for name, _, _ in BY_LABEL)}
    columns = [
        F.col(f.name if f.name in found else RENAMED.get(f.name, f.name.upper())).cast(f.data_type).alias(f.name)
        for f in contract_for("FAT_FIES").fields
    ]
    return rows.select("source_key", "line_no", *columns)


def write_fact_file(fact: DataFrame, path: str) -> None:
    """Write the fact as a landing file (a folder of part files) that the warehouse load accepts."""
    contract = contract_for("FAT_FIES")
    rows = fact.select(*[F.col(f.name).alias(f.source) for f in contract.fields])
    writer = rows.write.option("header", True).option("sep", contract.dialect.delimiter).option("encoding", contract.dialect.encoding)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def labels_without_id(fact: DataFrame, loans: DataFrame) -> DataFrame:
    """(fact_column, label, rows): labels of the applications that found no id, to be added to their dimension."""
    both = fact.select("source_key", "line_no", *[name for name, _, _ in BY_LABEL]).join(loans.select("source_key", "line_no", *[c for _, c, _ in BY_LABEL]), ["source_key", "line_no"])
    cells = [F.when(F.col(name).isNull() & (trimmed(label) != ""), F.struct(F.lit(name).alias("fact_column"), F.col(label).alias("label"))) for name, label, _ in BY_LABEL]
    return both.select(F.explode(F.array(*cells)).alias("cell")).where("cell is not null").groupBy("cell.fact_column", "cell.label").agg(F.count(F.lit(1)).alias("rows"))
