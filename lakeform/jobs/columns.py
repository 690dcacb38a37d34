"""Column-operator reports: what each conversion does to every value of a raw table.

Each report unpivots the fields of one conversion kind into (source_key,
line_no, column_name, raw, value) rows, so a data team can see, value by
value, how raw text was trimmed, repaired or cast. The unpivot is an inline
generator pipelined into the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.plans.catalog import contract_for
from lakeform.plans.contract import STAMP_COLUMN, column, convert, resolve_columns
from lakeform.sources.raw import DEFAULT_RUN_DATE, KEY_COLUMNS, RAW_TABLE, read_raw


def field_values(spark: SparkSession, root: str, target: str, kinds: set[str],
                 value_type: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Raw text and converted value of every ``kinds`` field of ``target``'s raw table."""
    contract = contract_for(target)
    raw = read_raw(spark, root, RAW_TABLE[target])
    mapping = resolve_columns(raw.columns, contract, skip=KEY_COLUMNS)
    fields = [f for f in contract.fields if f.kind in kinds and (names is None or f.name in names)]
    vtype = value_type or fields[0].data_type.simpleString()
    cells = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            column(mapping[f.source]).alias("raw"),
            convert(f.kind, column(mapping[f.source])).cast(vtype).alias("value"),
        )
        for f in fields
    ])
    return raw.select("source_key", "line_no", F.inline(cells))


def clean_trim(spark: SparkSession, root: str) -> DataFrame:
    """Loan text fields with outer spaces removed."""
    return field_values(spark, root, "FIES", {"text"})


def clean_decimal_comma_text(spark: SparkSession, root: str) -> DataFrame:
    """Weather measures trimmed with ',' turned into '.', still text."""
    return field_values(spark, root, "INMET_SP", {"point_text"})


def parse_decimal_comma(spark: SparkSession, root: str) -> DataFrame:
    """Loan decimal-comma fields read as doubles."""
    return field_values(spark, root, "FIES", {"comma_double"})


def cast_bigint_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Loan integer fields by the lenient 64-bit rule."""
    return field_values(spark, root, "FIES", {"bigint"})


def cast_int_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Exam code fields by the lenient 32-bit rule."""
    return field_values(spark, root, "ENEM_MICRODADOS", {"int"})


def cast_double_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Loan-fact dot-decimal fields read as doubles (a decimal comma gives NULL)."""
    return field_values(spark, root, "FAT_FIES", {"double"})


def cast_identifier_text(spark: SparkSession, root: str) -> DataFrame:
    """Exam registration numbers kept as trimmed text, leading zeros intact."""
    return field_values(spark, root, "ENEM_MICRODADOS", {"text"}, names=["NUMERO_INSCRICAO"])


def parse_sentinel_bigint(spark: SparkSession, root: str) -> DataFrame:
    """Course-quality fact band with every 'SC' removed, then the lenient integer rule."""
    return field_values(spark, root, "FAT_IDD", {"sentinel_bigint"})


def project_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Device pings projected to the contract's columns by header name, values untouched."""
    contract = contract_for("IOT")
    raw = read_raw(spark, root, RAW_TABLE["IOT"])
    mapping = resolve_columns(raw.columns, contract, skip=KEY_COLUMNS)
    return raw.select("source_key", "line_no", *[column(mapping[f.source]).alias(f.name) for f in contract.fields])


def rename_headers(spark: SparkSession, root: str) -> DataFrame:
    """Loan columns renamed from their headers to the published names, values untouched."""
    contract = contract_for("FIES")
    raw = read_raw(spark, root, RAW_TABLE["FIES"])
    mapping = resolve_columns(raw.columns, contract, skip=KEY_COLUMNS)
    return raw.select("source_key", "line_no", *[column(mapping[f.source]).alias(f.name) for f in contract.fields])


def stamp_run_date(spark: SparkSession, root: str) -> DataFrame:
    """Every exam-item row with the run-date stamp ('dd/MM/yyyy') as its last column."""
    raw = read_raw(spark, root, RAW_TABLE["ENEM_ITENS_PROVA"])
    return raw.select(*raw.columns, F.lit(DEFAULT_RUN_DATE.strftime("%d/%m/%Y")).alias(STAMP_COLUMN))
