"""Raw landing tables: one row per data line of each landed file.

Besides files in a landing store, landed data can be kept as raw tables:
``<root>/<table>.parquet`` holding ``source_key`` (the landing key),
``line_no`` (line in the file; the header is line 1) and the file's columns as
nullable strings named by the header made plain. These helpers read them and
conform them with the catalog's contracts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeform.plans.catalog import CONTRACTS, contract_for
from lakeform.plans.contract import conform

KEY_COLUMNS = ("source_key", "line_no")

# Raw table holding each target's landed files.
RAW_TABLE = {
    "FIES": "loan_applications",
    "PROUNI": "scholarships",
    "INMET_SP": "weather_readings",
    "ENEM_ITENS_PROVA": "exam_items",
    "ENEM_MICRODADOS": "exam_candidates",
    "IDD": "course_quality",
    "ROUTES_SPTRANS": "transit_routes",
    "IOT": "device_pings",
    "FAT_FIES": "loan_fact_rows",
    "FAT_IDD": "quality_fact_rows",
}
# All fifteen dimensions share one table of (id_text, label_text) rows.
for _c in CONTRACTS:
    RAW_TABLE.setdefault(_c.target, "dimension_files")

DEFAULT_RUN_DATE = date(2024, 3, 15)


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read raw table ``table`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def conformed(
    spark: SparkSession,
    root: str,
    target: str,
    run_date: date = DEFAULT_RUN_DATE,
    keep_keys: bool = True,
) -> DataFrame:
    """Every raw row of ``target``'s table conformed to its contract.

    Columns bind by header name; the dimension table binds by position
    (``id_text``, ``label_text``). With ``keep_keys`` the ``source_key`` and
    ``line_no`` columns come first.
    """
    table = RAW_TABLE[target]
    raw = read_raw(spark, root, table)
    keep = KEY_COLUMNS if keep_keys else ()
    bind = "position" if table == "dimension_files" else "name"
    if bind == "position" and not keep_keys:
        raw = raw.drop(*KEY_COLUMNS)
    return conform(raw, contract_for(target), run_date, bind=bind, keep=keep)
