"""Conformance quality: what the lenient casts rejected, row quarantine and latest-wins merge."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeform.functions.columns import is_blank
from lakeform.plans.contract import Contract, column, conform, resolve_columns

NUMERIC_KINDS = {"bigint", "int", "double", "comma_double", "sentinel_bigint"}


def with_raw(raw: DataFrame, contract: Contract, run_date: date,
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Conformed rows plus a ``_raw_<name>`` copy of every numeric field's raw text.

    Fields bind to raw columns by header name. Returns the frame and the
    (output column, raw copy column) pairs.
    """
    mapping = resolve_columns(raw.columns, contract, skip=keep)
    pairs = [(f.name, f"_raw_{f.name}", mapping[f.source]) for f in contract.fields if f.kind in NUMERIC_KINDS]
    staged = raw.select("*", *[column(src).alias(rc) for _, rc, src in pairs])
    out = conform(staged, contract, run_date, keep=keep + tuple(rc for _, rc, _ in pairs))
    return out, [(name, rc) for name, rc, _ in pairs]


def rejected(raw_col: Column, out_col: Column) -> Column:
    """Raw text that is non-blank but conformed to NULL."""
    return raw_col.isNotNull() & ~is_blank(raw_col) & out_col.isNull()


def reject_counts(raw: DataFrame, contract: Contract, run_date: date,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Per numeric output column: rows, raw NULLs, raw blanks and rejected values.

    Numeric columns are unpivoted into (column, raw text, output is NULL)
    rows that feed one narrow partial aggregation, which stays inside
    whole-stage code generation however wide the contract is.
    """
    out, pairs = with_raw(raw, contract, run_date, keep)
    cells = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(rc).alias("raw"), F.col(name).isNull().alias("out_null"))
        for name, rc in pairs
    ])
    r = F.col("raw")
    counts = (
        out.select(F.inline(cells))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(r.isNull(), 1)).alias("raw_null"),
            F.count(F.when(r.isNotNull() & is_blank(r), 1)).alias("raw_blank"),
            F.count(F.when(r.isNotNull() & ~is_blank(r) & F.col("out_null"), 1)).alias("rejected"),
        )
    )
    # Every numeric column appears, with zero counts for an empty table.
    names = raw.sparkSession.createDataFrame([(name,) for name, _ in pairs], "column_name string")
    return names.join(counts, "column_name", "left").select(
        F.lit(contract.target).alias("target"),
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "raw_null", "raw_blank", "rejected"]],
    )


def flag_rejects(raw: DataFrame, contract: Contract, run_date: date,
                 keep: tuple[str, ...] = ("source_key", "line_no")) -> DataFrame:
    """Conformed rows with the numeric fields that did not parse and the raw row.

    ``failed`` lists, in contract order, the output columns whose raw value is
    non-blank but conforms to NULL. ``raw_row`` holds every raw column of a row
    with such a failure, so that it can be repaired and loaded again, and is
    NULL for the others.
    """
    whole = raw.withColumn("raw_row", F.struct("*"))
    out, pairs = with_raw(whole, contract, run_date, (*keep, "raw_row"))
    failed = F.filter(
        F.array(*[F.when(rejected(F.col(rc), F.col(name)), F.lit(name)) for name, rc in pairs]),
        lambda x: x.isNotNull(),
    )
    flagged = out.withColumn("failed", failed).drop(*[rc for _, rc in pairs])
    return flagged.withColumn("raw_row", F.when(F.size("failed") > 0, F.col("raw_row")))


def merge_latest(current: DataFrame | None, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge ``updates`` into ``current`` keeping, per key, the row greatest in ``order``.

    Both frames carry a ``versions`` count (updates count 1 per row). Keys
    with a NULL part are left out. The result does not depend on how the
    input is split into batches or ordered: the winner is a max over a total
    order, and versions add up.
    """
    upd = updates.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if "versions" not in upd.columns:
        upd = upd.withColumn("versions", F.lit(1).cast("bigint"))
    both = upd if current is None else current.unionByName(upd)
    others = [c for c in both.columns if c not in keys and c not in order and c != "versions"]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("w")
    merged = both.groupBy(*keys).agg(best, F.sum("versions").alias("versions"))
    return merged.select(*keys, *[F.col(f"w.{c}").alias(c) for c in order + others], "versions")
