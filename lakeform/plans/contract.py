"""Contract model and the ``conform`` projection.

A :class:`Contract` lists the output columns of one target table, each bound
to an input header and a conversion kind. :func:`conform` turns a raw table
(every column a nullable string, named by the file's header) into the typed
target in a single ``select``: no shuffle, no Python evaluation, one row out
per row in.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeform.functions.columns import (
    comma_double,
    decimal_point,
    lenient_double,
    lenient_integer,
    plain_name,
    sentinel_integer,
    trimmed,
)

STAMP_COLUMN = "DATA_PROCESSAMENTO"

# Conversion kinds and the Spark type each one produces.
KIND_TYPES: dict[str, T.DataType] = {
    "raw": T.StringType(),  # copied untouched
    "text": T.StringType(),  # outer spaces trimmed
    "point_text": T.StringType(),  # trimmed, ',' -> '.', still text
    "bigint": T.LongType(),  # lenient integer
    "int": T.IntegerType(),  # lenient integer, 32 bits
    "double": T.DoubleType(),  # dot-decimal or exponent number
    "comma_double": T.DoubleType(),  # trimmed, ',' -> '.', then double
    "sentinel_bigint": T.LongType(),  # 'SC' removed, then lenient integer
}


@dataclass(frozen=True)
class Field:
    """One output column: the input header it reads and how it converts."""

    source: str
    name: str
    kind: str = "text"

    @property
    def data_type(self) -> T.DataType:
        return KIND_TYPES[self.kind]


@dataclass(frozen=True)
class Dialect:
    """How a delimited file is encoded."""

    encoding: str = "UTF-8"
    delimiter: str = ";"


@dataclass(frozen=True)
class Contract:
    """A target table: its fields, input dialect, sinks and landing route."""

    target: str
    fields: tuple[Field, ...]
    dialect: Dialect
    mode: str  # "append" (lake + table) or "replace" (table only)
    route_folder: str
    route_token: str | None = None
    lake_folder: str | None = None
    lake_encoding: str = "UTF-8"
    description: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def is_append(self) -> bool:
        return self.mode == "append"

    @property
    def output_names(self) -> list[str]:
        return [f.name for f in self.fields] + [STAMP_COLUMN]


def stamp_text(run_date: date) -> str:
    """Run-date stamp written in every row, formatted dd/MM/yyyy."""
    return run_date.strftime("%d/%m/%Y")


def contract_schema(contract: Contract) -> T.StructType:
    """Spark schema of the conformed table, stamp included."""
    fields = [T.StructField(f.name, f.data_type, True) for f in contract.fields]
    fields.append(T.StructField(STAMP_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def convert(kind: str, c: Column) -> Column:
    """Apply one conversion kind to a raw text column."""
    if kind == "raw":
        return c
    if kind == "text":
        return trimmed(c)
    if kind == "point_text":
        return decimal_point(c)
    if kind == "bigint":
        return lenient_integer(c, "bigint")
    if kind == "int":
        return lenient_integer(c, "int")
    if kind == "double":
        return lenient_double(c)
    if kind == "comma_double":
        return comma_double(c)
    if kind == "sentinel_bigint":
        return sentinel_integer(c, "SC", "bigint")
    raise ValueError(f"unknown conversion kind {kind!r}")


def column(name: str) -> Column:
    """Column by its literal name (dots, spaces and backticks allowed)."""
    return F.col("`" + name.replace("`", "``") + "`")


class MissingColumns(ValueError):
    """Raised when a raw table lacks headers the contract requires."""

    def __init__(self, target: str, missing: list[str]):
        super().__init__(f"{target}: missing required column(s) {missing}")
        self.target = target
        self.missing = missing


def resolve_columns(
    columns: list[str], contract: Contract, skip: tuple[str, ...] = ()
) -> dict[str, str]:
    """Map each field's source header to a raw column name.

    A header matches exactly, then case-insensitively, then by its plain form
    (no accents, lower case, other runs '_'), so a file's column order and
    extra columns never change the result. Raises :class:`MissingColumns`.
    """
    data = [c for c in columns if c not in skip]
    exact = {c: c for c in data}
    lower: dict[str, str] = {}
    plain: dict[str, str] = {}
    for c in data:
        lower.setdefault(c.lower(), c)
        plain.setdefault(plain_name(c), c)
    bound: dict[str, str] = {}
    missing: list[str] = []
    for f in contract.fields:
        hit = exact.get(f.source) or lower.get(f.source.lower()) or plain.get(plain_name(f.source))
        if hit is None:
            missing.append(f.source)
        else:
            bound[f.source] = hit
    if missing:
        raise MissingColumns(contract.target, missing)
    return bound


def conform(
    raw: DataFrame,
    contract: Contract,
    run_date: date,
    bind: str = "name",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Conform a raw table to ``contract`` in one projection.

    ``bind="name"`` binds fields to headers (see :func:`resolve_columns`);
    ``bind="position"`` binds the n-th field to the n-th column not listed in
    ``keep``. Columns in ``keep`` (e.g. ``source_key``, ``line_no``) are
    carried in front of the contract columns.
    """
    if bind == "position":
        data = [c for c in raw.columns if c not in keep]
        if len(data) < len(contract.fields):
            raise MissingColumns(contract.target, [f.source for f in contract.fields[len(data):]])
        mapping = {f.source: data[i] for i, f in enumerate(contract.fields)}
    else:
        mapping = resolve_columns(raw.columns, contract, skip=keep)
    exprs = [column(k) for k in keep]
    for f in contract.fields:
        exprs.append(convert(f.kind, column(mapping[f.source])).alias(f.name))
    exprs.append(F.lit(stamp_text(run_date)).alias(STAMP_COLUMN))
    return raw.select(*exprs)
