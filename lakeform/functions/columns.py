"""Scalar column expressions used by every contract.

All functions return native Spark column expressions (no Python UDFs), so a
contract compiles to one whole-stage-codegen projection. NULL always maps to
NULL.

The integer rule reproduces the non-ANSI string-to-integer cast that source
files were written against: outer spaces and control characters are ignored,
an optional sign, digits, an optional fraction; the fraction is dropped
(``'3.7'`` -> 3, ``'-3.7'`` -> -3, ``'.'`` -> 0); anything else, or a value out
of range, is NULL. It is expressed with a regex gate plus ``try_cast`` so the
result does not depend on the session's ANSI setting.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional outer blanks/control characters, sign, integer digits and an
# optional fraction; at least one digit or the point must be present.
INTEGER_PATTERN = (
    r"^[\x00-\x20\x7F]*(?<sign>[+-]?)(?=[0-9.])(?<digits>[0-9]*)(?:\.[0-9]*)?[\x00-\x20\x7F]*$"
)
# What nearly every integer looks like; such text needs no repair.
DIGITS_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal or exponent number, with outer blanks allowed.
DOUBLE_PATTERN = r"^[\x00-\x20\x7F]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20\x7F]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Strip outer U+0020 spaces only; an all-space value becomes ''."""
    return F.btrim(_col(c), F.lit(" "))


def decimal_point(c: Column | str) -> Column:
    """Trim, then turn every ',' into '.'; the result stays text."""
    return F.replace(trimmed(c), F.lit(","), F.lit("."))


def lenient_integer(c: Column | str, data_type: str = "bigint") -> Column:
    """Text to ``bigint``/``int`` by the lenient integer rule (fraction dropped)."""
    c = _col(c)
    repaired = F.regexp_replace(c, INTEGER_PATTERN, "${sign}0${digits}")
    return F.when(c.rlike(DIGITS_PATTERN), c).when(c.rlike(INTEGER_PATTERN), repaired).try_cast(data_type)


def lenient_double(c: Column | str) -> Column:
    """Decimal or exponent text to double; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def comma_double(c: Column | str) -> Column:
    """Trim, turn ',' into '.', then read as a double ('1.234,56' gives NULL)."""
    return lenient_double(decimal_point(c))


def sentinel_integer(c: Column | str, token: str = "SC", data_type: str = "bigint") -> Column:
    """Delete every occurrence of ``token`` (case-sensitive), then the integer rule."""
    return lenient_integer(F.replace(_col(c), F.lit(token), F.lit("")), data_type)


def is_blank(c: Column | str) -> Column:
    """True when the value is non-NULL and empty after removing outer spaces."""
    return trimmed(c) == F.lit("")


def plain_name(header: str) -> str:
    """Plain identifier form of a header: no accents, lower case, other runs '_'.

    ``'Nº de Concluintes'`` -> ``'no_de_concluintes'``. Used to bind contract
    fields to raw tables whose headers were already made plain.
    """
    text = unicodedata.normalize("NFKD", header)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = re.sub(r"[^a-z0-9]+", "_", text.lower())
    return text.strip("_")
