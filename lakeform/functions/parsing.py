"""Parsing helpers for time series carried as text (device pings, weather readings)."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeform.functions.columns import lenient_double, lenient_integer, trimmed

PING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"
EPOCH_MILLIS_PATTERN = r"^[0-9]{13}$"


def utc_timestamp(text: Column, fmt: str) -> Column:
    """Parse ``text`` in ``fmt`` as a UTC wall-clock time, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def ping_time(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (UTC; 'T' and a trailing 'Z' allowed) or 13-digit epoch ms."""
    t = trimmed(c)
    text = F.regexp_replace(F.regexp_replace(t, "T", " "), "Z$", "")
    return (
        F.when(t.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(t.try_cast("bigint")))
        .when(t.rlike(PING_TIME_PATTERN), utc_timestamp(text, "yyyy-MM-dd HH:mm:ss"))
    )


def battery_level(c: Column) -> Column:
    """Trimmed, a trailing '%' dropped, read as an integer; negative values are NULL."""
    level = lenient_integer(F.regexp_replace(trimmed(c), "%$", ""), "int")
    return F.when(level >= 0, level)


def station_name(c: Column) -> Column:
    """Trimmed and upper-cased station; NULL or '' is NULL."""
    s = F.upper(trimmed(c))
    return F.when(s != F.lit(""), s)


def coordinate(c: Column) -> Column:
    return lenient_double(c)


def parse_pings(raw: Column | None = None):
    """Column expressions turning raw ping text into typed fields."""
    return {
        "person_id": trimmed(F.col("person_id")),
        "time": ping_time(F.col("time")),
        "lat": coordinate(F.col("lat")),
        "lon": coordinate(F.col("lon")),
        "battery": battery_level(F.col("battery")),
        "station": station_name(F.col("current_station")),
    }


def reading_day(c: Column) -> Column:
    """Trimmed 'yyyy/MM/dd' or 'yyyy-MM-dd' as a date."""
    t = trimmed(c)
    return F.coalesce(F.try_to_date(t, "yyyy/MM/dd"), F.try_to_date(t, "yyyy-MM-dd"))


def reading_hour(c: Column) -> Column:
    """Hour of day from the first two characters of the trimmed 'HHMM UTC' text."""
    h = F.substring(trimmed(c), 1, 2)
    return F.when(h.rlike("^[0-9]{2}$"), h.cast("int"))


def measure(c: Column) -> Column:
    """Trimmed text with ',' as '.', read as a double; '-9999', blank and NULL are missing."""
    v = lenient_double(F.translate(trimmed(c), ",", "."))
    return F.when(v != F.lit(-9999.0), v)


@cache
def _accented() -> tuple[str, str]:
    """Every letter of the basic plane that decomposes into a letter and marks, and that letter."""
    found = {}
    for code in range(0xC0, 0xFFFF):
        rest = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.category(c).startswith("M")]
        if len(rest) == 1 and rest[0] != chr(code):
            found[chr(code)] = rest[0]
    return "".join(found), "".join(found.values())


def place_name(c: Column) -> Column:
    """Name of a place for matching: upper case, without accents and outer spaces, inner runs of spaces made one; '' is NULL."""
    bare = F.regexp_replace(F.translate(F.upper(c), *_accented()), r"\p{M}+", "")
    name = F.regexp_replace(trimmed(bare), " +", " ")
    return F.when(name != "", name)
