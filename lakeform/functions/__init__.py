"""Column expressions: trimming, decimal repair and lenient casts."""

from lakeform.functions.columns import (
    decimal_point,
    lenient_double,
    lenient_integer,
    plain_name,
    sentinel_integer,
    trimmed,
)

__all__ = [
    "decimal_point",
    "lenient_double",
    "lenient_integer",
    "plain_name",
    "sentinel_integer",
    "trimmed",
]
