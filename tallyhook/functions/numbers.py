"""Loose number parsing and rate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_uint(text: Column) -> Column:
    """Parse webhook number text: a non-negative integer, or 'true' (1) / 'false' (0).

    Anything else, including values beyond BIGINT, gives null.
    """
    as_long = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return (F.when(text == F.lit("true"), F.lit(1).cast("bigint"))
            .when(text == F.lit("false"), F.lit(0).cast("bigint"))
            .otherwise(as_long))


def typed_argument(text: Column, kind: str) -> Column:
    """The text of a custom webhook argument as a value of type ``kind``; null when it is none.

    A whole number may have a minus sign and white space around it, but no fraction or exponent.
    """
    text = F.nullif(text, F.lit(""))
    if kind.lower() in ("bigint", "long", "int", "integer"):
        text = F.when(text.rlike(r"^\s*-?[0-9]+\s*\z"), text)
    return text.try_cast(kind)


def reads_as_zero(text: Column) -> Column:
    """True when number text reads as the number zero ('0', '00', '0.0')."""
    return F.coalesce(text.rlike(r"^\s*[+-]?(?:0+\.?0*|\.0+)(?:[eE][+-]?[0-9]+)?\s*\z"), F.lit(False))


def pct_half_up(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * n / d rounded half up to one decimal on the exact quotient; null when d = 0.

    Integer arithmetic only: tenths = floor((2000 n + d) / (2 d)), taken as
    (q - q mod 2d) / 2d so the division is exact for any count size.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    q = n * F.lit(2000) + d
    den = d * F.lit(2)
    tenths = (q - q % den) / den
    return F.when(d > 0, tenths / F.lit(10.0))
