"""Numeric parsing: decimal text to double, anything else to NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tarmac.functions.text import strip_ws

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Words such as NaN, Infinity or "1d" are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters decimal text may contain; anything else (letters of NaN, Infinity,
# 1d, hex floats, inner spaces) rules a value out before the cast.
DECIMAL_CHARS = "0123456789+-.eE"


def looks_decimal(s: Column) -> Column:
    """True when the (stripped) text consists only of digits, signs, points and exponent marks."""
    return (F.length(s) > 0) & (F.length(F.translate(s, DECIMAL_CHARS, "")) == 0)


def parse_number(c: str | Column) -> Column:
    """Double from text that reads as a decimal number after stripping, else NULL.

    The character guard plus ``try_cast`` accepts exactly the texts that
    match :data:`DECIMAL_PATTERN` (malformed arrangements such as ``1-2`` fail
    the cast), without a regex per value.  Text of such characters alone has
    nothing to strip, and is most of a feed.
    """
    c = _col(c)
    s = strip_ws(c)
    decimal = F.when(F.btrim(c, F.lit(DECIMAL_CHARS)) == "", c).otherwise(F.when(looks_decimal(s), s))
    return decimal.try_cast("double")


def nan_to_null(c: str | Column) -> Column:
    """Double column with NaN mapped to NULL (missing)."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def to_double(name: str, dtype) -> Column:
    """Parse a column to double whatever its source type (text or numeric); NaN becomes NULL."""
    if isinstance(dtype, StringType):
        return parse_number(name)
    if isinstance(dtype, NumericType):
        return nan_to_null(name)
    return parse_number(F.col(name).cast("string"))


#: Beyond every warehouse type, and still a ``decimal(38,12)``.
LARGEST = 9e25


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero on the decimal value (a ``decimal(38,12)`` view of the double).

    Rounding the binary double directly would send 3.375, stored as
    3.37499999..., down; going through a fixed-scale decimal keeps the
    decimal meaning of measures that were written with few places.  Values too
    large for it become the largest one, so that bound checks still see them.
    """
    value = _col(c)
    beyond = (F.abs(value) > LARGEST) & ~F.isnan(value.cast("double"))
    return F.round(F.when(beyond, F.signum(value) * LARGEST).otherwise(value).try_cast("decimal(38,12)"), places)
