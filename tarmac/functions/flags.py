"""Yes/no flags written as numbers or words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.numbers import looks_decimal
from tarmac.functions.text import strip_ws

# Words read as "true" when a flag column holds no numbers (compared lower-cased).
TRUE_WORDS = ("1", "y", "yes", "true", "t")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reads_as_number(c: str | Column) -> Column:
    """True when the stripped text is a decimal number."""
    s = strip_ws(_col(c).cast("string"))
    return F.coalesce(looks_decimal(s) & s.try_cast("double").isNotNull(), F.lit(False))


def flag_from_number(c: str | Column) -> Column:
    """Numeric flag mode: true where the value reads as a non-zero number; NULL, words and zero are false."""
    s = strip_ws(_col(c).cast("string"))
    num = F.when(looks_decimal(s), s.try_cast("double"))
    return F.coalesce(num != 0, F.lit(False))


def flag_from_text(c: str | Column) -> Column:
    """Text flag mode: true where the stripped, lower-cased text is one of :data:`TRUE_WORDS`."""
    s = F.lower(strip_ws(_col(c).cast("string")))
    return F.coalesce(s.isin(*TRUE_WORDS), F.lit(False))
