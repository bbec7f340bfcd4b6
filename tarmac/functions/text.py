"""Text cleaning expressions.

Feeds arrive as text with the usual dirt: null markers written out as words,
codes padded with spaces or tabs, mixed case.  These helpers turn such values
into clean keys while staying inside Catalyst (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as "missing" in every feed: the empty string and the usual
# spelled-out null markers.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# White space removed from both ends of keys: ASCII controls that count as
# space, NEL, and every Unicode separator (Zs, Zl, Zp).  The same class is
# valid in Java regex and in RE2, so reference SQL can reuse it.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]"
STRIP_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column) -> Column:
    """NULL when the text is empty or one of the spelled-out null markers."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def empty_to_null(c: str | Column) -> Column:
    """NULL for empty text, the value unchanged otherwise."""
    c = _col(c)
    return F.when(c != "", c)


# The same white space as one string of characters, for the native two-sided trim.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


# Text with a visible ASCII character at both ends has nothing to strip.
TIDY_PATTERN = r"\A[!-~](?:.*[!-~])?\z"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    A native trim over an explicit character set: same result as the
    :data:`STRIP_PATTERN` regex, several times cheaper per value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_to_null(c: str | Column) -> Column:
    """Outer white space stripped, empty result to NULL; only text that may have some is trimmed."""
    c = _col(c)
    return F.when(c.rlike(TIDY_PATTERN), c).otherwise(empty_to_null(strip_ws(c)))


def clean_name(c: str | Column) -> Column:
    """Null markers to NULL, outer white space stripped, empty result to NULL (case kept)."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), strip_to_null(c))


def clean_code(c: str | Column) -> Column:
    """Like :func:`clean_name` and upper-cased: airport codes."""
    return F.upper(clean_name(c))


def clean_plain_code(c: str | Column) -> Column:
    """Outer white space stripped, upper-cased, empty to NULL; null markers are kept as text.

    Used for station and airport-listing codes, whose feeds spell missing
    values only as NULL or blank.
    """
    return F.upper(strip_to_null(c))
