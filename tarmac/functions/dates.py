"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Date from exact ``yyyy-MM-dd`` text naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_day_of_timestamp_text(c: str | Column) -> Column:
    """Calendar day of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text; impossible values give NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
        .when(c.rlike(ISO_DATETIME_PATTERN),
              F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))))
    )


def date_key(c: str | Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
