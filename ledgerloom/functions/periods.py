"""Calendar periods as dates (the fiscal year is the calendar year)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: str | Column) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("date")


def month_start(value: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_as_date(value), "month")


def quarter_start(value: str | Column) -> Column:
    """First day of the quarter, as a date."""
    return F.trunc(_as_date(value), "quarter")


def year_start(value: str | Column) -> Column:
    """January 1 of the year, as a date."""
    return F.trunc(_as_date(value), "year")
