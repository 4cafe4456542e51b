"""Calendar parts of accounting days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def accounting_day(ts) -> Column:
    """The calendar day of a timestamp; the time of day is ignored."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def iso_year(day: Column) -> Column:
    """The year the ISO-8601 week of ``day`` belongs to (the year of its Thursday)."""
    monday_based = (F.dayofweek(day) + 5) % 7
    return F.year(F.date_add(day, 3 - monday_based))


def month_key(day: Column) -> Column:
    """``yyyymm`` as an int: the fact table's partition value."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def calendar_parts(day: Column) -> dict[str, Column]:
    """Year, month, day, weekday (Sunday 0), day of year, quarter, ISO week and ISO year."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "dow": F.dayofweek(day) - 1,
        "doy": F.dayofyear(day),
        "quarter": F.quarter(day),
        "week": F.weekofyear(day),
        "iso_year": iso_year(day),
    }


def same_day(ts, day) -> Column:
    """True when the timestamp falls on the given day."""
    return accounting_day(ts) == (F.col(day) if isinstance(day, str) else day)
