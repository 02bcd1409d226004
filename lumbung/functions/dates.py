"""Date arithmetic used by dimensions and facts, as JVM-side column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: Column | str | date) -> Column:
    if isinstance(d, date):
        return F.lit(d)
    return _col(d)


def age_years(birth: Column | str, as_of: Column | str | date) -> Column:
    """Completed years from ``birth`` to ``as_of``; a 29 February birthday counts on 1 March.

    Uses the calendar-aware year difference, not ``months_between / 12``, which counts a
    29 February birthday as complete on 28 February.
    """
    start = _col(birth).cast("timestamp_ntz")
    end = _date(as_of).cast("timestamp_ntz")
    return F.timestamp_diff("YEAR", start, end).cast("int")


def days_between(start: Column | str | date, end: Column | str | date) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier; NULL if either is."""
    return F.datediff(_date(end), _date(start)).cast("int")


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Difference of calendar years (a 365-day term starting 1 January gives 0)."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def to_day(c: Column | str) -> Column:
    """Date part of a date or timestamp."""
    return F.to_date(_col(c))


def resolution_hours(opened: Column | str, resolved: Column | str, exact: bool = False) -> Column:
    """24 times the days between the two dates, ignoring the time of day on purpose; with ``exact``
    the hours between the two timestamps as a double (90 minutes are 1.5)."""
    if exact:
        return F.timestamp_diff("MICROSECOND", _col(opened), _col(resolved)) / F.lit(3.6e9)
    return (F.datediff(to_day(resolved), to_day(opened)) * F.lit(24)).cast("int")


def yyyymmdd(d: Column | str) -> Column:
    """Integer calendar key of a date, e.g. 20250709."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date, in calendar-table column order."""
    c = _col(d)
    return {
        "time_key": yyyymmdd(c),
        "date_actual": c,
        "day_of_week": F.weekday(c).cast("int"),  # Monday = 0 ... Sunday = 6
        "day_name": F.date_format(c, "EEEE"),
        "day_of_month": F.dayofmonth(c).cast("int"),
        "day_of_year": F.dayofyear(c).cast("int"),
        "week_of_year": F.weekofyear(c).cast("int"),  # ISO week
        "month_actual": F.month(c).cast("int"),
        "month_name": F.date_format(c, "MMMM"),
        "quarter_actual": F.quarter(c).cast("int"),
        "year_actual": F.year(c).cast("int"),
        "is_weekend": F.weekday(c) >= 5,
        "is_holiday": F.lit(False),
        "holiday_name": F.lit(None).cast("string"),
        "fiscal_year": F.year(c).cast("int"),
    }
