"""Calendar attributes of a date."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.model import Calendar

# German month and weekday names. Weeks start on Monday.
MONTH_NAMES = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
).split()
WEEKDAY_NAMES = "Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag".split()


def name_at_position(position: Column, names: Iterable[str]) -> Column:
    """Return the name at the 1-based `position`."""
    return F.element_at(F.lit(list(names)), position)


# Date dimension columns, each defined as a function of the date.
CALENDAR_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": lambda date: F.year(date) * 10000 + F.month(date) * 100 + F.day(date),
    "full_date": lambda date: date,
    "year": F.year,
    "quarter": F.quarter,
    "quarter_name": lambda date: name_at_position(
        F.quarter(date), ("Q1", "Q2", "Q3", "Q4")
    ),
    "month": F.month,
    "month_name": lambda date: name_at_position(F.month(date), MONTH_NAMES),
    "month_short": lambda date: name_at_position(
        F.month(date), (name[:3] for name in MONTH_NAMES)
    ),
    "week": F.weekofyear,
    "day": F.day,
    "weekday_name": lambda date: name_at_position(F.weekday(date) + 1, WEEKDAY_NAMES),
    "is_weekend": lambda date: F.weekday(date) >= 5,
    "year_month": lambda date: F.concat(
        F.year(date), F.lit("-"), F.lpad(F.month(date), 2, "0")
    ),
}


def calendar_columns(date: Column, names: Iterable[str]) -> dict[str, Column]:
    """Derive the calendar attributes listed in `names` from `date`."""
    return {name: CALENDAR_ATTRIBUTES[name](date) for name in names}


def in_calendar(date: ColumnOrName, calendar: Calendar) -> Column:
    """Check whether `date` is within `calendar`, using a range that allows predicate pushdown."""
    return as_column(date).between(calendar.first_day, calendar.last_day)


def date_from_key(date_key: ColumnOrName) -> Column:
    """Convert a yyyymmdd integer key to a date."""
    key = as_column(date_key)
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )
