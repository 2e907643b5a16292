"""Strict ISO 8601 date parsing and calendar helpers."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    expr,
    get,
    lit,
    replace,
    rpad,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from doortally.functions import ColumnLike, to_column

# Matches yyyy-mm-dd and yyyy-Www[-d], with either all dashes or none. Unlike $, \z rejects a
# trailing newline.
_ISO_FORMS = r"\A(?!0000)[0-9]{4}(-?)(?:[0-9]{2}\1[0-9]{2}|W[0-9]{2}(?:\1[1-7])?)\z"
_ORDINAL_OF_1970 = 719_163

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse an ISO calendar or week date in years 1 to 9999, or return null. Whitespace is not trimmed."""
    text = to_column(text)
    dashed = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    calendar_date = when(text.contains("-"), text).otherwise(dashed).try_cast("date")
    return when(
        text.rlike(_ISO_FORMS),
        when(text.contains("W"), _parse_week_date(text)).otherwise(calendar_date),
    )


def _parse_week_date(text: Column) -> Column:
    """Parse an ISO week date, where week 1 contains January 4th.

    An out-of-range week rolls over to a different week number, so it fails validation and returns null.
    """
    compact = rpad(replace(text, lit("-")), 8, "1")
    week = compact.substr(6, 2).try_cast("int")
    day = compact.substr(8, 1).try_cast("int")
    first_monday = week_start(concat(text.substr(1, 4), lit("-01-04")).try_cast("date"))
    date = date_add(first_monday, (week - 1) * 7 + (day - 1))
    return when((weekofyear(date) == week) & (year(date) <= 9999), date)


def date_literal(day: datetime.date | Column | None) -> Column:
    """Convert a date to a Column. Casting from a string supports early years that ``lit`` rejects."""
    return day if isinstance(day, Column) else lit(day and day.isoformat()).cast("date")


def in_date_range(
    start: datetime.date | None,
    end: datetime.date | None,
    date: ColumnLike = "open_date",
) -> Column:
    """Return true for dates between ``start`` and ``end``, inclusive."""
    return to_column(date).between(date_literal(start), date_literal(end))


def on_dates(dates: Iterable[datetime.date], date_col: str = "open_date") -> Column:
    """Build a predicate that matches the given dates and can be pushed down to the scan."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{date_col} IN ({literals})" if literals else "false")


def ordinal(date: ColumnLike) -> Column:
    """Return the date's ordinal, where 0001-01-01 is day 1."""
    return unix_date(date) + _ORDINAL_OF_1970


def weekday_name(
    date: ColumnLike = "open_date", names: Iterable[str] = WEEKDAYS
) -> Column:
    """Look up the date's weekday name in ``names``, which must start with Monday."""
    return get(lit(list(names)), weekday(date))


def week_start(date: ColumnLike = "open_date") -> Column:
    """Return the Monday of the date's week."""
    return trunc(date, "week")


def month_start(date: ColumnLike = "open_date") -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")
