"""Store opening hours and time-of-day weights."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    floor,
    get,
    lit,
    unix_date,
)

from doortally.functions import ColumnLike, to_column

SUNDAY = 6


class DayPart(NamedTuple):
    """An hour range from ``start`` (inclusive) to ``end`` (exclusive) and the weight applied to its counts."""

    start: int
    end: int
    weight: float


# Time-of-day weights: morning, lunch, afternoon and evening.
DAY_PARTS = (
    DayPart(8, 12, 0.5),
    DayPart(12, 14, 1.5),
    DayPart(14, 18, 0.75),
    DayPart(18, 20, 2.0),
)


@dataclass(frozen=True)
class Schedule:
    """Opening hours (``closes`` is exclusive), closed weekdays (0 is Monday) and time-of-day weights."""

    opens: int = 8
    closes: int = 20
    closed_weekdays: tuple[int, ...] = (SUNDAY,)
    day_parts: tuple[DayPart, ...] = DAY_PARTS

    def __post_init__(self) -> None:
        if not 0 <= self.opens < self.closes <= 24:
            raise ValueError(
                f"opening hours must lie within one day, not {self.opens}-{self.closes}"
            )
        if not set(self.closed_weekdays) < set(range(7)):
            raise ValueError(
                "closed weekdays run from 0 to 6 and must leave one day open"
            )
        if any(
            part.start >= part.end or not part.weight > 0 for part in self.day_parts
        ):
            raise ValueError("a day part needs at least one hour and a positive weight")
        if any(
            previous.end > current.start
            for previous, current in pairwise(sorted(self.day_parts))
        ):
            raise ValueError("day parts must not overlap")

    @property
    def hours(self) -> range:
        return range(self.opens, self.closes)

    @property
    def slots_per_day(self) -> int:
        return len(self.hours)

    @property
    def open_weekdays(self) -> list[int]:
        return [weekday for weekday in range(7) if weekday not in self.closed_weekdays]

    def is_open(self, date: ColumnLike = "open_date") -> Column:
        return F.weekday(date).isin(self.open_weekdays)

    def in_hours(self, hour: ColumnLike = "hour") -> Column:
        return to_column(hour).between(self.opens, self.closes - 1)

    def is_trading(
        self, date: ColumnLike = "open_date", hour: ColumnLike = "hour"
    ) -> Column:
        """Return whether ``hour`` is within opening hours and ``date`` is an open day."""
        return self.in_hours(hour) & self.is_open(date)

    def weight_at(self, hour: int) -> float:
        """Return the weight for ``hour``, defaulting to 1 if no day part covers it."""
        return next(
            (
                float(part.weight)
                for part in self.day_parts
                if part.start <= hour < part.end
            ),
            1.0,
        )

    def weight(self, hour: ColumnLike = "hour") -> Column:
        """Return the column expression equivalent of :meth:`weight_at`."""
        weights = expr(
            f"array({', '.join(f'{self.weight_at(h)!r}D' for h in range(24))})"
        )
        return coalesce(get(weights, to_column(hour)), lit(1.0))

    def slot_number(
        self, date: ColumnLike = "open_date", hour: ColumnLike = "hour"
    ) -> Column:
        """Number the trading hours consecutively, skipping nights and closed days."""
        # 1970-01-01 was a Thursday, so offset by three days to start weeks on Monday.
        week = floor((unix_date(date) + 3) / 7)
        day = week * len(self.open_weekdays) + array_position(
            lit(self.open_weekdays), F.weekday(date)
        )
        return day * self.slots_per_day + to_column(hour)


STORE_HOURS = Schedule()
