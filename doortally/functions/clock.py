"""Timestamp arithmetic in the stores' local wall-clock time.

Timestamps are timezone-naive. Several Spark functions would convert them using the session time zone,
including its daylight saving gaps, so durations are computed in integer microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, expr, lit, pmod

from doortally.functions import ColumnLike, to_column

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", to_column(end) - to_column(start), expr(_MICROSECOND))


def to_micros(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * to_column(micros)


def floor_to(micros: ColumnLike, step: int) -> Column:
    """Round epoch microseconds down to a multiple of ``step``."""
    return to_column(micros) - pmod(micros, lit(step))


def date_of(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a date."""
    return date_from_unix_date(
        call_function("div", floor_to(micros, DAY), lit(DAY)).cast("int")
    )


def to_whole_seconds(micros: ColumnLike) -> Column:
    """Truncate a duration in microseconds to whole seconds."""
    return call_function("div", to_column(micros), lit(SECOND))


def at_hour(date: ColumnLike, hour: Column | int) -> Column:
    """Return the timestamp ``hour`` hours after midnight on ``date``."""
    return to_column(date).cast("timestamp_ntz") + expr("INTERVAL '1' HOUR") * hour
