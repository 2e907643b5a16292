"""Validity checks for sensor counts, and arithmetic that does not fail on invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log10, percentile, rint, when

from doortally.functions import ColumnLike, to_column


def finite(value: ColumnLike = "visits_nb") -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, to_column(value))


def is_fractional(value: ColumnLike = "visits_nb") -> Column:
    """Return true for a non-integer count, which indicates a sensor malfunction."""
    return rint(value) != to_column(value)


def is_valid_count(value: ColumnLike = "visits_nb") -> Column:
    """Return true for a non-negative whole number."""
    return F.abs(rint(value)) == to_column(value)


def healthy(value: ColumnLike = "visits_nb") -> Column:
    """Return the value if it is a valid count, otherwise null."""
    return when(is_valid_count(value), to_column(value))


def as_count(value: ColumnLike) -> Column:
    """Truncate toward zero to a 64-bit integer; null if the value does not fit."""
    return to_column(value).try_cast("long")


def total(value: ColumnLike) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def binned_quantile(value: ColumnLike, probabilities: float | list[float]) -> Column:
    """Aggregate function: compute quantiles of the values rounded to three significant digits.

    Rounding bounds the cardinality and, unlike a quantile sketch, does not depend on row order.
    """
    bin_width = F.pow(10.0, floor(log10(F.abs(value))) - 2)
    return percentile(
        coalesce(rint(to_column(value) / bin_width) * bin_width, to_column(value)),
        probabilities,
    )
