"""Time-based holdout of the latest readings for model evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from doortally.operators.series import get_date_range
from doortally.schedule import Schedule


def get_holdout_period(
    readings: DataFrame, num_days: int, schedule: Schedule
) -> tuple[date, date]:
    """Return the inclusive start and end dates of a holdout period of ``num_days`` days.

    The period ends on the date of the latest current reading, or today if there is none.
    """
    end_date = get_date_range(readings.filter(schedule.is_trading()))[1] or date.today()
    return end_date - timedelta(num_days - 1), end_date
