"""Door-counter data on Spark: hourly series, feeds, sensor checks, reports and forecasts."""

import sys

from pyspark import cloudpickle

from doortally.schedule import STORE_HOURS, DayPart, Schedule

__all__ = ["STORE_HOURS", "DayPart", "Schedule"]

# Pickle the NumPy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
