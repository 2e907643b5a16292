"""Reports on passage events: peak flow, shopping groups and after-hours activity."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from doortally.functions.clock import (
    DAY,
    MILLISECOND,
    MINUTE,
    SECOND,
    date_of,
    floor_to,
    from_micros,
)
from doortally.functions.dates import WEEKDAYS, weekday_name
from doortally.operators.doors import filter_known_doors, with_store
from doortally.operators.layout import repartition_by_keys, estimate_num_tasks
from doortally.operators.passages import (
    HOT_DAY_ROWS,
    assign_passage_slots,
    partition_by_time_slice,
)
from doortally.operators.sequences import merge_intervals, sessionize_slices
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.tables import Tables

MAX_GROUP_GAP = 3 * SECOND
DOUBLE_TRIGGER_GAP = 200 * MILLISECOND
HOT_SLICE_WIDTH = 15 * SECOND
CELLS_PER_WINDOW = 240


def door_peak_flow(
    spark: SparkSession, data_dir: str, *, minutes: int = 15
) -> DataFrame:
    """Find the busiest window of ``minutes`` minutes per door and day, to check entrance capacity."""
    tables = Tables(spark, data_dir)
    return filter_known_doors(
        find_peak_flow(tables.passages, minutes * MINUTE), tables.doors
    )


def find_peak_flow(
    passages: DataFrame, width: int, hot_day_rows: int = HOT_DAY_ROWS
) -> DataFrame:
    """Find the sliding window with the most passages per door-day, among windows starting at a passage.

    ``width`` is in microseconds and must be a whole number of minutes.

    A window's count is the difference of two running sums. To limit skew, hot days are split into
    short cells, and cells one window apart share a slice. Each window therefore starts and ends in
    the same slice. The cells in between are fully covered, so their totals are added after each
    cell has been reduced to its best window start.
    """
    num_tasks = estimate_num_tasks(passages.count())
    time_of_day = col("instant") - col("day")
    step = width // CELLS_PER_WINDOW
    sliced = partition_by_time_slice(
        passages,
        col("day") + floor_to(time_of_day % width, step),
        hot_day_rows,
        num_tasks,
    )
    # All doors share the same few slices, so sorting by a hash first avoids most door name comparisons.
    slice_window = Window.partitionBy("slice_hash", "slice", "door_name").orderBy(
        "instant"
    )
    cell_width = when(col("busy"), step).otherwise(DAY)
    candidates = sliced.withColumn(
        "slice_hash", xxhash64("slice", "door_name")
    ).withColumns(
        {
            "size": _count_passages_in_range(slice_window, 0, width - 1),
            "cell": time_of_day - time_of_day % cell_width,
        }
    )
    # A cell is either short or has few passages, so only the day-level ranking key can overflow 64 bits.
    cell_peaks = _select_peak_windows(
        candidates.groupBy("slice", "door_name", "day", "cell"), cell_width
    )
    inner_count = _count_passages_in_range(
        Window.partitionBy("door_name", "day").orderBy("cell"), 1, width - 1
    )
    windows = repartition_by_keys(cell_peaks, num_tasks, "door_name", "day").withColumn(
        "size", col("size") + inner_count
    )
    daily_peaks = _select_peak_windows(
        windows.groupBy("door_name", "day"), lit(DAY).cast("decimal(11,0)")
    )
    return daily_peaks.select(
        "door_name",
        date_of("day").alias("open_date"),
        col("passages_nb").alias("day_passages"),
        from_micros("instant").alias("peak_start"),
        col("size").alias("peak_passages"),
    )


def _count_passages_in_range(
    window: WindowSpec, start_offset: int, end_offset: int
) -> Column:
    """Count the passages from ``start_offset`` to ``end_offset`` (inclusive) after each row.

    Subtracting running sums keeps the cost independent of the number of passages in the range.
    """

    def running_sum(offset: int) -> Column:
        return F.sum("passages_nb").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return running_sum(end_offset) - coalesce(running_sum(start_offset - 1), lit(0))


def _select_peak_windows(windows: GroupedData, span: Column) -> DataFrame:
    """Select the window with the most passages in each group, breaking ties by earliest start.

    Start times within a group must be less than ``span`` apart.
    """
    start = max_by("instant", col("size") * span - col("instant"))
    return windows.agg(
        F.sum("passages_nb").alias("passages_nb"),
        start.alias("instant"),
        F.max("size").alias("size"),
    )


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shopping groups (people who enter together) per door and day, excluding double triggers."""
    tables = Tables(spark, data_dir)
    return filter_known_doors(count_groups(tables.passages), tables.doors)


def count_groups(passages: DataFrame, hot_day_rows: int = HOT_DAY_ROWS) -> DataFrame:
    """Sessionize passages into groups and aggregate them per door and day.

    A gap over 3 seconds starts a new group; a gap under 200 ms is a sensor double trigger. A group
    is assigned to its start date, even if it crosses midnight. Groups away from slice boundaries
    are pre-aggregated within their time slice, so at most three rows per slice need to be merged.
    """
    measures = {
        "passages_nb": F.sum("passages_nb"),
        "people_nb": F.sum("people_nb") - count_if(col("pause") < DOUBLE_TRIGGER_GAP),
    }
    sliced = partition_by_time_slice(
        passages, floor_to("instant", HOT_SLICE_WIDTH), hot_day_rows
    ).withColumn("people_nb", lit(1))
    slice_width = when(col("busy"), HOT_SLICE_WIDTH).otherwise(DAY)
    intervals = (
        sessionize_slices(
            sliced, ["door_name", "busy"], MAX_GROUP_GAP, measures, slice_width
        )
        .groupBy("slice", "door_name", when(col("at_edge"), col("start")).alias("edge"))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count("*").alias("groups_nb"),
            F.max("people_nb").alias("largest_group"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    # Only individual groups at slice boundaries are close enough to be merged.
    max_size = when(count("*") > 1, measures["people_nb"]).otherwise(
        F.max("largest_group")
    )
    merged = merge_intervals(
        intervals,
        ["door_name"],
        MAX_GROUP_GAP,
        measures | {"groups_nb": F.max("groups_nb"), "largest_group": max_size},
    )
    return merged.groupBy("door_name", date_of("start").alias("open_date")).agg(
        F.sum("groups_nb").alias("groups_nb"),
        F.sum("people_nb").alias("people_nb"),
        F.sum(col("passages_nb") - col("people_nb")).alias("double_triggers"),
        F.max("largest_group").alias("largest_group"),
    )


def after_hours_activity(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Report passages outside opening hours and on closed days, per store and day, for security monitoring."""
    tables = Tables(spark, data_dir)
    return summarise_closures(tables.passages, tables.doors, schedule)


def summarise_closures(
    passages: DataFrame, doors: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Aggregate passages outside trading hours by store, date and closure type.

    ``closure`` is ``before_opening``, ``after_closing`` or the name of the closed weekday.
    """
    closure_type = (
        when(~schedule.is_open(), weekday_name(names=map(str.lower, WEEKDAYS)))
        .when(col("hour") < schedule.opens, "before_opening")
        .otherwise("after_closing")
    )
    door_totals = (
        assign_passage_slots(passages)
        .filter(~schedule.is_trading())
        .groupBy(
            "door_name",
            col("open_date").alias("passage_date"),
            closure_type.alias("closure"),
        )
        .agg(
            count_distinct("passage_id").alias("passages_nb"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return (
        with_store(door_totals, doors)
        .groupBy("store_id", "passage_date", "closure")
        .agg(
            F.sum("passages_nb").alias("passages_nb"),
            count("*").alias("doors_used"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min(struct(-col("passages_nb"), "door_name"))["door_name"].alias(
                "busiest_door"
            ),
        )
    )
