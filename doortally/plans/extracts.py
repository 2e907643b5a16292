"""Monthly CSV extracts of the hourly history, for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    isnull,
    substring,
    xxhash64,
)

from doortally.functions.counts import total
from doortally.operators.days import SLOT_KEY, explode_present_hours
from doortally.operators.joins import join_dimension
from doortally.operators.readings import get_current_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import cached
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

EXTRACT_COLUMNS = [*SLOT_KEY, "visits_nb", "store_id", "store_name", "territory"]


def export_monthly_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Export the current readings with their store attributes as CSV files, partitioned by month.

    Writes ``extracts``, with control totals in ``extract_manifest``. The files are read back, and
    the job fails if they do not reconcile with the manifest.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    doors = join_dimension(tables.doors, tables.stores, ["store_id"], "left").select(
        "door_name", *EXTRACT_COLUMNS[-3:]
    )
    with cached(
        get_current_days(tables.readings, schedule).join(doors, "door_name", "left")
    ) as days:
        month = substring(col("open_date").cast("string"), 1, 7)
        extracts = explode_present_hours(
            days.withColumn("month", month), schedule
        ).select(*EXTRACT_COLUMNS, "month")
        manifest = output.csv(
            "extract_manifest",
            compute_control_totals(extracts)
            .repartition(1)
            .sortWithinPartitions("month"),
        )
        written = output.csv("extracts", extracts, partition_by="month")
    check_extracts(written, manifest)
    return written.drop("month")


def compute_control_totals(extracts: DataFrame) -> DataFrame:
    """Compute each month's row count, null count, total visits and order-independent checksum of all fields."""
    row_hash = xxhash64(*EXTRACT_COLUMNS, *map(isnull, EXTRACT_COLUMNS))
    return extracts.groupBy("month").agg(
        count("*").alias("rows_nb"),
        count_if(isnull("visits_nb")).alias("null_readings"),
        total("visits_nb").alias("visits"),
        bit_xor(row_hash).alias("checksum"),
    )


def check_extracts(extracts: DataFrame, manifest: DataFrame) -> None:
    """Raise if any month differs from the manifest.

    Visits are compared with a tolerance because floating-point sums depend on summation order.
    """
    join_keys = ["month", "rows_nb", "null_readings", "checksum"]
    compared = manifest.join(
        compute_control_totals(extracts).withColumnRenamed("visits", "found"),
        join_keys,
        "full",
    )
    visits_match = expr(
        "visits = found OR abs(visits - found) <= 1e-9 * (abs(visits) + rows_nb)"
    )
    if mismatched_months := sorted(
        {row.month for row in compared.filter(~visits_match.eqNullSafe(True)).collect()}
    ):
        raise RuntimeError(
            f"the extracts differ from their manifest in {', '.join(mismatched_months)}"
        )
