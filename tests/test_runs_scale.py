"""Test that stuck sensor detection scales by adding tasks of bounded size, using synthetic readings."""

from pyspark.sql.functions import spark_partition_id

from doortally.quality.runs import stuck_sensor_runs
from tests.support import assert_matches_sql, open_dates, make_readings, write_tables


def test_stuck_sensor_runs_bounds_partition_size(spark, tmp_path, monkeypatch):
    door_days = (
        (f"door {i}", day, [i + 1] * 12) for i in range(500) for day in open_dates(2)
    )
    input_dir = write_tables(tmp_path, readings=make_readings(door_days))
    monkeypatch.setattr("doortally.operators.layout.ROWS_PER_TASK", 1000, raising=False)
    runs_df = stuck_sensor_runs(spark, input_dir)
    slots_per_partition = [
        num_slots
        for _, num_slots in runs_df.groupBy(spark_partition_id()).sum("slots").collect()
    ]
    assert sum(slots_per_partition) == 12_000 and max(slots_per_partition) < 2000
    assert_matches_sql(runs_df, "stuck_sensor_runs", input_dir)
