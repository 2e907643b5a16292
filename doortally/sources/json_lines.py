"""Read folders of JSON Lines files using the payloads table schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from doortally.sources.scratch import materialize

LINEAGE_COLUMNS = ("file", "line_no")


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under a folder as raw text, so malformed records can be quarantined.

    Each row includes its source ``file`` and ``line_no``; ``fetched_at`` is the file's modification time.
    ``payload_id`` is the file path's hash plus the line number, so it does not depend on other files.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(str(folder))
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("fetched_at"),
            "value",
        )
    )
    # Large files are split into blocks. Row ids are consecutive within a block, so one offset per block is enough.
    blocks = lines.groupBy("file", "block").agg(
        count("*").alias("size"), F.max("row").alias("last_row")
    )
    last_line = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    offsets = materialize(
        blocks.select("file", "block", (last_line - col("last_row")).alias("shift"))
    )
    numbered = lines.join(offsets, ["file", "block"]).withColumn(
        "line_no", col("row") + col("shift")
    )
    payload_id = shiftrightunsigned(xxhash64("file"), 2) + col("line_no")
    return numbered.select(
        payload_id.alias("payload_id"), "fetched_at", "value", *LINEAGE_COLUMNS
    )
