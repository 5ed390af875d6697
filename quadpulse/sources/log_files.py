"""Read and write uncompressed log files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadpulse.schemas import LONG, STRING, build_schema
from quadpulse.sources import folders
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.sources.tables import create_local_df

_LINES_SCHEMA = build_schema(object_name=STRING, line_no=LONG, line_text=STRING)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file or folder as `object_name` (file name), `line_no` (1-based) and `line_text`.

    Returns an empty DataFrame if the path does not exist. Large files are read in multiple splits,
    so line numbers are offset by the line count of the preceding splits. Lines are materialized
    before counting because a second scan might use different split boundaries.
    """
    if not folders.exists(spark, path):
        return create_local_df(spark, [], _LINES_SCHEMA)
    lines_df = write_scratch_table(
        spark.read.schema("line_text string")
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_name").alias("object_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            "line_text",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("object_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("object_name", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "object_name",
            "split",
            (cumulative_lines - F.col("last_serial")).alias("shift"),
        )
    )
    # Safe to broadcast: one row per split, no larger than the split list Spark uses to plan the scan.
    return lines_df.join(F.broadcast(offsets_df), ["object_name", "split"]).select(
        "object_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def restore_log(lines_df: DataFrame, folder: str) -> None:
    """Write `line_no` and `line_text` rows as log files whose name order preserves line order.

    Embedded LFs are replaced with CRs, which JSON treats the same but which do not end a line.
    """
    text = F.replace("line_text", F.lit("\n"), F.lit("\r"))
    lines_df.orderBy("line_no").select(text).write.text(folder, lineSep="\n")
