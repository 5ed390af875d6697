"""Log ingestion queries: segment loading, line decoding, payload profiling and family routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.operators import decode, segment_checks
from quadpulse.plans import ingest
from quadpulse.queries.defaults import NOW
from quadpulse.sources import segments
from quadpulse.sources.scratch import scratch_folder, staging_folder
from quadpulse.sources.tables import read_actions, read_table, repartition_small_scan


def segment_selection(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Report which objects the 14-day lookback selects, based only on their names."""
    object_name = F.col("object_name")
    return _read_segment_objects(spark, data_dir).select(
        object_name,
        segments.name_epoch(object_name).alias("name_epoch"),
        segments.selection_status(object_name, now).alias("decision"),
    )


def segment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each object's status: corrupt compression, malformed lines, schema drift or ok."""
    parsed_df = segment_checks.parse_segments(_read_segment_objects(spark, data_dir))
    return ingest.check_segments(parsed_df, scratch_folder(spark))


def ingest_segments(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Load the last 14 days of segment files as typed rows, skipping invalid segments entirely."""
    with staging_folder(spark) as bucket_dir:
        segments.restore_segments(_read_segment_objects(spark, data_dir), bucket_dir)
        parsed_df = ingest.parse_folder(spark, bucket_dir, now)
        return ingest.ingest_segments(parsed_df, scratch_folder(spark))


def segment_union_extra_fields(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Report column completeness after merging segments with different top-level fields."""
    return ingest.merge_segment_schemas(
        _parse_selected_segments(spark, data_dir, now), scratch_folder(spark)
    )


def segment_salvage(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Count the lines a permissive load keeps per selected segment, with reasons for rejects."""
    return ingest.salvage_segments(
        _parse_selected_segments(spark, data_dir, now), scratch_folder(spark)
    )


def ingest_coverage(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Count the week's actions that the daily job ingests and those that each skip rule drops."""
    parsed_df = segment_checks.parse_segments(_read_segment_objects(spark, data_dir))
    return segment_checks.compute_window_coverage(parsed_df, now)


def duplicate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that were re-uploaded under another name and would be double-counted."""
    return segment_checks.find_duplicate_segments(
        _read_segment_objects(spark, data_dir)
    )


def decode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the local log into typed rows."""
    return ingest.decode_log(spark, _read_hot_log(spark, data_dir))


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each local log line rejected during decoding, with the reason."""
    parsed_df = decode.parse_lines(_read_hot_log(spark, data_dir))
    return ingest.quarantine_lines(parsed_df, scratch_folder(spark))


def payload_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types observed in client payloads."""
    return decode.profile_payloads(decode.parse_lines(_read_hot_log(spark, data_dir)))


def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each action to its family's table and count the written rows by family and event type."""
    routed_df = ingest.route_actions(
        read_actions(spark, data_dir), scratch_folder(spark)
    )
    return routed_df.groupBy("family", "event_type").agg(
        F.count("*").alias("row_count")
    )


def _read_segment_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_segments")


def _parse_selected_segments(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    status = segments.selection_status(F.col("object_name"), now)
    return segment_checks.parse_segments(
        _read_segment_objects(spark, data_dir).where(status == "selected")
    )


def _read_hot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "hot_log"), "line_no")
