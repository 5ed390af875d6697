"""Segment-level data quality checks: status, recoverable rows and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.calendar import WEEK
from quadpulse.functions.json_values import has_key
from quadpulse.operators.decode import parse_lines
from quadpulse.sources.scratch import materialize, write_scratch_table
from quadpulse.sources.segments import (
    compute_segment_digests,
    split_segment_lines,
    selection_status,
)

MALFORMED_LINE_REASONS = ("bad_line", "bad_payload")


def parse_segments(objects: DataFrame) -> DataFrame:
    """Parse the lines of gzip objects and flag which of the two required keys each line has."""
    return parse_lines(split_segment_lines(objects)).withColumns(
        {
            "has_timestamp": _has_key("timestamp", F.col("server_timestamp")),
            "has_payload": _has_key("payload", F.col("payload")),
        }
    )


def add_empty_file_placeholders(
    parsed: DataFrame, object_names: DataFrame
) -> DataFrame:
    """Add a blank line per object so that zero-byte files, which scans skip, still get a status."""
    return parsed.unionByName(
        object_names.withColumn("reason", F.lit("blank")), allowMissingColumns=True
    )


def compute_segment_status(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each object's `status` and `line_count`. Any malformed line makes it not 'ok'."""
    line_count = F.when(
        _count_lines_with_reasons("corrupt") == 0,
        F.count("*") - _count_lines_with_reasons("blank"),
    )
    return parsed.groupBy("object_name").agg(
        _status_expr().alias("status"), line_count.alias("line_count"), *extra_aggs
    )


def compute_window_coverage(parsed: DataFrame, now: int) -> DataFrame:
    """Count the readable actions from the last seven days that a run at `now` ingests or skips.

    `fate` is either 'ingested' or the reason their segments are excluded.
    """
    selection = selection_status(F.col("object_name"), now)
    status = F.col("status")
    skip_reason = F.when(selection != "selected", selection).when(
        status != "ok", status
    )
    is_recent_action = F.col("reason").isNull() & (
        F.col("server_timestamp") >= now - WEEK
    )
    return (
        parsed.groupBy("object_name")
        .agg(
            _status_expr().alias("status"),
            _zero_if_corrupt(F.count_if(is_recent_action)).alias("recent_actions"),
        )
        .groupBy(skip_reason.otherwise("ingested").alias("fate"))
        .agg(
            F.count("*").alias("segments"),
            F.sum("recent_actions").alias("recent_actions"),
        )
    )


def count_line_outcomes(parsed: DataFrame) -> DataFrame:
    """Count each object's non-blank lines by outcome: valid action or rejection reason."""
    return parsed.groupBy("object_name").agg(
        (_count_lines_with_reasons("corrupt") == 0).alias("readable"),
        _zero_if_corrupt(F.count_if(F.col("reason").isNull())).alias("kept_rows"),
        _zero_if_corrupt(_count_lines_with_reasons("bad_line")).alias("bad_lines"),
        _zero_if_corrupt(_count_lines_with_reasons("bad_payload")).alias(
            "bad_payloads"
        ),
        _zero_if_corrupt(
            _count_lines_with_reasons("no_payload", "no_event_type")
        ).alias("no_event"),
    )


def filter_readable_lines(parsed: DataFrame) -> DataFrame:
    """Drop all lines that belong to corrupt objects."""
    corrupt_objects = write_scratch_table(
        parsed.where(F.col("reason") == "corrupt").select("object_name")
    )
    return parsed.join(corrupt_objects, "object_name", "left_anti")


def find_duplicate_segments(objects: DataFrame) -> DataFrame:
    """Flag duplicate objects by decompressed content. Only digests are shuffled, not content."""
    digests = materialize(
        compute_segment_digests(objects).where(F.col("unpacked_bytes") > 0)
    )
    digest_stats = digests.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("object_name").alias("first_copy")
    )
    return digests.join(digest_stats, "digest").select(
        "object_name",
        "unpacked_bytes",
        "copies",
        "first_copy",
        (F.col("object_name") != F.col("first_copy")).alias("is_repeat"),
    )


def _status_expr() -> Column:
    """Aggregate an object's lines into a status: the first failed check, or 'ok'."""
    is_missing_column = (F.count_if("has_timestamp") == 0) | (
        F.count_if("has_payload") == 0
    )
    return (
        F.when(_count_lines_with_reasons("corrupt") > 0, "corrupt")
        .when(_count_lines_with_reasons("blank") == F.count("*"), "empty")
        .when(_count_lines_with_reasons("bad_line") > 0, "bad_line")
        .when(is_missing_column, "missing_column")
        .when(_count_lines_with_reasons("bad_payload") > 0, "bad_payload")
        .otherwise("ok")
    )


def _count_lines_with_reasons(*reasons: str) -> Column:
    return F.count_if(F.col("reason").isin(*reasons))


def _zero_if_corrupt(count: Column) -> Column:
    return F.when(_count_lines_with_reasons("corrupt") == 0, count).otherwise(0)


def _has_key(key: str, value: Column) -> Column:
    """Check whether `key` is present, even if null. Only lines with a null `value` are reparsed."""
    return F.when(value.isNotNull(), True).otherwise(has_key(F.col("line_text"), key))
