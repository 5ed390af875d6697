"""Jobs that ingest logs into typed tables and quarantine rejected input.

Each job takes parsed lines and writes to a new `output` folder, with valid rows in `actions`
and details of rejected input in `quarantine`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadpulse.operators import extra_fields, segment_checks
from quadpulse.operators.decode import (
    select_decoded_actions,
    parse_lines,
    select_rejected_lines,
)
from quadpulse.operators.routing import with_family
from quadpulse.session import run_concurrently
from quadpulse.sources import segments
from quadpulse.sources.log_files import read_log_lines
from quadpulse.sources.scratch import clear_scratch, write_scratch_table
from quadpulse.sources.tables import write_table


class StagedActions(NamedTuple):
    """Actions in a scratch table, and their maximum timestamp as observed during staging."""

    actions: DataFrame
    newest: int | None


def decode_log(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Decode typed actions from a log path or a DataFrame of `line_no` and `line_text`."""
    lines = read_log_lines(spark, source) if isinstance(source, str) else source
    return select_decoded_actions(parse_lines(lines))


def parse_folder(spark: SparkSession, folder: str, now: int) -> DataFrame:
    """Apply `parse_segments` to the segment files in `folder` selected for a run at `now`."""
    segments_df = segments.read_segments(spark, folder, now)
    is_selected = segments.selection_status(F.col("object_name"), now) == "selected"
    object_names = segments.extract_object_names(
        segments.list_input_files(segments_df), folder
    ).where(is_selected)
    return parse_files(segments_df, object_names, folder)


def parse_files(
    segments_df: DataFrame, object_names: DataFrame, folder: str
) -> DataFrame:
    """Apply `parse_segments` to the given files. `object_names` must include empty files."""
    parsed = segment_checks.add_empty_file_placeholders(
        segment_checks.parse_segments(segments_df), object_names
    )
    return segments.with_archived_names(parsed, folder)


def quarantine_lines(parsed: DataFrame, output: str) -> DataFrame:
    """Write rejected lines to the quarantine table and return it."""
    return write_table(select_rejected_lines(parsed), f"{output}/quarantine")


def quarantine_segments(statuses: DataFrame, output: str) -> DataFrame:
    """Write segment statuses other than `ok` to the quarantine table and return it."""
    return write_table(statuses.where(F.col("status") != "ok"), f"{output}/quarantine")


def check_segments(parsed: DataFrame, output: str) -> DataFrame:
    """Write and return each segment's status, and quarantine invalid segments."""
    statuses = write_table(
        segment_checks.compute_segment_status(parsed), f"{output}/statuses"
    )
    quarantine_segments(statuses, output)
    return statuses


def stage_log(lines: DataFrame, output: str) -> StagedActions:
    """Quarantine invalid lines and stage the actions from valid ones."""
    observation = Observation()
    staged = _stage_parsed_lines(
        parse_lines(lines).observe(observation, _max_valid_timestamp())
    )
    quarantine_lines(staged, output)
    return StagedActions(select_decoded_actions(staged), observation.get["newest"])


def stage_segments(parsed: DataFrame, output: str, *extra_cols: str) -> StagedActions:
    """Quarantine invalid segments in full and stage the actions from valid ones."""
    staged = _stage_parsed_lines(parsed)
    observation = Observation()
    max_timestamp = F.max(F.when(F.col("status") == "ok", F.col("newest"))).alias(
        "newest"
    )
    statuses = segment_checks.compute_segment_status(
        staged, _max_valid_timestamp()
    ).observe(observation, max_timestamp)
    quarantined = quarantine_segments(statuses.drop("newest"), output)
    actions = select_decoded_actions(staged, *extra_cols).join(
        quarantined, "object_name", "left_anti"
    )
    return StagedActions(actions, observation.get["newest"])


def ingest_segments(parsed: DataFrame, output: str) -> DataFrame:
    """Write and return the typed actions from all valid segments."""
    with clear_scratch(parsed.sparkSession):
        actions = stage_segments(parsed, output).actions
        return write_table(actions, f"{output}/actions")


def merge_segment_schemas(parsed: DataFrame, output: str) -> DataFrame:
    """Ingest valid segments with a column per extra field, and return column completeness."""
    with_extras = extra_fields.with_extra_fields(parsed)
    with clear_scratch(parsed.sparkSession):
        actions = stage_segments(
            with_extras, output, extra_fields.EXTRA_FIELDS_COLUMN
        ).actions
        _, completeness = run_concurrently(
            parsed.sparkSession,
            lambda: write_table(
                extra_fields.expand_extra_fields(actions), f"{output}/actions"
            ),
            lambda: write_table(
                extra_fields.column_completeness(actions), f"{output}/column_fill"
            ),
        )
    return completeness


def salvage_segments(parsed: DataFrame, output: str) -> DataFrame:
    """Ingest valid lines, even from partly malformed segments. Return line counts per segment."""
    with clear_scratch(parsed.sparkSession):
        staged = _stage_parsed_lines(parsed)
        readable = segment_checks.filter_readable_lines(staged)
        is_malformed = F.col("reason").isin(*segment_checks.MALFORMED_LINE_REASONS)
        *_, line_counts = run_concurrently(
            parsed.sparkSession,
            lambda: write_table(select_decoded_actions(readable), f"{output}/actions"),
            lambda: quarantine_lines(readable.where(is_malformed), output),
            lambda: write_table(
                segment_checks.count_line_outcomes(staged), f"{output}/line_accounts"
            ),
        )
    return line_counts


def route_actions(actions: DataFrame, output: str) -> DataFrame:
    """Write actions partitioned by `family` to enable partition pruning."""
    return write_table(
        with_family(actions), f"{output}/actions", partition_by=["family"]
    )


def _max_valid_timestamp() -> Column:
    return F.max(F.when(F.col("reason").isNull(), F.col("server_timestamp"))).alias(
        "newest"
    )


def _stage_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines to avoid reparsing. Raw text is kept only for rejected lines."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    return write_scratch_table(
        parsed.withColumn("line_text", rejected_text).drop("payload")
    )
