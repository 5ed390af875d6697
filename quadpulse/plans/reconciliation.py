"""Reconcile attendance between the weekly student and event summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.layout import FAMILIES
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.sources.summary_catalog import Summary
from quadpulse.sources.tables import write_table
from quadpulse.vocabulary import ATTEND_POINTS


def get_comparable_weeks(summaries: Sequence[Summary]) -> list[str]:
    """Return the weeks whose student and event summaries both have their ID array column."""
    student_weeks, event_weeks = (
        {
            s.week_key
            for s in summaries
            if s.family == f and FAMILIES[f].list_column in s.columns
        }
        for f in ("students", "events")
    )
    return sorted(student_weeks & event_weeks)


def reconcile(
    tables: Mapping[str, DataFrame], weeks: Sequence[str], output: str
) -> DataFrame:
    """Write attendances found on only one `side` to `unmatched`. Return counts per week and event.

    `points_at_stake` is the net change to the week's scores if the event summary is correct.
    """
    student_side = tables["students"].select(
        "week_key",
        "user_id",
        F.explode("attended_event_ids").alias("target_id"),
        F.lit("student"),
    )
    event_side = tables["events"].select(
        "week_key",
        F.explode("attendee_user_ids").alias("user_id"),
        "target_id",
        F.lit("event"),
    )
    key_cols = ["week_key", "user_id", "target_id"]
    side = F.col("side")
    single_side_exprs = (
        F.when(F.bool_and(side == name), name) for name in ("student", "event")
    )
    attendances = write_scratch_table(
        student_side.union(event_side)
        .toDF(*key_cols, "side")
        .where(F.col("week_key").isin(list(weeks)))
        .dropna()
        .groupBy(key_cols)
        .agg(F.coalesce(*single_side_exprs).alias("side"))
    )
    write_table(attendances.where(side.isNotNull()), f"{output}/unmatched")
    counts = attendances.groupBy("week_key", "target_id").agg(
        F.count_if(side.isNull()).alias("matched"),
        F.count_if(side == "student").alias("only_student_side"),
        F.count_if(side == "event").alias("only_event_side"),
    )
    attendance_diff = F.col("only_event_side") - F.col("only_student_side")
    return counts.withColumn("points_at_stake", ATTEND_POINTS * attendance_diff)
