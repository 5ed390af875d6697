"""Aggregate a period's actions into student, event and post summaries.

Distinct attendances are counted with a two-stage aggregation. The first stage groups by student
and event, which allows partial aggregation before the shuffle and avoids skew from popular
events. The second counts the deduplicated attendances. ID arrays are computed only if the caller
selects them.

`by` specifies additional grouping columns, to summarise multiple periods in one pass.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse import vocabulary as words
from quadpulse.functions import rates
from quadpulse.functions.actions import (
    count_event_type,
    is_event_type,
    latest_non_null,
    when_event_type,
    points,
    all_not_null,
)
from quadpulse.schemas import SUMMARY_SCHEMAS

log = logging.getLogger(__name__)

POST_TYPES = (words.VIEW_POST, words.LIKE, words.VIEW_COMMENTS)
EVENT_TYPES = (words.VIEW_EVENT, words.RSVP, words.CHECK_IN)


def compute_student_scores(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each active student's score, counting repeated posts and likes and ignoring undos.

    `college_year` is the latest non-null value ordered by `arrival_no`, which can be of any
    orderable type.
    """
    # Grouping by year leaves only counters in the first stage, so it stays a hash aggregate.
    # Check-ins explode into a year row and an event row, so each attendance is in one group.
    null_event_id = F.lit(None).cast("string")
    is_attendance = is_event_type(words.CHECK_IN) & all_not_null("target_id")
    event_keys = F.when(is_attendance, F.array(null_event_id, "target_id"))
    year = F.when(~all_not_null("attended_event"), F.col("college_year"))
    return with_scores(
        _empty_if_missing_columns(
            actions, "user_id", "college_year", "target_id", "event_type"
        )
        .where(all_not_null("user_id"))
        .withColumn("attended_event", F.explode_outer(event_keys))
        .groupBy(*by, "user_id", "attended_event", year.alias("college_year"))
        .agg(
            F.max("arrival_no").alias("arrival_no"),
            count_event_type(words.POST_START).alias("post_count"),
            count_event_type(words.LIKE).alias("like_count"),
        )
        .groupBy(*by, "user_id")
        .agg(
            latest_non_null("college_year", "arrival_no").alias("college_year"),
            F.count("attended_event").alias("attend_count"),
            F.sort_array(F.collect_list("attended_event")).alias("attended_event_ids"),
            F.sum("post_count").alias("post_count"),
            F.sum("like_count").alias("like_count"),
        ),
        by,
    )


def compute_event_performance(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute views, RSVPs, distinct attendees and turnout per event."""
    return with_turnout(
        _empty_if_missing_columns(actions, "target_id", "event_type", "user_id")
        .where(all_not_null("target_id") & is_event_type(*EVENT_TYPES))
        .groupBy(
            *by,
            "target_id",
            when_event_type(words.CHECK_IN, "user_id").alias("attendee")
        )
        .agg(
            count_event_type(words.VIEW_EVENT).alias("views"),
            count_event_type(words.RSVP).alias("rsvps"),
        )
        .groupBy(*by, "target_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("rsvps").alias("total_rsvps"),
            F.count("attendee").alias("actual_attended"),
            F.sort_array(F.collect_list("attendee")).alias("attendee_user_ids"),
        ),
        by,
    )


def compute_post_performance(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute views, likes, comment views and engagement rate per post."""
    return with_engagement(
        _empty_if_missing_columns(actions, "target_id", "event_type")
        .where(all_not_null("target_id") & is_event_type(*POST_TYPES))
        .groupBy(*by, "target_id")
        .agg(
            count_event_type(words.VIEW_POST).alias("views"),
            count_event_type(words.LIKE).alias("likes"),
            count_event_type(words.VIEW_COMMENTS).alias("comment_views"),
        ),
        by,
    )


def summarize(actions: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Return the student, event and post summaries, keyed by family."""
    return {
        "students": compute_student_scores(actions, by),
        "events": compute_event_performance(actions, by),
        "posts": compute_post_performance(actions, by),
    }


def with_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add scores, fill in missing college years and select the student summary columns."""
    attended = F.col("attend_count")
    posts = F.col("post_count")
    likes = F.col("like_count")
    derived_cols = {
        "college_year": F.coalesce("college_year", F.lit(words.DEFAULT_YEAR)),
        "attend_pts": attended * words.ATTEND_POINTS,
        "post_pts": posts * words.POST_POINTS,
        "like_pts": likes * words.LIKE_POINTS,
        "total_score": points(attended, posts, likes),
    }
    return counts.withColumns(derived_cols).select(
        *by, *SUMMARY_SCHEMAS["students"].names
    )


def with_turnout(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add turnout metrics to event counts, including two alias columns that front ends read."""
    derived_cols = {
        "attended": F.col("actual_attended"),
        "rsvp_to_attendance_ratio": rates.rsvps_per_attendee(),
        "turnout_vs_rsvp_pct": rates.turnout_rate(),
        "conversion_rate_pct": rates.turnout_rate(),
    }
    return counts.withColumns(derived_cols).select(
        *by, *SUMMARY_SCHEMAS["events"].names
    )


def with_engagement(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the engagement rate and select the post summary columns."""
    with_rate = counts.withColumn("engagement_rate_pct", rates.engagement_rate())
    return with_rate.select(*by, *SUMMARY_SCHEMAS["posts"].names)


def _empty_if_missing_columns(actions: DataFrame, *required_cols: str) -> DataFrame:
    """Return `actions`, or an empty DataFrame if a required string column is missing."""
    missing = [column for column in required_cols if column not in actions.columns]
    if not missing:
        return actions
    log.warning("The summary is empty because the actions lack %s", ", ".join(missing))
    return actions.withColumns(
        dict.fromkeys(missing, F.lit(None).cast("string"))
    ).where("false")
