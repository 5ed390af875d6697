"""Audit the daily job's counts for overlapping windows, client retries and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse import vocabulary as words
from quadpulse.functions.actions import is_event_type, all_not_null
from quadpulse.functions.calendar import DAY, MINUTE, WEEK, day_to_date, day_number
from quadpulse.operators.periods import between
from quadpulse.operators.sequences import drop_retries
from quadpulse.operators.skew import running_max, split_hot_groups

# Event types whose weekly counts are summed in the monthly rollups.
SUMMED_TYPES = (
    words.VIEW_POST,
    words.LIKE,
    words.VIEW_COMMENTS,
    words.VIEW_EVENT,
    words.RSVP,
)

DELAY_THRESHOLDS = {"over_minute": MINUTE, "over_day": DAY, "over_week": WEEK}


def overlap_overcount(actions: DataFrame, run_times: Sequence[int]) -> DataFrame:
    """Measure the overcount from summing overlapping weekly windows ending at `run_times`."""
    timestamp = F.col("server_timestamp")
    summed_count = F.sum("runs")
    true_count = F.count("*")
    run_count = sum(
        timestamp.between(end - WEEK, end - 1).cast("int") for end in run_times
    )
    return (
        between(actions, min(run_times) - WEEK, max(run_times))
        .where(all_not_null("target_id") & is_event_type(*SUMMED_TYPES))
        .withColumn("runs", run_count)
        .where(F.col("runs") > 0)
        .groupBy("target_id", "event_type")
        .agg(
            summed_count.alias("summed_count"),
            true_count.alias("true_count"),
            ((summed_count - true_count) / true_count * 100).alias("overcount_pct"),
        )
    )


def retry_inflation(actions: DataFrame, now: int) -> DataFrame:
    """Return the students whose score for the last seven days is inflated by client retries."""
    timestamp = F.col("server_timestamp")
    start = now - WEEK
    points = F.when(is_event_type(words.LIKE), words.LIKE_POINTS).otherwise(
        words.POST_POINTS
    )
    scored_actions = actions.where(
        is_event_type(words.LIKE, words.POST_START) & (timestamp >= start)
    )
    return (
        drop_retries(scored_actions.where(all_not_null("user_id")))
        .groupBy("user_id")
        .agg(
            F.sum("retries").alias("retries"),
            F.sum(points * F.col("retries")).alias("retry_points"),
            F.sum(points).alias("earned_points"),
        )
        .where(F.col("retries") > 0)
    )


def late_arrivals(actions: DataFrame, now: int) -> DataFrame:
    """Summarise, per date, how far actions lagged the maximum timestamp seen when they arrived."""
    timestamp = F.col("server_timestamp")
    delay = F.try_subtract("newest_seen", timestamp)
    return (
        split_hot_groups(actions.where(timestamp < now), [], ["arrival_no"])
        .measure(newest_seen=running_max(timestamp))
        .rows.groupBy(day_to_date(day_number()).alias("activity_date"))
        .agg(
            F.count("*").alias("actions"),
            *(
                F.count_if(delay > threshold).alias(name)
                for name, threshold in DELAY_THRESHOLDS.items()
            ),
            F.max(delay).alias("max_delay"),
        )
    )
