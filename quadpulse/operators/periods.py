"""Reporting periods: a run's trailing window and the calendar of report due dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.functions import calendar
from quadpulse.functions.actions import all_not_null

WINDOW_DAYS = 7

# Larger timestamps are treated as milliseconds, since in seconds they would be past the year 5000.
MAX_EPOCH_SECONDS = 100_000_000_000


def filter_trailing_days(
    actions: DataFrame, now: int, days: int = WINDOW_DAYS
) -> DataFrame:
    """Keep actions from `days` before `now` onwards, or all rows if there is no timestamp column.

    The timestamp unit is inferred once for the whole input, so rows in seconds are dropped from a
    log in milliseconds. For Parquet in seconds, file statistics determine the unit without a scan.
    """
    if "server_timestamp" not in actions.columns:
        return actions
    timestamp = F.col("server_timestamp")
    ticks_per_second = (
        1 if actions.where(timestamp > MAX_EPOCH_SECONDS).isEmpty() else 1000
    )
    return actions.where(timestamp >= (now - days * calendar.DAY) * ticks_per_second)


def get_recent_actions_or_none(
    actions: DataFrame, now: int, max_timestamp: int | None = None
) -> DataFrame | None:
    """Filter actions like `filter_trailing_days`, but return None if the result is empty.

    `max_timestamp` determines the unit and whether any rows match. It is computed if not provided.
    """
    timestamp = F.col("server_timestamp")
    start = now - WINDOW_DAYS * calendar.DAY
    if max_timestamp is None:
        max_timestamp = (
            actions.where(timestamp >= start).agg(F.max(timestamp)).first()[0]
        )
    if max_timestamp is None:
        return None
    if max_timestamp > MAX_EPOCH_SECONDS:
        start *= 1000
    return actions.where(timestamp >= start) if max_timestamp >= start else None


def between(actions: DataFrame, start: int, end: int) -> DataFrame:
    """Return actions from `start` (inclusive) to `end` (exclusive), in epoch seconds."""
    timestamp = F.col("server_timestamp")
    return actions.where((timestamp >= start) & (timestamp < end))


def build_report_calendar(actions: DataFrame) -> DataFrame:
    """Return the ISO week, reports due and action count for each day with activity."""
    day = F.col("day")
    return (
        actions.where(all_not_null("server_timestamp"))
        .groupBy(calendar.day_number().alias("day"))
        .agg(F.count("*").alias("actions"))
        .select(
            calendar.day_to_date(day).alias("run_date"),
            calendar.week_key(day).alias("week_key"),
            calendar.is_weekly_report_due(day).alias("weekly_report_day"),
            calendar.is_monthly_report_due(day).alias("monthly_report_day"),
            "actions",
        )
    )
