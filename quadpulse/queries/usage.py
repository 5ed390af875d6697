"""App usage queries: activity, retention, sessions and action log data quality."""

from pyspark.sql import DataFrame, SparkSession

from quadpulse.functions.calendar import DAY, WEEK, to_utc_datetime
from quadpulse.operators import activity, audits, sequences, traffic
from quadpulse.queries.defaults import NOW
from quadpulse.sources.summary_catalog import RETENTION_WEEKS
from quadpulse.sources.tables import read_actions


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, plus new users and stickiness."""
    return activity.active_users(read_actions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly student retention, with cohorts defined by first active week."""
    return activity.cohort_retention(read_actions(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, users and targets by week, class year and action type, with all subtotals."""
    return activity.activity_cube(read_actions(spark, data_dir))


def traffic_alerts(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Compare each action family's hourly volume to its baseline to detect log loss and spikes."""
    return traffic.compute_alerts(read_actions(spark, data_dir), now)


def peak_concurrent_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent students per hour, for server capacity planning."""
    return traffic.compute_hourly_peak_concurrency(read_actions(spark, data_dir))


def app_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and action count of each app session."""
    return sequences.build_app_sessions(read_actions(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition statistics for consecutive actions within a visit."""
    return sequences.compute_transition_stats(read_actions(spark, data_dir))


def drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client retries in the action log and add a retry count to each retained row."""
    return sequences.drop_retries(read_actions(spark, data_dir))


def retry_score_inflation(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Compute how many of each student's weekly like and post points come from client retries."""
    return audits.retry_inflation(read_actions(spark, data_dir), now)


def late_arrival_audit(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Report arrival delays by date, to show whether daily windows miss late-arriving actions."""
    return audits.late_arrivals(read_actions(spark, data_dir), now)


def monthly_overlap_audit(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Measure monthly overcounting caused by the current week's window overlapping the last.

    Each completed week was last written by its Sunday run, the current week by the run at `now`.
    """
    last_sunday = now - to_utc_datetime(now).isoweekday() * DAY
    run_times = [
        now,
        *(last_sunday - weeks * WEEK for weeks in range(RETENTION_WEEKS - 1)),
    ]
    return audits.overlap_overcount(read_actions(spark, data_dir), run_times)
