"""Queries for weekly and monthly results, their labeled variants, and the summary store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.layout import FAMILIES
from quadpulse.operators import (
    leaderboards,
    monthly,
    periods,
    report,
    summary_checks,
    weekly,
)
from quadpulse.operators.dashboard import common_columns
from quadpulse.operators.labels import with_labels
from quadpulse.plans import summaries
from quadpulse.queries.defaults import NOW
from quadpulse.sources.scratch import scratch_folder
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.sources.tables import read_actions, read_stored_weeks, read_table


def trailing_days(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Return actions from the last 7 days, accepting timestamps in seconds or milliseconds."""
    return periods.filter_trailing_days(read_actions(spark, data_dir), now)


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day with activity, its ISO week, and whether a weekly or monthly report is due."""
    return periods.build_report_calendar(read_actions(spark, data_dir))


def weekly_student_scores(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Score each student on events attended, posts started and likes in the last 7 days."""
    scores_df = weekly.compute_student_scores(trailing_days(spark, data_dir, now))
    return _join_id_list(scores_df, "attended_event_ids")


def weekly_event_performance(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Compute views, RSVPs, distinct attendees and turnout per event for the last 7 days."""
    events_df = weekly.compute_event_performance(trailing_days(spark, data_dir, now))
    return _join_id_list(events_df, "attendee_user_ids")


def weekly_post_performance(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Compute views, likes, comment views and engagement rate per post for the last 7 days."""
    return weekly.compute_post_performance(trailing_days(spark, data_dir, now))


def monthly_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores over the latest four stored weeks, counting each attended event once."""
    return _join_id_list(
        _compute_monthly_results(spark, data_dir, "students")["students"],
        "attended_event_ids",
    )


def monthly_event_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout over the latest four stored weeks, counting each attendee once."""
    return _join_id_list(
        _compute_monthly_results(spark, data_dir, "events")["events"],
        "attendee_user_ids",
    )


def monthly_post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each post's counts over the latest four stored weeks and derive its engagement rate."""
    return _compute_monthly_results(spark, data_dir, "posts")["posts"]


def monthly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and attendee for the latest four stored weeks."""
    return monthly.explode_attendance(
        summaries.read_month_tables(spark, data_dir, ["events"])["events"]
    )


def post_of_the_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post with the highest monthly engagement rate."""
    return monthly.post_of_the_month(monthly_post_performance(spark, data_dir))


def monthly_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive report's top 25 students, 12 events and 15 posts from the stored weeks."""
    return report.from_results(_compute_monthly_results(spark, data_dir, *FAMILIES))


def named_student_leaderboard(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Return the full weekly leaderboard with each student's rank and display name."""
    scores_df = weekly.compute_student_scores(trailing_days(spark, data_dir, now))
    return leaderboards.build_named_leaderboard(
        scores_df, read_table(spark, data_dir, "app_users")
    )


def named_event_results(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Return weekly and monthly event results with event names."""
    return _build_labeled_results(
        spark, data_dir, "events", weekly_event_performance(spark, data_dir, now)
    ).select(
        "section",
        "target_id",
        "name",
        "total_rsvps",
        "actual_attended",
        "turnout_vs_rsvp_pct",
    )


def named_post_results(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Return weekly and monthly post results with a snippet of each post."""
    return _build_labeled_results(
        spark, data_dir, "posts", weekly_post_performance(spark, data_dir, now)
    ).select("section", "target_id", "content_snippet", "views", "engagement_rate_pct")


def summary_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which stored weekly summaries are valid inputs for a rollup."""
    summary_files_df = read_table(spark, data_dir, "summary_files")
    return summary_checks.validate_summaries(
        summary_files_df, read_stored_weeks(spark, data_dir)
    )


def weekly_summary_upsert(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Upsert the current week's summaries and return the resulting store inventory."""
    store = SummaryStore(spark, scratch_folder(spark))
    summaries.load_tables(store, data_dir)
    summaries.upsert_week(store, read_actions(spark, data_dir), now)
    return summaries.build_inventory(store).drop("file_name")


def summary_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict all but the latest four complete weeks and report the outcome for each file."""
    store = SummaryStore(spark, scratch_folder(spark))
    summaries.load_tables(store, data_dir)
    return summaries.apply_retention(
        store, read_table(spark, data_dir, "summary_files")
    )


def weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill summaries for every ISO week in the history and return their key metrics."""
    store = SummaryStore(spark, scratch_folder(spark))
    summaries.backfill(store, read_actions(spark, data_dir))
    family_dfs = (
        df.select(
            F.lit(family).alias("family"),
            "week_key",
            *(column.alias(name) for name, column in common_columns(family).items()),
        )
        for family, df in store.read().items()
    )
    # Rows with a null measure are only continuation rows for long ID lists.
    return reduce(DataFrame.union, family_dfs).dropna(subset="measure")


def _join_id_list(df: DataFrame, column_name: str) -> DataFrame:
    return df.withColumn(column_name, F.array_join(column_name, ","))


def _compute_monthly_results(
    spark: SparkSession, data_dir: str, *families: str
) -> dict[str, DataFrame]:
    weekly_summaries = summaries.read_month_tables(spark, data_dir, families)
    return {
        family: monthly.ROLLUPS[family](df) for family, df in weekly_summaries.items()
    }


def _build_labeled_results(
    spark: SparkSession, data_dir: str, family: str, week: DataFrame
) -> DataFrame:
    results = {
        "weekly": week,
        "monthly": _compute_monthly_results(spark, data_dir, family)[family],
    }
    section_dfs = (
        df.drop("attendee_user_ids").withColumn("section", F.lit(section))
        for section, df in results.items()
    )
    lookup_df = read_table(spark, data_dir, FAMILIES[family].lookup_table)
    return with_labels(reduce(DataFrame.union, section_dfs), family, lookup_df)
