"""Queries that replay all stored history through the streaming jobs and read the live tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.sources.scratch import scratch_folder, staging_folder
from quadpulse.sources.tables import read_actions, read_table
from quadpulse.streaming import check_ins, engagement
from quadpulse.streaming.live_table import LiveTable
from quadpulse.streaming.replay import replay_actions, replay_segments
from quadpulse.streaming.segment_ingest import IngestedSegments
from quadpulse.streaming.visits import Visits


def stream_segment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving segment file exactly once and summarize rows by segment and event type."""
    with staging_folder(spark) as landing_dir:
        table = IngestedSegments(spark, scratch_folder(spark), landing_dir)
        replay_segments(read_table(spark, data_dir, "log_segments"), table, landing_dir)
    return (
        table.read()
        .groupBy("object_name", "event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.min("server_timestamp").alias("first_timestamp"),
            F.max("server_timestamp").alias("last_timestamp"),
        )
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live hourly action counts for each family."""
    return _replay_and_read(
        engagement.HourlyActivity(spark, scratch_folder(spark)), data_dir
    )


def stream_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live leaderboard for each ISO week."""
    return _replay_and_read(
        engagement.StudentScores(spark, scratch_folder(spark)), data_dir
    )


def stream_event_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's name with its live RSVPs, distinct attendees and turnout."""
    events_df = read_table(spark, data_dir, "campus_events")
    return _replay_and_read(
        engagement.EventTurnout(spark, scratch_folder(spark), events_df), data_dir
    )


def stream_post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live post engagement over seven-day sliding windows with a one-day slide."""
    return _replay_and_read(
        engagement.PostEngagement(spark, scratch_folder(spark)), data_dir
    )


def stream_like_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active likes, applying likes as inserts and unlikes as deletes."""
    return _replay_and_read(
        engagement.StandingLikes(spark, scratch_folder(spark)), data_dir
    )


def stream_first_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate check-ins, emitting exactly one per student and event."""
    return _replay_and_read(
        check_ins.FirstCheckIns(spark, scratch_folder(spark)), data_dir
    )


def stream_rsvp_checkin_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join check-ins to RSVPs made in the preceding 14 days."""
    return _replay_and_read(
        check_ins.RsvpMatches(spark, scratch_folder(spark)), data_dir
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each student's actions into visits with a 30-minute inactivity timeout."""
    return _replay_and_read(Visits(spark, scratch_folder(spark)), data_dir)


def _replay_and_read(table: LiveTable, data_dir: str) -> DataFrame:
    with staging_folder(table.spark) as landing_dir:
        replay_actions(read_actions(table.spark, data_dir), table, landing_dir)
    return table.read()
