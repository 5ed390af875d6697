"""Streaming versions of the dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse import vocabulary as words
from quadpulse.functions import calendar
from quadpulse.functions.actions import (
    count_event_type,
    is_event_type,
    latest_non_null,
    points,
    all_not_null,
)
from quadpulse.functions.calendar import DAY, HOUR, WEEK
from quadpulse.functions.rates import turnout_rate
from quadpulse.operators import weekly
from quadpulse.operators.labels import with_labels
from quadpulse.operators.periods import WINDOW_DAYS
from quadpulse.operators.routing import action_family
from quadpulse.schemas import DOUBLE, LONG, SUMMARY_SCHEMAS, STRING, build_schema
from quadpulse.sources.upsert_table import DELETED
from quadpulse.streaming.check_ins import deduplicate_scans
from quadpulse.streaming.live_table import PeriodicTable, UpdateModeTable


class HourlyActivity(PeriodicTable):
    """Total and anonymous action counts per hour and family."""

    schema = build_schema(
        hour_start=LONG, family=STRING, actions=LONG, anonymous_actions=LONG
    )
    keys = ("hour_start", "family")

    def updates(self, actions: DataFrame) -> DataFrame:
        hour_start = calendar.period_start(calendar.period_number(HOUR), HOUR)
        return (
            self.in_periods(actions, hour_start, HOUR)
            .groupBy(
                "period",
                hour_start.alias("hour_start"),
                action_family().alias("family"),
            )
            .agg(
                F.count("*").alias("actions"),
                F.count_if(~all_not_null("user_id")).alias("anonymous_actions"),
            )
        )


class StudentScores(PeriodicTable):
    """A leaderboard per ISO week. Scans are deduplicated first, so attendance is additive."""

    schema = build_schema(
        week_key=STRING,
        user_id=STRING,
        college_year=STRING,
        attend_count=LONG,
        post_count=LONG,
        like_count=LONG,
        total_score=LONG,
    )
    keys = ("week_key", "user_id")

    def updates(self, actions: DataFrame) -> DataFrame:
        day = calendar.day_number()
        group_keys = ("period", *self.keys)
        user_actions = actions.where(all_not_null("user_id")).withColumn(
            "week_key", calendar.week_key(day)
        )
        windowed = self.in_periods(
            user_actions, calendar.period_start(calendar.week_start_day(day), DAY), WEEK
        )
        scans = deduplicate_scans(windowed, "period", carry=["week_key"])
        attendances = scans.select(*group_keys, F.lit(1).alias("attended"))
        return (
            windowed.unionByName(attendances, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                latest_non_null("college_year", "arrival_no").alias("college_year"),
                F.count("attended").alias("attend_count"),
                count_event_type(words.POST_START).alias("post_count"),
                count_event_type(words.LIKE).alias("like_count"),
            )
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        score = points(F.col("attend_count"), F.col("post_count"), F.col("like_count"))
        return batch.fillna({"college_year": words.DEFAULT_YEAR}).withColumn(
            "total_score", score
        )


class EventTurnout(UpdateModeTable):
    """RSVPs, distinct attendees and turnout per event, with names from the `events` lookup."""

    schema = build_schema(
        target_id=STRING,
        name=STRING,
        total_rsvps=LONG,
        actual_attended=LONG,
        turnout_vs_rsvp_pct=DOUBLE,
    )
    keys = ("target_id",)
    event_types = (words.RSVP, words.CHECK_IN)

    def __init__(self, spark: SparkSession, folder: str, events: DataFrame):
        super().__init__(spark, folder)
        self.events = events

    def updates(self, actions: DataFrame) -> DataFrame:
        # An anonymous scan does not count as attendance, but still creates a row for its event.
        is_anonymous_scan = is_event_type(words.CHECK_IN) & ~all_not_null("user_id")
        non_attendance = actions.where(
            all_not_null("target_id") & (is_event_type(words.RSVP) | is_anonymous_scan)
        )
        scans = deduplicate_scans(actions, carry=["event_type"])
        return (
            non_attendance.select(scans.columns)
            .union(scans)
            .groupBy("target_id")
            .agg(
                count_event_type(words.RSVP).alias("total_rsvps"),
                F.count_if(
                    is_event_type(words.CHECK_IN) & all_not_null("user_id")
                ).alias("actual_attended"),
            )
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        with_turnout = batch.withColumn("turnout_vs_rsvp_pct", turnout_rate())
        return with_labels(with_turnout, "events", self.events)


class PostEngagement(PeriodicTable):
    """Engagement per post over sliding seven-day windows ending at midnight UTC."""

    schema = build_schema(build_schema(window_end=LONG), SUMMARY_SCHEMAS["posts"])
    keys = ("window_end", "target_id")
    event_types = weekly.POST_TYPES

    def updates(self, actions: DataFrame) -> DataFrame:
        exploded = actions.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(WINDOW_DAYS)))
        )
        end_day = calendar.day_number() + F.col("ahead")
        windowed = self.in_periods(
            exploded, calendar.period_start(end_day - WINDOW_DAYS, DAY), WEEK
        )
        return weekly.compute_post_performance(
            windowed.withColumn("window_end", calendar.period_start(end_day, DAY)),
            ["period", "window_end"],
        )


class StandingLikes(UpdateModeTable):
    """Likes that have not been reverted by a later unlike.

    Unlikes stay in state as tombstones, so a like that arrives after a newer unlike is ignored.
    """

    schema = build_schema(
        target_id=STRING, user_id=STRING, liked_at=LONG, arrival_no=LONG
    )
    keys = ("target_id", "user_id")
    event_types = (words.LIKE, words.UNLIKE)

    def updates(self, actions: DataFrame) -> DataFrame:
        like_state = F.struct(
            F.col("server_timestamp").alias("liked_at"),
            "arrival_no",
            is_event_type(words.UNLIKE).alias(DELETED),
        )
        return (
            actions.where(is_event_type(*self.event_types))
            .where(all_not_null(*self.keys, "server_timestamp"))
            .groupBy(*self.keys)
            .agg(F.max(like_state).alias("vote"))
            .select(*self.keys, "vote.*")
        )
