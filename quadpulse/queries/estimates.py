"""Queries for sketch-based approximations and model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.functions.calendar import DAY, WEEK, to_utc_datetime
from quadpulse.models import (
    abuse,
    class_year,
    clusters,
    forecasts,
    paths,
    recommendations,
)
from quadpulse.models.linear import HORIZON_DAYS
from quadpulse.operators import sketches
from quadpulse.operators.periods import between
from quadpulse.queries.defaults import NOW
from quadpulse.sources.scratch import scratch_folder
from quadpulse.sources.summary_catalog import RETENTION_WEEKS
from quadpulse.sources.tables import read_actions, write_table

# The default cutoff is one horizon before NOW, so forecasts can be backtested against the log.
CUTOFF = NOW - HORIZON_DAYS * DAY

# These ID suffixes select a 25% holdout set of students for evaluating inferred class years.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2", "3")


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Estimate distinct viewers and attendees over four ISO weeks using only stored weekly sketches."""
    week_end = (now // DAY + 7 - to_utc_datetime(now).weekday()) * DAY
    actions_df = between(
        read_actions(spark, data_dir), week_end - RETENTION_WEEKS * WEEK, week_end
    )
    sketches_df = sketches.build_weekly_reach_sketches(actions_df)
    return sketches.estimate_reach(
        write_table(sketches_df, scratch_folder(spark), partition_by=["week_key"])
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students using each feature per day and over the trailing 28 days."""
    return sketches.estimate_feature_users(read_actions(spark, data_dir))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of scroll depth, dwell time and session length."""
    return sketches.estimate_metric_percentiles(read_actions(spark, data_dir))


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: posts and events with at least 1% of a week's traffic."""
    return sketches.find_heavy_hitters(read_actions(spark, data_dir))


def rsvp_path_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visit converts to an RSVP after each action type."""
    return paths.goal_probability(read_actions(spark, data_dir))


def rsvp_show_model(spark: SparkSession, data_dir: str, now: int = CUTOFF) -> DataFrame:
    """Predict the probability that each student with a recent RSVP checks in within two weeks."""
    return forecasts.show_probability(read_actions(spark, data_dir), now)


def student_lapse_model(
    spark: SparkSession, data_dir: str, now: int = CUTOFF
) -> DataFrame:
    """Predict each recently active student's probability of no activity in the next two weeks."""
    return forecasts.lapse_probability(read_actions(spark, data_dir), now)


def event_turnout_forecast(
    spark: SparkSession, data_dir: str, now: int = CUTOFF
) -> DataFrame:
    """Forecast the number of attendees for each upcoming event."""
    return forecasts.turnout_forecast(read_actions(spark, data_dir), now)


def event_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten events per student, holding out each frequent attendee's latest attendance."""
    attendance_df = recommendations.first_check_ins(read_actions(spark, data_dir))
    return recommendations.recommend_events(
        recommendations.hold_out_latest(attendance_df)
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five behavioural segments."""
    return clusters.behaviour_segments(read_actions(spark, data_dir))


def class_year_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the class year for students who report none and for a 25% holdout of the rest."""
    is_holdout = F.substring("user_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
    return class_year.infer_class_years(read_actions(spark, data_dir), is_holdout)


def score_abuse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by evidence of point farming or bot activity."""
    return abuse.rank_accounts_by_abuse(read_actions(spark, data_dir))
