"""Student score and leaderboard queries that supplement the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.functions.calendar import WEEK
from quadpulse.operators import leaderboards, scores, sequences, weekly
from quadpulse.operators.periods import filter_trailing_days
from quadpulse.queries.defaults import NOW
from quadpulse.sources.tables import read_actions


def decayed_student_scores(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Compute exponentially decayed scores over the full history, with a 7-day half-life."""
    return scores.compute_decayed_scores(read_actions(spark, data_dir), now)


def net_student_scores(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Compute gross and net weekly scores. Net excludes duplicate or withdrawn likes and posts."""
    recent_df = read_actions(spark, data_dir).where(
        F.col("server_timestamp") >= now - WEEK
    )
    return scores.compute_net_scores(recent_df)


def rolling_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's rolling 7-day score for every day in the history."""
    return scores.compute_rolling_scores(read_actions(spark, data_dir))


def score_farming_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect students who earned points at an abnormally high rate."""
    return scores.detect_farming_bursts(read_actions(spark, data_dir))


def class_year_leaderboards(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Return the top 10 students by weekly score in each class year."""
    return leaderboards.get_top_students_by_class(
        _compute_weekly_scores(spark, data_dir, now)
    )


def leaderboard_movement(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Return each student's current rank, previous rank and week-over-week change."""
    return leaderboards.compute_rank_changes(read_actions(spark, data_dir), now)


def score_distribution(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Compute exact weekly score percentiles per class year, for setting prize thresholds."""
    return leaderboards.compute_score_distribution(
        _compute_weekly_scores(spark, data_dir, now)
    )


def class_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each student's reported class year, with validity ranges."""
    return sequences.build_class_year_history(read_actions(spark, data_dir))


def _compute_weekly_scores(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    return weekly.compute_student_scores(
        filter_trailing_days(read_actions(spark, data_dir), now)
    )
