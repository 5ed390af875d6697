"""Student leaderboards: overall and class rankings, week-over-week changes and percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadpulse.functions.actions import all_not_null, total
from quadpulse.functions.calendar import WEEK
from quadpulse.functions.rates import share
from quadpulse.layout import LEADERBOARD
from quadpulse.operators.dashboard import section_order
from quadpulse.operators.labels import with_labels
from quadpulse.operators.periods import between
from quadpulse.operators.ranking import top_n_per_group, with_places, with_rank
from quadpulse.operators.scores import compute_period_scores
from quadpulse.sources.scratch import materialize


def build_named_leaderboard(scores: DataFrame, users: DataFrame) -> DataFrame:
    """Return every student's leaderboard position and display name, breaking ties by id."""
    labelled_df = with_labels(
        scores.select("user_id", "college_year", "total_score"), "students", users
    )
    ranked_df = with_places(labelled_df, section_order(LEADERBOARD))
    return ranked_df.select(
        "user_id", "place", "display_name", "college_year", "total_score"
    )


def get_top_students_by_class(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top students in each class year, with their share of the class's total score."""
    students = materialize(scores.select("college_year", "user_id", "total_score"))
    class_totals = students.groupBy("college_year").agg(
        F.count("*").alias("class_size"), F.sum("total_score").alias("class_score")
    )
    class_share = share(F.col("total_score"), F.col("class_score")).alias("class_share")
    return (
        top_n_per_group(students, "college_year", section_order(LEADERBOARD), limit)
        .join(class_totals, "college_year")
        .select(
            "college_year", "place", "user_id", "total_score", "class_size", class_share
        )
    )


def compute_rank_changes(actions: DataFrame, now: int) -> DataFrame:
    """Compare scores and ranks for the seven days before `now` with the preceding seven days."""
    period = F.when(F.col("server_timestamp") >= now - WEEK, "current").otherwise(
        "previous"
    )
    recent_actions = between(actions, now - 2 * WEEK, now).where(
        all_not_null("user_id")
    )
    scores = compute_period_scores(
        recent_actions.withColumn("period", period), ["period"]
    )
    materialized_df = materialize(
        scores.select("period", "user_id", F.col("total_score").alias("score"))
    )
    period_metrics = (
        F.max(F.when(F.col("period") == name, F.col(metric))).alias(f"{name}_{metric}")
        for name in ("current", "previous")
        for metric in ("score", "rank")
    )
    return (
        with_rank(materialized_df, "period", "score")
        .groupBy("user_id")
        .agg(*period_metrics)
        .withColumn("places_gained", F.col("previous_rank") - F.col("current_rank"))
    )


def compute_score_distribution(
    scores: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact score percentiles for each class year from a cumulative histogram."""
    score = F.col("total_score")
    student_count = F.col("count")
    year_window = Window.partitionBy("college_year")
    percentile_columns = (
        F.min(F.when(F.col("up_to") * 100 >= F.col("class_size") * p, score)).alias(
            f"p{p}"
        )
        for p in percentiles
    )
    return (
        scores.groupBy("college_year", "total_score")
        .count()
        .withColumn("up_to", F.sum(student_count).over(year_window.orderBy(score)))
        .withColumn("class_size", F.sum(student_count).over(year_window))
        .groupBy("college_year")
        .agg(
            F.sum(student_count).alias("students"),
            total(F.when(score == 0, student_count)).alias("zero_scores"),
            (F.sum(score * student_count) / F.sum(student_count)).alias("mean_score"),
            *percentile_columns,
            F.max(score).alias("max_score"),
        )
    )
