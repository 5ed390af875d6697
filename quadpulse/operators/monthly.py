"""Monthly results, rolled up from weekly summaries instead of the raw log.

Counts are summed, rates are recomputed from the sums, and attendance is deduplicated across
weeks. Id arrays are exploded and deduplicated by a shuffle on both ids, so a single task never
has to merge all the overlapping weekly arrays of a large event.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import total
from quadpulse.operators.weekly import with_engagement, with_scores, with_turnout


def student_scores(weeks: DataFrame) -> DataFrame:
    """Compute monthly scores, using the latest non-null class year even if it is the default."""
    year_by_week = F.when(
        F.col("college_year").isNotNull(), F.struct("week_key", "college_year")
    )
    return with_scores(
        _explode_ids(weeks, "attended_event_ids")
        .groupBy("user_id", "listed_id")
        .agg(
            F.max(year_by_week).alias("year"),
            _sum_first_occurrence("post_count"),
            _sum_first_occurrence("like_count"),
        )
        .groupBy("user_id")
        .agg(
            F.max("year")["college_year"].alias("college_year"),
            F.count("listed_id").alias("attend_count"),
            F.sort_array(F.collect_list("listed_id")).alias("attended_event_ids"),
            *_sum_columns("post_count", "like_count"),
        )
    )


def event_performance(weeks: DataFrame) -> DataFrame:
    return with_turnout(
        _explode_ids(weeks, "attendee_user_ids")
        .groupBy("target_id", "listed_id")
        .agg(_sum_first_occurrence("views"), _sum_first_occurrence("total_rsvps"))
        .groupBy("target_id")
        .agg(
            *_sum_columns("views", "total_rsvps"),
            F.count("listed_id").alias("actual_attended"),
            F.sort_array(F.collect_list("listed_id")).alias("attendee_user_ids"),
        )
    )


def post_performance(weeks: DataFrame) -> DataFrame:
    post_totals = weeks.groupBy("target_id").agg(
        *_sum_columns("views", "likes", "comment_views")
    )
    return with_engagement(post_totals)


ROLLUPS = {
    "students": student_scores,
    "events": event_performance,
    "posts": post_performance,
}


def roll_up(weeks: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Aggregate each family's weekly summaries into monthly results."""
    return {family: ROLLUPS[family](df) for family, df in weeks.items()}


def explode_attendance(weekly_events: DataFrame) -> DataFrame:
    """Explode the month's attendees to one row per event and student, avoiding unbounded arrays."""
    return (
        weekly_events.select(
            "target_id", "week_key", F.explode("attendee_user_ids").alias("user_id")
        )
        .dropna(subset="user_id")
        .groupBy("target_id", "user_id")
        .agg(
            F.min("week_key").alias("first_week"), F.max("week_key").alias("last_week")
        )
    )


def post_of_the_month(posts: DataFrame) -> DataFrame:
    """Return the post with the highest engagement rate, if any. There is no minimum view count."""
    return posts.orderBy(
        F.desc("engagement_rate_pct"), F.desc("views"), "target_id"
    ).limit(1)


def _explode_ids(weeks: DataFrame, array_column: str) -> DataFrame:
    other_columns = [column for column in weeks.columns if column != array_column]
    return weeks.select(
        *other_columns, F.posexplode_outer(array_column).alias("position", "listed_id")
    )


def _sum_first_occurrence(column: str) -> Column:
    """Sum a weekly count over only the first row of each exploded array to avoid overcounting."""
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    return F.sum(F.when(is_first_row, F.col(column))).alias(column)


def _sum_columns(*columns: str) -> list[Column]:
    return [total(column).alias(column) for column in columns]
