"""Post authorship and engagement metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadpulse.functions.actions import count_event_type, is_event_type, all_not_null
from quadpulse.functions.calendar import day_to_date, day_number
from quadpulse.operators.attendance import distinct_user_targets
from quadpulse.operators.ranking import top_n_per_group
from quadpulse.operators.skew import join_totals
from quadpulse.operators.weekly import POST_TYPES
from quadpulse.vocabulary import DELETE_POST, LIKE, POST_CANCEL, POST_START, VIEW_POST


def get_post_authors(actions: DataFrame) -> DataFrame:
    """Map each post's `target_id` to its `author_id`, the first non-null user to start it."""
    return (
        actions.where(is_event_type(POST_START) & all_not_null("target_id", "user_id"))
        .groupBy("target_id")
        .agg(F.min_by("user_id", "arrival_no").alias("author_id"))
    )


def get_trending_posts(actions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top posts for each date by day-over-day growth in interactions."""
    previous_day_window = (
        Window.partitionBy("target_id").orderBy("day").rangeBetween(-1, -1)
    )
    growing_posts = (
        actions.where(
            is_event_type(*POST_TYPES) & all_not_null("target_id", "server_timestamp")
        )
        .groupBy("target_id", day_number().alias("day"))
        .agg(F.count("*").alias("interactions"))
        .withColumn(
            "day_before",
            F.coalesce(F.sum("interactions").over(previous_day_window), F.lit(0)),
        )
        .withColumn("growth", F.col("interactions") - F.col("day_before"))
        .where(F.col("growth") > 0)
    )
    order = [F.desc("growth"), F.desc("interactions"), "target_id"]
    return (
        top_n_per_group(growing_posts, "day", order, limit)
        .withColumn("activity_date", day_to_date(F.col("day")))
        .select(
            "activity_date",
            "place",
            "target_id",
            "interactions",
            "day_before",
            "growth",
        )
    )


def compute_author_reach(actions: DataFrame) -> DataFrame:
    """Count each author's started and withdrawn posts, views, likes and distinct viewers."""
    withdrawal_types = (POST_CANCEL, DELETE_POST)
    post_user_stats = (
        actions.where(
            is_event_type(POST_START, VIEW_POST, LIKE, *withdrawal_types)
            & all_not_null("target_id")
        )
        .groupBy("target_id", "user_id")
        .agg(
            count_event_type(VIEW_POST).alias("views"),
            count_event_type(LIKE).alias("likes"),
            (count_event_type(*withdrawal_types) > 0).alias("withdrew"),
        )
    )
    # Every post has exactly one row for its author, from the action that started it.
    is_author = F.col("user_id") == F.col("author_id")
    aggregations = {
        "posts_started": F.count_if(is_author),
        "posts_withdrawn": F.count_if(is_author & F.col("withdrew")),
        "views": F.sum("views"),
        "likes": F.sum("likes"),
    }
    return (
        join_totals(post_user_stats, get_post_authors(actions), "target_id")
        .groupBy("author_id", "user_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("author_id")
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.count_if(~is_author & (F.col("views") > 0)).alias("audience"),
        )
    )


def build_like_graph(actions: DataFrame) -> DataFrame:
    """Build edges from `source` user to `target` author; `weight` counts distinct liked posts."""
    return (
        join_totals(
            distinct_user_targets(actions, LIKE), get_post_authors(actions), "target_id"
        )
        .where(F.col("user_id") != F.col("author_id"))
        .groupBy(F.col("user_id").alias("source"), F.col("author_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
