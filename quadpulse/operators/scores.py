"""Alternatives to the weekly leaderboard score: time-decayed, net and daily rolling scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadpulse import vocabulary as words
from quadpulse.functions.actions import (
    attended_event_id,
    count_event_type,
    is_event_type,
    points,
    all_not_null,
    total,
)
from quadpulse.functions.calendar import DAY, MINUTE, WEEK, day_to_date, day_number
from quadpulse.operators.periods import WINDOW_DAYS

SCORING_TYPES = (words.CHECK_IN, words.POST_START, words.LIKE)


def compute_period_scores(actions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute action counts and `total_score`, grouped by `group_cols` and `user_id`."""
    return _aggregate_scores(_count_by_user_and_event(actions, group_cols), group_cols)


def compute_rolling_scores(actions: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute each student's score per date over the trailing `days` days, keeping positive ones.

    Rows are pre-aggregated by day, so only the daily counts are exploded into the windows.
    """
    scoring_actions = actions.where(
        all_not_null("user_id", "server_timestamp") & is_event_type(*SCORING_TYPES)
    )
    daily_counts = _count_by_user_and_event(
        scoring_actions.withColumn("day", day_number()), ["day"]
    )
    window_counts = (
        daily_counts.withColumn(
            "last_day", F.explode(F.sequence("day", F.col("day") + (days - 1)))
        )
        .groupBy(
            day_to_date(F.col("last_day")).alias("score_date"),
            "user_id",
            "attended_event",
        )
        .agg(*_sum_counts())
    )
    return (
        _aggregate_scores(window_counts, ["score_date"])
        .where(F.col("total_score") > 0)
        .select(
            "user_id",
            "score_date",
            "attend_count",
            "post_count",
            "like_count",
            "total_score",
        )
    )


def compute_decayed_scores(
    actions: DataFrame, now: int, half_life: int = WEEK
) -> DataFrame:
    """Compute exponentially decayed scores, with a half-life of `half_life` seconds.

    Attendance decays from the first check-in, so repeated check-ins add no points.
    """
    timestamp = F.col("server_timestamp")

    def decay_weight(action_time: Column) -> Column:
        return F.pow(F.lit(0.5), (float(now) - action_time) / half_life)

    first_check_in = F.when(all_not_null("attended_event"), F.col("earliest"))
    return (
        actions.where(all_not_null("user_id") & (timestamp < now))
        .groupBy("user_id", attended_event_id())
        .agg(
            F.min(timestamp).alias("earliest"),
            F.sum(
                F.when(is_event_type(words.POST_START), decay_weight(timestamp))
            ).alias("posts"),
            F.sum(F.when(is_event_type(words.LIKE), decay_weight(timestamp))).alias(
                "likes"
            ),
        )
        .groupBy("user_id")
        .agg(
            (total(decay_weight(first_check_in)) * words.ATTEND_POINTS).alias(
                "attend_pts"
            ),
            (total("posts") * words.POST_POINTS).alias("post_pts"),
            (total("likes") * words.LIKE_POINTS).alias("like_pts"),
        )
        .withColumn(
            "decayed_score", F.col("attend_pts") + F.col("post_pts") + F.col("like_pts")
        )
    )


def compute_net_scores(actions: DataFrame) -> DataFrame:
    """Compute gross and net scores. Net excludes undone likes and canceled or deleted posts."""
    is_like_or_unlike = is_event_type(words.LIKE, words.UNLIKE)
    withdrawal_types = (words.POST_CANCEL, words.DELETE_POST)
    # Targets of other action types don't affect the score, so null them to get one row per user.
    target = F.when(
        is_event_type(*SCORING_TYPES, words.UNLIKE, *withdrawal_types),
        F.col("target_id"),
    )
    like_state = F.struct(
        "server_timestamp", "arrival_no", is_event_type(words.LIKE).alias("liked")
    )

    def count_targets(condition: Column) -> Column:
        return F.count_if(all_not_null("target") & condition)

    attend_count = count_targets(F.col("scans") > 0)
    net_posts = count_targets((F.col("starts") > 0) & (F.col("withdrawals") == 0))
    net_likes = count_targets(F.col("liked"))
    return (
        actions.where(all_not_null("user_id"))
        .groupBy("user_id", target.alias("target"))
        .agg(
            count_event_type(words.CHECK_IN).alias("scans"),
            count_event_type(words.POST_START).alias("starts"),
            count_event_type(words.LIKE).alias("likes"),
            count_event_type(*withdrawal_types).alias("withdrawals"),
            F.max(F.when(is_like_or_unlike, like_state))["liked"].alias("liked"),
        )
        .groupBy("user_id")
        .agg(
            points(attend_count, F.sum("starts"), F.sum("likes")).alias("gross_score"),
            net_posts.alias("net_posts"),
            net_likes.alias("net_likes"),
            points(attend_count, net_posts, net_likes).alias("net_score"),
        )
    )


def detect_farming_bursts(
    actions: DataFrame, min_rows: int = 20, window_seconds: int = MINUTE
) -> DataFrame:
    """Return each student's peak burst of likes and post starts, if it has at least `min_rows`.

    Rows are counted per second, then summed over a sliding window of `window_seconds`, partitioned
    by student and day. Each day's last seconds are copied to the next for bursts spanning midnight.
    """
    # Cast to double so that window bounds can't overflow on extreme timestamps.
    timestamp = F.col("server_timestamp").cast("double")
    per_second = (
        actions.where(all_not_null("user_id", "server_timestamp"))
        .where(is_event_type(words.LIKE, words.POST_START))
        .groupBy("user_id", "server_timestamp")
        .agg(
            F.count("*").alias("rows"),
            points(
                F.lit(0),
                count_event_type(words.POST_START),
                count_event_type(words.LIKE),
            ).alias("points"),
        )
    )
    spanned_days = F.sequence(
        day_number(), F.floor((timestamp + (window_seconds - 1)) / DAY)
    )
    burst_window = (
        Window.partitionBy("user_id", "day")
        .orderBy(timestamp)
        .rangeBetween(1 - window_seconds, 0)
    )
    burst_stats = F.struct(
        "peak_rows", F.col("server_timestamp").alias("peak_end"), "peak_points"
    )
    peak = F.min_by(burst_stats, F.struct(-F.col("peak_rows"), timestamp))
    return (
        per_second.withColumn("day", F.explode(spanned_days))
        .withColumns(
            {
                "peak_rows": F.sum("rows").over(burst_window),
                "peak_points": F.sum("points").over(burst_window),
            }
        )
        .where(F.col("day") == day_number())
        .groupBy("user_id")
        .agg(peak.alias("peak"), F.sum("points").alias("all_points"))
        .select("user_id", "peak.*", "all_points")
        .where(F.col("peak_rows") >= min_rows)
    )


def _count_by_user_and_event(
    actions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return actions.groupBy(*group_cols, "user_id", attended_event_id()).agg(
        count_event_type(words.POST_START).alias("post_count"),
        count_event_type(words.LIKE).alias("like_count"),
    )


def _sum_counts() -> list[Column]:
    return [
        F.sum(col_name).alias(col_name) for col_name in ("post_count", "like_count")
    ]


def _aggregate_scores(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    score = points(F.col("attend_count"), F.col("post_count"), F.col("like_count"))
    return (
        counts.groupBy(*group_cols, "user_id")
        .agg(F.count("attended_event").alias("attend_count"), *_sum_counts())
        .withColumn("total_score", score)
    )
