"""Approximate aggregates from mergeable sketches. Tasks shuffle one sketch per group, not IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import is_event_type, all_not_null, total
from quadpulse.functions.calendar import (
    day_to_date,
    day_number,
    week_start_day,
    week_key,
)
from quadpulse.vocabulary import CHECK_IN, VIEW_EVENT, VIEW_POST

REACH_TYPES = (VIEW_POST, VIEW_EVENT, CHECK_IN)

# HyperLogLog with 2**13 registers: at most 8 KiB, and a standard error of 1.1%.
HLL_LG_CONFIG_K = 13
# A KLL sketch of this size has a normalized rank error of about 0.07%.
KLL_SIZE = 4096
# Tracking this many targets bounds the error of each count at 0.1% of all rows.
MAX_TRACKED_TARGETS = 3000


def build_weekly_reach_sketches(actions: DataFrame) -> DataFrame:
    """Build an HLL sketch of each target's viewers or attendees, per ISO week and action type."""
    return (
        actions.where(
            is_event_type(*REACH_TYPES)
            & all_not_null("user_id", "target_id", "server_timestamp")
        )
        .groupBy(_week_start(), "target_id", "event_type")
        .agg(_user_sketch().alias("users"))
        .select(_week_key(), "target_id", "event_type", "users")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate distinct users, counting each user once across weeks."""
    return sketches.groupBy("target_id", "event_type").agg(
        F.count("*").alias("weeks"),
        _estimate_distinct_users(F.col("users")).alias("reach"),
    )


def estimate_feature_users(actions: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct users per action type, for each date and its trailing `days`-day window."""
    daily_sketches = (
        actions.where(all_not_null("user_id", "server_timestamp"))
        .groupBy(day_number().alias("day"), "event_type")
        .agg(F.count("*").alias("actions"), _user_sketch().alias("users"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(
            day_to_date(F.col("day") + F.col("age")).alias("activity_date"),
            "event_type",
        )
        .agg(
            total(F.when(is_same_day, F.col("actions"))).alias("actions"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "users_1d"
            ),
            _estimate_distinct_users(F.col("users")).alias(f"users_{days}d"),
        )
        .where(F.col("actions") > 0)
    )


def estimate_metric_percentiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate `metric_value` percentiles per ISO week and action type, without interpolation."""
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    sketch = F.kll_sketch_agg_bigint("metric_value", KLL_SIZE)
    estimates = (F.col("values")[i].alias(f"p{p}") for i, p in enumerate(percentiles))
    return (
        actions.where(all_not_null("metric_value", "server_timestamp"))
        .groupBy(_week_start(), "event_type")
        .agg(
            F.count("*").alias("value_count"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
            F.kll_sketch_get_quantile_bigint(sketch, ranks).alias("values"),
        )
        .select(
            _week_key(),
            "event_type",
            "value_count",
            "min_value",
            "max_value",
            *estimates,
        )
    )


def find_heavy_hitters(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find targets that account for at least `min_share` of an ISO week's actions with a target.

    The threshold is lowered by 25%, well beyond the sketch's error, to avoid false negatives.
    """
    threshold = 0.75 * min_share
    top_k = F.lit(int(2 / min_share))
    top_targets = F.call_function(
        "approx_top_k", F.col("target_id"), top_k, F.lit(MAX_TRACKED_TARGETS)
    )
    return (
        actions.where(all_not_null("target_id", "server_timestamp"))
        .groupBy(_week_start())
        .agg(top_targets.alias("frequent"), F.count("*").alias("week_rows"))
        .select(
            _week_key(), F.inline("frequent").alias("target_id", "actions"), "week_rows"
        )
        .where(F.col("actions") >= threshold * F.col("week_rows"))
    )


def _week_start() -> Column:
    return week_start_day(day_number()).alias("monday")


def _week_key() -> Column:
    return week_key(F.col("monday")).alias("week_key")


def _user_sketch() -> Column:
    """Build an HLL sketch of user IDs, hashed because the sketch ignores '', a valid ID."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K)


def _estimate_distinct_users(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
