"""Action sequence analysis: transitions, sessionization, retry deduplication and change history.

All operators sort through `split_hot_groups`, so a continuously active account (such as a wall
display or a stuck client) is spread across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import is_event_type, when_event_type, all_not_null
from quadpulse.operators import skew
from quadpulse.operators.skew import OrderedGroups, join_totals, split_hot_groups
from quadpulse.sources.scratch import materialize
from quadpulse.vocabulary import SESSION_END, SESSION_START, VISIT_GAP_SECONDS

TIME_ORDER = ("server_timestamp", "arrival_no")

# An action counts as a client retry if it repeats these keys within this many seconds.
RETRY_KEYS = ("user_id", "event_type", "target_id", "metric_value")
RETRY_SECONDS = 5


def build_action_pairs(
    actions: DataFrame, max_gap: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Pair each action with the next in its visit, as `user_id`, `from_type`, `to_type` and `gap`.

    `to_type` and `gap` are null for the last action of a visit.
    """
    next_action = skew.lead_value(F.struct("server_timestamp", "event_type"))
    gap = F.try_subtract("next.server_timestamp", "server_timestamp")
    return (
        _build_user_timelines(actions)
        .measure(next=next_action)
        .rows.select(
            "user_id",
            F.col("event_type").alias("from_type"),
            F.when(gap <= max_gap, F.col("next.event_type")).alias("to_type"),
            F.when(gap <= max_gap, gap).alias("gap"),
        )
    )


def compute_transition_stats(
    actions: DataFrame, max_gap: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Compute the count, distinct users, share and mean gap of each action type transition."""
    transitions = materialize(
        build_action_pairs(actions, max_gap)
        .where(all_not_null("to_type"))
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
            F.avg("gap").alias("mean_gap"),
        )
    )
    outgoing_totals = transitions.groupBy("from_type").agg(
        F.sum("transitions").alias("leaving")
    )
    share = (F.col("transitions") / F.col("leaving")).alias("share")
    return join_totals(transitions, outgoing_totals, "from_type").select(
        "from_type", "to_type", "transitions", "users", share, "mean_gap"
    )


def build_app_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session start, with its duration and action count.

    The duration is null unless the next session marker is a session end.
    """
    is_start = is_event_type(SESSION_START)
    is_marker = is_event_type(SESSION_START, SESSION_END)
    marker = F.struct(
        "arrival_no",
        F.col("server_timestamp").alias("started_at"),
        is_start.alias("is_open"),
    )
    duration = F.try_subtract(
        F.min(when_event_type(SESSION_END, "server_timestamp")), "started_at"
    )
    return (
        _build_user_timelines(actions)
        .measure(last_marker=skew.previous(F.when(is_marker, marker)))
        .rows.withColumn(
            "session", F.when(is_start, marker).otherwise(F.col("last_marker"))
        )
        .select("user_id", "event_type", "server_timestamp", "session.*")
        .where("is_open")
        .groupBy("arrival_no", "user_id", "started_at")
        .agg(duration.alias("length_seconds"), F.count_if(~is_marker).alias("actions"))
    )


def drop_retries(actions: DataFrame, max_gap: int = RETRY_SECONDS) -> DataFrame:
    """Deduplicate runs of matching actions at most `max_gap` seconds apart, keeping the first.

    `retries` counts the rows dropped from each run. Actions with no user or timestamp are all kept.
    """
    has_user_and_time = all_not_null("user_id", "server_timestamp")
    timestamp = F.col("server_timestamp")
    passthrough_rows, sample = skew.stage_ungrouped_and_sample(
        actions, ~has_user_and_time
    )
    run_starts = _find_run_starts(
        split_hot_groups(
            actions.where(has_user_and_time), RETRY_KEYS, TIME_ORDER, sample
        ),
        timestamp,
        continues=lambda prev_timestamp: F.try_subtract(timestamp, prev_timestamp)
        <= max_gap,
    )
    deduplicated = run_starts.rows.select(
        *actions.columns, (_run_length() - 1).alias("retries")
    )
    return deduplicated.union(passthrough_rows.withColumn("retries", F.lit(0)))


def build_class_year_history(actions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each student's reported class year, by arrival number."""
    year = F.col("college_year")
    year_records = actions.where(all_not_null("user_id", "college_year"))
    run_starts = _find_run_starts(
        split_hot_groups(year_records, ["user_id"], ["arrival_no"]),
        year,
        continues=lambda prev_year: prev_year == year,
        version_no=skew.position(),
        to_arrival=skew.lead_value(F.col("arrival_no")),
    )
    return run_starts.rows.select(
        "user_id",
        "version_no",
        "college_year",
        F.col("arrival_no").alias("from_arrival"),
        "to_arrival",
        _run_length().alias("row_count"),
    )


def _build_user_timelines(actions: DataFrame) -> OrderedGroups:
    valid_actions = actions.where(all_not_null("user_id", "server_timestamp"))
    return split_hot_groups(valid_actions, ["user_id"], TIME_ORDER)


def _find_run_starts(
    groups: OrderedGroups,
    value: Column,
    continues: Callable[[Column], Column],
    **measures: skew.WindowMeasure,
) -> OrderedGroups:
    """Return the first row of each run, by applying `continues` to the previous row's `value`.

    `measures` are computed over the returned rows, and `_run_length` can be selected from them.
    """
    numbered = groups.measure(
        before=skew.previous(value),
        position=skew.position(),
        group_rows=skew.group_size(),
    )
    run_starts = numbered.where(~F.coalesce(continues(F.col("before")), F.lit(False)))
    return run_starts.measure(next_run=skew.lead_value(F.col("position")), **measures)


def _run_length() -> Column:
    return F.coalesce("next_run", F.col("group_rows") + 1) - F.col("position")
