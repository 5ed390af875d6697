"""Event attendance, RSVP funnels and rosters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadpulse.functions.actions import (
    count_event_type,
    is_event_type,
    when_event_type,
    all_not_null,
)
from quadpulse.operators.skew import join_totals
from quadpulse.vocabulary import CHECK_IN, RSVP, RSVP_CANCEL, RSVP_CLICK, VIEW_EVENT


def distinct_user_targets(actions: DataFrame, event_type: str) -> DataFrame:
    """Return the distinct non-null (`user_id`, `target_id`) pairs for an event type."""
    valid_actions = actions.where(
        is_event_type(event_type) & all_not_null("user_id", "target_id")
    )
    return valid_actions.select("user_id", "target_id").distinct()


def attendances(actions: DataFrame) -> DataFrame:
    return distinct_user_targets(actions, CHECK_IN)


def rsvp_funnel(actions: DataFrame) -> DataFrame:
    """Count the students per event who view, click, RSVP and check in, in that order.

    Matching each stage at its earliest valid time never rules out a later stage. Only a
    student's first view, last check-in, and one click and RSVP per second affect the result, so
    rows are pre-aggregated to those before each (event, student) pair is shuffled to one task.
    """
    timestamp = F.col("server_timestamp")
    mid_funnel_time = F.when(is_event_type(RSVP_CLICK, RSVP), timestamp)
    action_time = F.when(is_event_type(CHECK_IN), F.max(timestamp)).otherwise(
        F.min(timestamp)
    )
    funnel = (
        _filter_complete_actions(actions, VIEW_EVENT, RSVP_CLICK, RSVP, CHECK_IN)
        .groupBy("target_id", "user_id", "event_type", mid_funnel_time)
        .agg(action_time.alias("moment"))
    )
    stages = {
        "viewed": VIEW_EVENT,
        "clicked": RSVP_CLICK,
        "booked": RSVP,
        "checked_in": CHECK_IN,
    }
    user_event_window = Window.partitionBy("target_id", "user_id")
    is_in_order = F.lit(True)
    for stage, event_type in stages.items():
        earliest_time = F.min(
            F.when(is_event_type(event_type) & is_in_order, F.col("moment"))
        )
        funnel = funnel.withColumn(stage, earliest_time.over(user_event_window))
        is_in_order = F.col("moment") >= F.col(stage)
    return (
        funnel.where(is_event_type(VIEW_EVENT))
        .groupBy("target_id")
        .agg(*(F.count(stage).alias(stage) for stage in stages))
        .withColumn("conversion", F.col("checked_in") / F.col("viewed"))
    )


def roster(actions: DataFrame) -> DataFrame:
    """Return each student's status per event. An event counts as held once anyone checks in."""
    valid_actions = _filter_complete_actions(actions, RSVP, RSVP_CANCEL, CHECK_IN)
    rsvp_state = F.struct(
        "server_timestamp", "arrival_no", is_event_type(RSVP).alias("booked")
    )
    user_events = valid_actions.groupBy("target_id", "user_id").agg(
        F.max(F.when(~is_event_type(CHECK_IN), rsvp_state))["booked"].alias("booked"),
        F.min(when_event_type(RSVP, "server_timestamp")).alias("first_rsvp"),
        F.min(when_event_type(CHECK_IN, "server_timestamp")).alias("first_scan"),
        count_event_type(CHECK_IN).alias("scans"),
    )
    held_events = (
        valid_actions.where(is_event_type(CHECK_IN))
        .select("target_id", F.lit(True).alias("held"))
        .distinct()
    )
    is_checked_in = F.col("scans") > 0
    is_booked = F.col("booked")
    status = (
        F.when(is_checked_in & is_booked, "attended")
        .when(is_checked_in, "walk_in")
        .when(~is_booked, "cancelled")
        .when(F.col("held"), "no_show")
        .otherwise("pending")
    )
    return join_totals(user_events, held_events, "target_id", how="left").select(
        "target_id",
        "user_id",
        status.alias("status"),
        "first_rsvp",
        "first_scan",
        "scans",
    )


def _filter_complete_actions(actions: DataFrame, *event_types: str) -> DataFrame:
    is_complete = all_not_null("user_id", "target_id", "server_timestamp")
    return actions.where(is_complete & is_event_type(*event_types))
