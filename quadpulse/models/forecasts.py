"""Forecast check-ins, inactivity and turnout for the two weeks after a cutoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import is_event_type, all_not_null, total
from quadpulse.functions.calendar import DAY
from quadpulse.models.linear import (
    HORIZON_DAYS,
    as_of_cutoffs,
    fit_logistic_regression,
    fit_linear_regression,
)
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.vocabulary import CHECK_IN, RSVP, RSVP_CANCEL, VIEW_EVENT

# A student counts as recently active for this many days after an action.
ACTIVE_DAYS = 28


def show_probability(actions: DataFrame, cutoff: int) -> DataFrame:
    """Predict the check-in probability for each recent RSVP that has no check-in yet."""
    user_actions = actions.where(all_not_null("user_id"))
    history = write_scratch_table(
        _user_event_history(user_actions, cutoff, RSVP, RSVP_CANCEL, CHECK_IN)
    )
    events = history.groupBy("training", "target_id").agg(
        F.max("scanned").alias("held")
    )
    with_events = write_scratch_table(
        join_totals(history, events, "training", "target_id")
    )

    is_cancelled = F.coalesce(F.col("cancel_age") <= F.col("rsvp_age"), F.lit(False))
    expected_to_attend = all_not_null("rsvp_age") & ~is_cancelled & F.col("held")
    student_stats = with_events.groupBy("training", "user_id").agg(
        F.count_if(expected_to_attend & F.col("scanned")).alias("kept"),
        F.count_if(expected_to_attend & ~F.col("scanned")).alias("broken"),
    )
    open_rsvps = with_events.where(
        (F.col("rsvp_age") <= HORIZON_DAYS) & ~F.col("scanned")
    )
    dataset = write_scratch_table(
        join_totals(open_rsvps, student_stats, "training", "user_id")
    )
    features = {
        "event is over": F.col("held"),
        "RSVP was cancelled": is_cancelled,
        "weeks since the RSVP": F.col("rsvp_age") / 7,
        "RSVPs kept": F.log1p("kept"),
        "RSVPs broken": F.log1p("broken"),
    }
    probability = fit_logistic_regression(dataset, features, F.col("scans_later"))
    return _inference_rows(dataset).select(
        "user_id", "target_id", probability.alias("show_probability")
    )


def lapse_probability(actions: DataFrame, cutoff: int) -> DataFrame:
    """Predict each recently active student's probability of being inactive for two weeks."""
    lookback_start = cutoff - (ACTIVE_DAYS + HORIZON_DAYS) * DAY
    recent_actions = actions.where(
        all_not_null("user_id") & (F.col("server_timestamp") >= lookback_start)
    )
    days_ago = F.col("days_ago")

    def within_last(days: int) -> Column:
        return days_ago.between(1, days)

    dataset = write_scratch_table(
        as_of_cutoffs(recent_actions, cutoff)
        .groupBy("training", "user_id", F.ceil("age").alias("days_ago"))
        .count()
        .groupBy("training", "user_id")
        .agg(
            total(F.when(within_last(ACTIVE_DAYS), F.col("count"))).alias(
                "recent_actions"
            ),
            *(
                F.count_if(within_last(days)).alias(f"days_of_{days}")
                for days in (7, 14, ACTIVE_DAYS)
            ),
            F.min(F.when(within_last(ACTIVE_DAYS), days_ago)).alias("idle_days"),
            (F.min(days_ago) >= 1).alias("lapses"),
        )
        .where(F.col("recent_actions") > 0)
    )
    features = {
        "actions": F.log1p("recent_actions"),
        "active days of the last week": F.log1p("days_of_7"),
        "active days of the last fortnight": F.log1p("days_of_14"),
        "active days in all": F.log1p(f"days_of_{ACTIVE_DAYS}"),
        "weeks since the last action": F.col("idle_days") / 7,
    }
    probability = fit_logistic_regression(dataset, features, F.col("lapses")).alias(
        "lapse_probability"
    )
    return _inference_rows(dataset).select("user_id", "recent_actions", probability)


def turnout_forecast(actions: DataFrame, cutoff: int) -> DataFrame:
    """Forecast the attendee count for each event with a recent RSVP and no check-ins yet."""

    def count_students(condition: Column) -> Column:
        return F.count_if(all_not_null("user_id") & condition)

    dataset = write_scratch_table(
        _user_event_history(actions, cutoff, VIEW_EVENT, RSVP, RSVP_CANCEL, CHECK_IN)
        .groupBy("training", "target_id")
        .agg(
            count_students(all_not_null("rsvp_age")).alias("rsvp_users"),
            count_students(all_not_null("cancel_age")).alias("cancellers"),
            count_students(all_not_null("view_age")).alias("viewers"),
            count_students(F.col("scans_later")).alias("attendees"),
            F.avg(F.coalesce("view_age", "rsvp_age")).alias("mean_age"),
            ((F.min("rsvp_age") <= HORIZON_DAYS) & ~F.max("scanned")).alias("upcoming"),
        )
        .where("upcoming")
    )
    # Age is a feature because a newly announced event has yet to receive most of its RSVPs.
    capped_age = F.least("mean_age", F.lit(HORIZON_DAYS))
    features = {
        "RSVPs": F.log1p("rsvp_users"),
        "cancellations": F.log1p("cancellers"),
        "viewers": F.log1p("viewers"),
        "age of the interest": capped_age / 7,
        "its logarithm": F.log1p(capped_age),
    }
    log_forecast = fit_linear_regression(
        dataset, features, F.log1p("attendees"), baseline=features["RSVPs"]
    )
    forecast = F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast")
    return _inference_rows(dataset).select("target_id", "rsvp_users", forecast)


def _user_event_history(
    actions: DataFrame, cutoff: int, *event_types: str
) -> DataFrame:
    """Return view, RSVP and cancellation recency and check-in flags per cutoff, event and user."""
    is_before_cutoff = F.col("known")

    def days_since_last(event_type: str) -> Column:
        return F.min(F.when(is_before_cutoff & is_event_type(event_type), F.col("age")))

    return (
        as_of_cutoffs(
            actions.where(is_event_type(*event_types) & all_not_null("target_id")),
            cutoff,
        )
        .groupBy("training", "target_id", "user_id")
        .agg(
            days_since_last(VIEW_EVENT).alias("view_age"),
            days_since_last(RSVP).alias("rsvp_age"),
            days_since_last(RSVP_CANCEL).alias("cancel_age"),
            F.max(is_event_type(CHECK_IN) & is_before_cutoff).alias("scanned"),
            F.max(is_event_type(CHECK_IN) & ~is_before_cutoff).alias("scans_later"),
        )
    )


def _inference_rows(dataset: DataFrame) -> DataFrame:
    return dataset.where(~F.col("training"))
