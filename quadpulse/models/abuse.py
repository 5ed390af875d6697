"""Rank accounts by anomalous activity that suggests point farming or automation.

Highly active students have high counts on every signal, so raw counts are not compared. Instead,
each signal is regressed on an exposure metric that measures normal usage. The regression is then
refitted without high outliers, so that they don't skew the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse import vocabulary as words
from quadpulse.functions.actions import (
    count_event_type,
    is_event_type,
    all_not_null,
    total,
)
from quadpulse.functions.calendar import MINUTE, period_number
from quadpulse.operators.ranking import with_places
from quadpulse.operators.scores import SCORING_TYPES
from quadpulse.sources.scratch import write_scratch_table

# Maps each signal to the exposure column used to predict its expected value.
SIGNALS = {
    "scoring_burst": "actions",
    "repeated_likes": "liked_posts",
    "unseen_likes": "post_views",
    "withdrawn_posts": "started_posts",
    "unbooked_check_ins": "booked_events",
    "active_hours": "sessions",
}

# Deviations are z-scores of log-scale residuals. Accounts above OUTLIER_THRESHOLD are excluded from
# the refit. MIN_SPREAD floors the standard deviation so a rare signal can't dominate the score.
OUTLIER_THRESHOLD = 3.0
MIN_SPREAD = 0.4


def rank_accounts_by_abuse(actions_df: DataFrame) -> DataFrame:
    """Return each account's rank (`place`), `abuse_score`, strongest `main_signal` and counts."""
    user_actions_df = actions_df.where(all_not_null("user_id"))
    accounts_df = write_scratch_table(
        _timing_features(user_actions_df).join(
            _interaction_features(user_actions_df), "user_id"
        )
    )
    initial_z_scores = _signal_deviations(
        accounts_df, dict.fromkeys(SIGNALS, F.lit(True))
    )
    z_scores = _signal_deviations(
        accounts_df,
        {name: z <= OUTLIER_THRESHOLD for name, z in initial_z_scores.items()},
    )

    clipped_z_scores = {name: F.greatest(z, F.lit(0.0)) for name, z in z_scores.items()}
    top_signal = F.greatest(
        *(
            F.struct(z.alias("z"), F.lit(name).alias("signal"))
            for name, z in clipped_z_scores.items()
        )
    )
    scored_df = accounts_df.select(
        "user_id",
        F.round(F.sqrt(sum(z * z for z in clipped_z_scores.values())), 6).alias(
            "abuse_score"
        ),
        F.when(top_signal["z"] > OUTLIER_THRESHOLD, top_signal["signal"]).alias(
            "main_signal"
        ),
        "actions",
        *SIGNALS,
    )
    return with_places(scored_df, [F.desc("abuse_score"), "user_id"]).select(
        "user_id", "place", "abuse_score", "main_signal", "actions", *SIGNALS
    )


def _timing_features(actions_df: DataFrame) -> DataFrame:
    """Compute timing features per account. `scoring_burst` is peak scoring actions per minute."""
    sum_exprs = [F.sum(name).alias(name) for name in ("actions", "sessions")]
    is_scoring_action = is_event_type(*SCORING_TYPES) & all_not_null("server_timestamp")
    max_burst = F.max("scoring_burst").alias("scoring_burst")
    return (
        actions_df.groupBy("user_id", period_number(MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("actions"),
            count_event_type(words.SESSION_START).alias("sessions"),
            F.count_if(is_scoring_action).alias("scoring_burst"),
        )
        .groupBy("user_id", F.floor(F.col("minute") / 60).alias("hour"))
        .agg(*sum_exprs, max_burst)
        .groupBy("user_id")
        .agg(*sum_exprs, max_burst, F.count("hour").alias("active_hours"))
    )


def _interaction_features(actions_df: DataFrame) -> DataFrame:
    """Count each account's post and event interactions, including repeats and skipped steps."""
    count_exprs = {
        "views": count_event_type(words.VIEW_POST),
        "likes": count_event_type(words.LIKE),
        "starts": count_event_type(words.POST_START),
        "withdrawals": count_event_type(words.POST_CANCEL, words.DELETE_POST),
        "rsvps": count_event_type(words.RSVP),
        "scans": count_event_type(words.CHECK_IN),
    }
    views, likes, starts, withdrawals, rsvps, scans = map(F.col, count_exprs)
    return (
        actions_df.groupBy("user_id", "target_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("user_id")
        .agg(
            F.sum(views).alias("post_views"),
            F.count_if(likes > 0).alias("liked_posts"),
            total(F.when(likes > 0, likes - 1)).alias("repeated_likes"),
            F.count_if((likes > 0) & (views == 0)).alias("unseen_likes"),
            F.sum(starts).alias("started_posts"),
            F.sum(withdrawals).alias("withdrawn_posts"),
            F.count_if(rsvps > 0).alias("booked_events"),
            F.count_if((scans > 0) & (rsvps == 0)).alias("unbooked_check_ins"),
        )
    )


def _signal_deviations(
    accounts_df: DataFrame, fit_filters: dict[str, Column]
) -> dict[str, Column]:
    """Fit all regressions in one pass, each on its filtered accounts, and return z-score columns."""
    fit_exprs = []
    for signal, exposure in SIGNALS.items():
        y = F.when(fit_filters[signal], F.log1p(signal))
        x = F.log1p(exposure)
        slope = F.zeroifnull(F.regr_slope(y, x))
        intercept = F.avg(y) - slope * F.regr_avgx(y, x)
        residual_var = F.var_pop(y) - slope * F.covar_pop(y, x)
        residual_std = F.sqrt(F.greatest(residual_var, F.lit(MIN_SPREAD**2)))
        fit_exprs.append(
            F.array(slope, F.zeroifnull(intercept), residual_std).alias(signal)
        )
    return {
        signal: (F.log1p(signal) - intercept - slope * F.log1p(SIGNALS[signal]))
        / residual_std
        for signal, (slope, intercept, residual_std) in accounts_df.agg(*fit_exprs)
        .first()
        .asDict()
        .items()
    }
