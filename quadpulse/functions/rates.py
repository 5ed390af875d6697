"""Rounded rate metrics for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` places by scaling, rounding half to even, and scaling back.

    `bround` rounds the decimal representation instead of the double, so it turns 1.015 into 1.02
    whereas stored summaries have 1.01.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, and 0.0 otherwise."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def percent(numerator: Column, denominator: Column) -> Column:
    return round_half_even(share(numerator, denominator) * 100, 1)


def engagement_rate() -> Column:
    """Return a post's likes and comment views as a percentage of its views."""
    return percent(F.col("likes") + F.col("comment_views"), F.col("views"))


def turnout_rate() -> Column:
    """Return an event's attendance as a percentage of its RSVPs."""
    return percent(F.col("actual_attended"), F.col("total_rsvps"))


def rsvps_per_attendee() -> Column:
    return round_half_even(share(F.col("total_rsvps"), F.col("actual_attended")), 2)
