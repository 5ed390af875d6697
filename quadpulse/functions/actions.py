"""Predicates and aggregates over the columns of the action log."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadpulse.vocabulary import ATTEND_POINTS, CHECK_IN, LIKE_POINTS, POST_POINTS


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def count_event_type(*event_types: str) -> Column:
    return F.count_if(is_event_type(*event_types))


def all_not_null(*columns: str) -> Column:
    """Return true where all the columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def when_event_type(event_type: str, column: str) -> Column:
    """Return `column` for actions of the given event type, and null otherwise."""
    return F.when(is_event_type(event_type), F.col(column))


def attended_event_id() -> Column:
    """Return a check-in's event id. Grouping by it deduplicates repeated scans."""
    return when_event_type(CHECK_IN, "target_id").alias("attended_event")


def latest_non_null(column: str, order_by: str) -> Column:
    """Aggregate to the non-null value of `column` with the greatest `order_by`."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order_by)))


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def points(events_attended: Column, posts: Column, likes: Column) -> Column:
    """Compute the leaderboard score from attendance, post and like counts."""
    return events_attended * ATTEND_POINTS + posts * POST_POINTS + likes * LIKE_POINTS
