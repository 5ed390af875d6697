"""Exact counts of active students: by day, by cohort, and across dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadpulse.functions.actions import all_not_null, total
from quadpulse.functions.calendar import (
    day_to_date,
    day_number,
    week_start_day,
    week_key,
)
from quadpulse.vocabulary import DEFAULT_YEAR

ACTIVE_SPANS = (1, 7, 28)

_DIMENSIONS = ("monday", "college_year", "event_type")


def count_by_recency(
    actions: DataFrame, keys: Sequence[str], max_days: int
) -> DataFrame:
    """For each `day`, count the distinct keys last seen `age` days earlier.

    Each key has one age per day, so a distinct count over any window of up to `max_days` days
    is a plain sum. `is_new` marks a key's first day. Only a key's distinct days are sorted, and
    they are aggregated before being exploded over the following days.
    """
    day = F.col("day")
    key_window = Window.partitionBy(*keys).orderBy(day)
    days_to_next = F.least(F.lead(day).over(key_window) - day, F.lit(max_days))
    return (
        actions.where(all_not_null(*keys, "server_timestamp"))
        .select(*keys, day_number().alias("day"))
        .distinct()
        .select(
            day,
            days_to_next.alias("days"),
            F.lag(day).over(key_window).isNull().alias("is_new"),
        )
        .groupBy("day", "days", "is_new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .select((day + F.col("age")).alias("day"), "age", "is_new", "count")
    )


def active_users(actions: DataFrame) -> DataFrame:
    """Count new students and distinct active students over trailing 1, 7 and 28 days, per date."""
    age, max_span = F.col("age"), max(ACTIVE_SPANS)

    def count_students(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        count_by_recency(actions, ["user_id"], max_span)
        .groupBy(day_to_date(F.col("day")).alias("activity_date"))
        .agg(
            *(
                count_students(age < span).alias(f"users_{span}d")
                for span in ACTIVE_SPANS
            ),
            count_students((age == 0) & F.col("is_new")).alias("new_users"),
        )
        .where(F.col("users_1d") > 0)
        .withColumn("stickiness", F.col("users_1d") / F.col(f"users_{max_span}d"))
    )


def cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of students first seen in the same week."""
    week_start = F.col("monday")
    cohort = F.col("cohort")
    # All members are active in the cohort's first week, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_start"))
    return (
        actions.where(all_not_null("user_id", "server_timestamp"))
        .select("user_id", week_start_day(day_number()).alias("monday"))
        .distinct()
        .withColumn("cohort", F.min(week_start).over(Window.partitionBy("user_id")))
        .groupBy(
            day_to_date(cohort).alias("cohort_start"),
            F.floor((week_start - cohort) / 7).alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def activity_cube(actions: DataFrame) -> DataFrame:
    """Count actions and distinct users and targets by week, class year and type, with subtotals.

    A null dimension marks a subtotal. Distinct counts in a cube would expand every action 24
    times. Instead, each id is counted only in its first cell within each subtotal. These counts
    are additive, so the cube runs on pre-aggregated cells.
    """
    is_user = F.col("role") == 0
    id_counts = (
        actions.where(all_not_null("server_timestamp"))
        .select(
            week_start_day(day_number()).alias("monday"),
            F.coalesce("college_year", F.lit(DEFAULT_YEAR)).alias("college_year"),
            "event_type",
            F.posexplode(F.array("user_id", "target_id")).alias("role", "id"),
        )
        .groupBy(*_DIMENSIONS, "role", "id")
        .count()
    )
    first_flags = {
        f"first_{grouping_id}": flag
        for grouping_id, flag in sorted(_first_in_subtotal_flags().items())
    }

    def count_distinct_ids(role_filter: Column) -> Column:
        sums = F.array(
            *(F.sum(F.when(role_filter, F.col(name))) for name in first_flags)
        )
        return F.get(sums, F.grouping_id().cast("int"))

    return (
        id_counts.withColumns(first_flags)
        .groupBy(*_DIMENSIONS, "role")
        .agg(
            F.sum("count").alias("count"),
            *(
                F.count_if(all_not_null("id") & F.col(name)).alias(name)
                for name in first_flags
            ),
        )
        .cube(*_DIMENSIONS)
        .agg(
            F.sum(F.when(is_user, F.col("count"))).alias("actions"),
            count_distinct_ids(is_user).alias("users"),
            count_distinct_ids(~is_user).alias("targets"),
        )
        .select(week_key(F.col("monday")).alias("week_key"), "*")
        .drop("monday")
    )


def _first_in_subtotal_flags() -> dict[int, Column]:
    """Map each grouping id to a flag marking the first row per id within that subtotal.

    Every subset of the three dimensions is a prefix of one of their three rotations, so three
    window sorts cover all eight grouping sets.
    """
    first_flags = {0: F.lit(True)}
    for offset in range(3):
        rotation = _DIMENSIONS[offset:] + _DIMENSIONS[:offset]
        id_window = Window.partitionBy("id", "role").orderBy(*rotation)
        is_first = F.lag(rotation[0]).over(id_window).isNull()
        grouping_id = 0b111
        first_flags[grouping_id] = is_first
        for dimension in rotation[:2]:
            is_first |= F.lag(dimension).over(id_window) != F.col(dimension)
            grouping_id -= 0b100 >> _DIMENSIONS.index(dimension)
            first_flags[grouping_id] = is_first
    return first_flags
