"""Infer a student's class year from the posts, events and profiles they interact with."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import all_not_null, total
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.vocabulary import CLASS_YEARS

# Pseudocount that smooths each target's class year distribution towards the campus-wide one.
SMOOTHING = 4.0


def infer_class_years(actions: DataFrame, held_out: Column) -> DataFrame:
    """Return a `predicted_year` for each student who reports no class year or is `held_out`.

    Uses naive Bayes with one feature per target: each target has a log-likelihood ratio per
    year, summed over a student's distinct targets. The model has one row per target, so it is
    kept as a DataFrame and applied with a join. `held_out` is a predicate on `user_id`; the
    years reported by matching students are excluded from training.
    """
    reported_year = F.when(
        F.col("college_year").isin(*CLASS_YEARS), F.col("college_year")
    )
    is_labelled = all_not_null("year")
    students = write_scratch_table(
        actions.where(all_not_null("user_id"))
        .groupBy("user_id", reported_year.alias("year"))
        .agg(F.max("arrival_no").alias("arrival_no"))
        .groupBy("user_id")
        .agg(F.max_by("year", F.when(is_labelled, F.col("arrival_no"))).alias("year"))
        .withColumns(
            {
                "held_out": is_labelled & held_out,
                "year": F.when(~held_out, F.col("year")),
            }
        )
    )
    interactions = actions.where(all_not_null("user_id", "target_id")).select(
        "user_id", "target_id"
    )
    user_targets = write_scratch_table(
        interactions.distinct().join(students.drop("held_out"), "user_id")
    )

    training = user_targets.where(is_labelled)
    global_shares = _year_shares(training)
    prior = _year_shares(students)
    target_counts = training.groupBy("target_id").agg(
        F.count("*").alias("all"), *_year_counts()
    )

    def log_likelihood_ratio(year: str) -> Column:
        smoothed_share = (F.col(year) + SMOOTHING * global_shares[year]) / (
            F.col("all") + SMOOTHING
        )
        return F.log(smoothed_share / global_shares[year])

    log_likelihoods = (
        join_totals(user_targets.where(~is_labelled), target_counts, "target_id")
        .groupBy("user_id")
        .agg(*(total(log_likelihood_ratio(year)).alias(year) for year in CLASS_YEARS))
    )
    year_scores = (
        F.struct(
            (F.zeroifnull(y) + math.log(prior[y])).alias("odds"), F.lit(y).alias("year")
        )
        for y in CLASS_YEARS
    )
    return (
        students.where(~is_labelled)
        .join(log_likelihoods, "user_id", "left")
        .select(
            "user_id",
            "held_out",
            F.greatest(*year_scores)["year"].alias("predicted_year"),
        )
    )


def _year_counts() -> list[Column]:
    return [F.count_if(F.col("year") == year).alias(year) for year in CLASS_YEARS]


def _year_shares(df: DataFrame) -> dict[str, float]:
    """Return each year's share of the rows, with add-one smoothing to avoid zeros."""
    counts = df.agg(*_year_counts()).first()
    return {
        year: (counts[year] + 1) / (sum(counts) + len(counts)) for year in CLASS_YEARS
    }
