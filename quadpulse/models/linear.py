"""Generalised linear models trained at an earlier cutoff and applied at the current one.

Features are computed twice: as of the cutoff, and as of one horizon before it. Outcomes are
already known for the earlier rows, so they train the model that scores the later ones.
No data at or after the cutoff is read.
"""

import logging
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.calendar import DAY

log = logging.getLogger(__name__)

HORIZON_DAYS = 14
# Ridge (L2) penalty: a constant term plus a term that decays with the training set size.
REGULARIZATION, PRIOR_EXAMPLES = 0.003, 2


def as_of_cutoffs(actions: DataFrame, cutoff: int) -> DataFrame:
    """Return each action before `cutoff` twice, with `training` set to true and to false.

    `age` is the number of days before that copy's cutoff. `known` is false for actions at or
    after that cutoff: these determine the outcome and must not leak into features.
    """
    row_cutoff = F.when(F.col("training"), cutoff - HORIZON_DAYS * DAY).otherwise(
        cutoff
    )
    return (
        actions.where(F.col("server_timestamp") < cutoff)
        .withColumn("training", F.explode(F.lit([True, False])))
        .withColumn(
            "age", (row_cutoff.cast("double") - F.col("server_timestamp")) / DAY
        )
        .withColumn("known", F.col("age") > 0)
    )


def fit_logistic_regression(
    dataset: DataFrame, features: Mapping[str, Column], outcome: Column
) -> Column:
    """Fit a boolean outcome on the `training` rows and return a probability expression."""
    examples = _training_examples(dataset, features, outcome)
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_examples):
        log.warning(
            "No model fits %d examples with one outcome; predicting its share",
            num_examples,
        )
        return F.lit((num_positives + 1) / (num_examples + 2))
    return 1 / (1 + F.exp(-_fit_glm(examples, num_examples, features, "binomial")))


def fit_linear_regression(
    dataset: DataFrame,
    features: Mapping[str, Column],
    outcome: Column,
    baseline: Column,
) -> Column:
    """Fit the residual from `baseline` and return the baseline plus the predicted residual.

    Examples far from the median are down-weighted to limit the influence of outliers.
    """
    examples = _training_examples(dataset, features, outcome - baseline)
    label = F.col("label")
    stats = examples.agg(F.count("*"), F.percentile_approx(label, 0.5), F.std(label))
    num_examples, median, stddev = stats.first()
    if num_examples < 2 or stddev < 1e-9:
        log.warning(
            "No model fits %d examples that don't vary; predicting the baseline",
            num_examples,
        )
        return baseline + (median or 0.0)
    weighted = examples.withColumn("weight", 1 / (1 + ((label - median) / stddev) ** 2))
    return baseline + _fit_glm(weighted, num_examples, features, "gaussian")


def _training_examples(
    dataset: DataFrame, features: Mapping[str, Column], outcome: Column
) -> DataFrame:
    vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features.values()))
    )
    columns = {
        "features": vector,
        "label": outcome.cast("double"),
        "weight": F.lit(1.0),
    }
    return dataset.where("training").withColumns(columns)


def _fit_glm(
    examples: DataFrame, num_examples: int, features: Mapping[str, Column], family: str
) -> Column:
    """Fit a GLM and return its linear predictor. The IRLS solver needs only a few passes."""
    penalty = REGULARIZATION + PRIOR_EXAMPLES / num_examples
    estimator = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-4)
    model = estimator.setWeightCol("weight").fit(examples)
    terms = zip(model.coefficients.toArray().tolist(), features.values())
    return sum(
        (feature.cast("double") * coef for coef, feature in terms), model.intercept
    )
