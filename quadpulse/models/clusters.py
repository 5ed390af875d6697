"""Cluster students by their post view, like, post, RSVP and check-in counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import count_event_type, all_not_null
from quadpulse.session import run_concurrently
from quadpulse.sources.scratch import materialize, write_scratch_table
from quadpulse.vocabulary import CHECK_IN, LIKE, POST_START, RSVP, VIEW_POST

BEHAVIOURS = (VIEW_POST, LIKE, POST_START, RSVP, CHECK_IN)

# k-means converges to a local optimum, so keep the best of this many initialisations.
NUM_INITS = 2
MAX_ITERATIONS = 30
TOLERANCE = 0.005


def behaviour_segments(actions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each student's `segment` and the `distance` of their features from its mean.

    Features are log-transformed, standardised action counts. Segments are numbered from least
    to most active.
    """
    students = _standardise_features(
        write_scratch_table(
            actions.where(all_not_null("user_id"))
            .groupBy("user_id")
            .agg(*(F.log1p(count_event_type(name)).alias(name) for name in BEHAVIOURS))
        )
    )
    distances = F.array(
        *(
            _euclidean_distance(centroid)
            for centroid in _fit_centroids(students, num_segments)
        )
    )
    nearest_segment = F.array_position(distances, F.array_min(distances)) - 1
    assignments = students.withColumn("segment", nearest_segment)
    means = assignments.groupBy("segment").avg(*BEHAVIOURS).collect()
    distance_cases = (
        F.when(F.col("segment") == segment, _euclidean_distance(mean))
        for segment, *mean in means
    )
    distance = F.coalesce(*distance_cases, F.lit(0.0))
    return assignments.select("user_id", "segment", distance.alias("distance"))


def _standardise_features(students: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = students.agg(
        *(F.array(F.avg(b), F.stddev_pop(b)).alias(b) for b in BEHAVIOURS)
    )
    scaled = {
        name: (F.col(name) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in stats.first().asDict().items()
    }
    return students.withColumns(scaled)


def _fit_centroids(students: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means centroids, merging identical vectors into weighted points to shrink the input."""
    points = materialize(
        students.groupBy(*BEHAVIOURS)
        .count()
        .sortWithinPartitions(*BEHAVIOURS)
        .select(array_to_vector(F.array(*BEHAVIOURS)).alias("features"), "count")
    )
    sample = points.take(num_segments + 1)
    if len(sample) <= num_segments:
        centroids = [point.features.toArray().tolist() for point in sample]
        return sorted(centroids, key=sum) or [[0.0] * len(BEHAVIOURS)]
    estimators = (
        KMeans(
            k=num_segments,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=seed,
        )
        for seed in range(NUM_INITS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def _euclidean_distance(point: list[float]) -> Column:
    diffs = (F.col(name) - value for name, value in zip(BEHAVIOURS, point))
    return F.sqrt(sum(diff * diff for diff in diffs))
