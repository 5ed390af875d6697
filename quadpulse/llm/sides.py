"""Helpers for joining narrow tables to documents without needlessly shuffling their large texts."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quadpulse.sources.scratch import write_scratch_table

MAX_BROADCAST_ROWS = 1_000_000


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Write `rows` to a scratch table and return it with the aggregates observed while writing."""
    observation = Observation()
    metrics = {f"figure_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    materialized = write_scratch_table(
        rows.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    return materialized, [observation.get[name] for name in metrics]


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table, adding a broadcast hint if it has few enough rows."""
    materialized, (row_count,) = materialize_with_metrics(df, F.count("*"))
    return (
        F.broadcast(materialized) if row_count <= MAX_BROADCAST_ROWS else materialized
    )


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, ignoring values other than 0 and 1 and ids with both."""
    valid = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    min_max = valid.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return min_max.where("low = high").select(
        "doc_id", F.col("low").cast("int").alias("label")
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / (1 << 52)
