"""Distributed row numbering and ranking that avoid sorting a whole leaderboard in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadpulse.functions.literals import array_literal
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import materialize

Order = Sequence[Column | str]


def with_places(rows: DataFrame, order: Order, group: str | None = None) -> DataFrame:
    """Add a 1-based row number, `place`, either globally or within each of a few large groups.

    Rows are sorted across the cluster and materialized. A row's number is its position in its
    partition plus the sizes of preceding partitions, so only partition statistics are collected.
    """
    group_columns = [group] if group else []
    sorted_df = materialize(
        rows.orderBy(*group_columns, *order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition", *group_columns)
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )

    cumulative_count = 0
    partition_offsets = {}
    group_offsets = {}
    for partition, *key, min_row_id, row_count in sorted(
        partition_stats, key=lambda stats: stats[-2]
    ):
        partition_offsets.setdefault(partition, cumulative_count + 1 - min_row_id)
        if group:
            group_offsets.setdefault(key[0], cumulative_count)
        cumulative_count += row_count

    offset_lookup = [
        partition_offsets.get(partition, 0)
        for partition in range(max(partition_offsets, default=0) + 1)
    ]
    global_row_number = F.col("_serial") + F.get(
        array_literal(offset_lookup, "long"), "_partition"
    )
    group_offset_exprs = (
        F.when(F.col(group).eqNullSafe(key), offset)
        for key, offset in group_offsets.items()
    )
    return sorted_df.select(
        *rows.columns,
        (global_row_number - F.coalesce(*group_offset_exprs, F.lit(0))).alias("place")
    )


def top_n_per_group(rows: DataFrame, group: str, order: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number as `place`.

    Spark pushes the row number limit down to each task before the shuffle, so even a large group
    shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    top_df = rows.withColumn("place", row_number).where(F.col("place") <= limit)
    return top_df.withColumn("place", F.col("place").cast("long"))


def with_rank(rows: DataFrame, group: str, score_column: str) -> DataFrame:
    """Add `rank`: 1 plus the group's count of higher-scoring rows. Sorts only distinct scores."""
    score_window = Window.partitionBy(group).orderBy(F.desc(score_column))
    rank = F.sum("count").over(score_window) - F.col("count") + 1
    ranks = (
        rows.groupBy(group, score_column)
        .count()
        .select(group, score_column, rank.alias("rank"))
    )
    return join_totals(rows, ranks, group, score_column)
