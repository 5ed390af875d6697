"""Nearest neighbour search by inner product, with one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks. Both are bounded in bytes,
so duplicate vectors cannot skew a task, and nothing is broadcast. Each task searches one tree for
one block of queries; only its top `k` results per query are passed on to be merged.

Vectors that are null, zero, or contain null or non-finite components are excluded, as are rows
with a null id. Rows are deduplicated by id, and shorter vectors are zero-padded. Other columns
are ignored, and the result is empty if either the vectors or the queries are empty.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.llm import vantage_tree
from quadpulse.llm.tasks import Batches, map_groups
from quadpulse.llm.vectors import as_matrix, deduplicate_vectors
from quadpulse.operators.ranking import top_n_per_group
from quadpulse.sources.scratch import write_scratch_table

# Total vector components per shard and per query block. Every shard is paired with every block,
# so both are as large as a task can hold.
_SHARD_VALUES, _BLOCK_VALUES = 1 << 22, 1 << 20
# Lower bound on the shard size when shrinking shards to get one per core.
_MIN_SHARD_ROWS = 2048


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index. `trees` holds each vector's `shard` and position (`place`) in its tree."""

    trees: DataFrame
    shards: int
    width: int


def build_index(vectors: DataFrame, shard_rows: int | None = None) -> VectorIndex:
    """Index the vectors in shards of about `shard_rows` rows, sized to fit a task by default."""
    count, dim = vectors.agg(F.count("*"), F.max(F.array_size("embedding"))).first()
    rows_per_core = count // vectors.sparkSession.sparkContext.defaultParallelism + 1
    default_shard_rows = min(
        max(rows_per_core, _MIN_SHARD_ROWS), _SHARD_VALUES // (dim or 1) + 1
    )
    num_shards = count // (shard_rows or default_shard_rows) + 1
    sharded = _filter_valid_vectors(vectors).select(
        _hash_bucket(num_shards).alias("shard"), "*"
    )
    schema = ", ".join([*map(" ".join, sharded.dtypes), "place long", "radius double"])
    trees = map_groups(sharded, ["shard"], ["vec_id"], _build_trees, schema)
    return VectorIndex(write_scratch_table(trees), num_shards, dim or 1)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    relax: float = 1.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Find the top `k` vectors by inner product for each query, excluding self-matches.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`; ties go to the smaller id.
    `relax=1` is an exact search. Larger values prune more of each tree and may miss neighbours,
    but never one whose inner product exceeds the k-th result's by more than that factor.
    """
    if k < 1 or relax < 1:
        raise ValueError("k and relax must be at least 1")
    num_blocks = (
        queries.count() // (block_rows or _BLOCK_VALUES // (index.width + 4 * k) + 1)
        + 1
    )
    trees = index.trees.withColumn("block", _explode_buckets(num_blocks))
    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", _hash_bucket(num_blocks)
    )
    tasks = trees.unionByName(
        query_blocks.withColumn("shard", _explode_buckets(index.shards)), True
    )
    candidates = map_groups(
        tasks,
        ["shard", "block"],
        ["place", "vec_id"],
        partial(_search_trees, k=k, relax=relax),
        "query_id long, vec_id long, score double",
    )
    top_k = top_n_per_group(candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def recall(
    index: VectorIndex, queries: DataFrame, k: int = 20, relax: float = 1.5
) -> float:
    """Compute recall@k of an approximate search against the exact search, for tuning `relax`."""
    approx = search(index, queries, k, relax).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    joined = search(index, queries, k, 1.0).join(approx, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_vectors(vectors).where(F.col("embedding").isNotNull())


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))


def _build_trees(batch: pa.RecordBatch, shards: list[slice]) -> Batches:
    for rows in shards:
        order, radii = vantage_tree.build_tree(as_matrix(batch["embedding"][rows]))
        tree = (
            batch[rows]
            .take(order)
            .append_column("place", pa.array(np.arange(len(order))))
        )
        yield tree.append_column("radius", pa.array(radii))


def _search_trees(
    batch: pa.RecordBatch, tasks: list[slice], k: int, relax: float
) -> Batches:
    for rows in tasks:
        task = batch[rows]
        # Query rows have a null `place`, so they sort before the tree rows.
        if num_queries := task["place"].null_count:
            ids = task["vec_id"].to_numpy()
            matrix = as_matrix(task["embedding"])
            if len(radii := task["radius"][num_queries:].to_numpy()):
                tree = (ids[num_queries:], matrix[num_queries:], radii)
                block = (ids[:num_queries], matrix[:num_queries])
                results = vantage_tree.TreeSearch(*tree, *block, k, relax).run()
                yield pa.record_batch(list(results), ["query_id", "vec_id", "score"])
