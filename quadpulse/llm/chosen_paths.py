"""Candidate generation for a set similarity join, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A set's
tokens are the values of its MinHash signature. A run starts with all sets in one bucket. Each
bucket independently samples 1/threshold token positions on average and splits by the token at each
position, so a pair at the threshold is expected to share one child bucket. Small buckets are
searched by brute force. A bucket of mutually similar members would never become small, so it is
emitted whole as a candidate group. Runs are repeated until a pair at the threshold has been found
with the target probability, even at the maximum depth reached.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    positions_in_segment,
    splitmix64,
    union_components,
)
from quadpulse.llm.linking import merge_components
from quadpulse.llm.shingles import SIGNATURE_LENGTH
from quadpulse.llm.sides import materialize_with_metrics, uniform
from quadpulse.llm.tasks import Batches, map_batches, map_groups
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table

# Up to this bucket size, comparing all signatures in one task is faster than another Spark split.
BUCKET_LIMIT = 4096
# Counting bucket sizes requires a shuffle, so it is only done after this many splits.
_SPLITS_PER_LEVEL = 3
# The initial number of runs assumes this depth; more runs are added if buckets go deeper.
_PLANNED_DEPTH = 9
# Number of members sampled to estimate the similarity within a large bucket.
_NUM_WITNESSES = 32


@dataclass(frozen=True)
class ChosenPaths:
    """Candidate generator. Buckets of up to `bucket_limit` sets are brute-forced in one task."""

    threshold: float
    recall: float
    bucket_limit: int

    def groups(self, sets: DataFrame) -> DataFrame:
        """Return the group `root` of each candidate.

        `sets` must be materialized and have `node`, `size` and `signature` columns.
        """
        edge_dfs = []
        completed_runs = 0
        depth = _PLANNED_DEPTH
        miss_probs = self._agreements_at_threshold
        while miss_probs.sum() > 1 - self.recall:
            num_runs = self.runs_needed(miss_probs, depth)
            depth = self._run(
                sets, range(completed_runs, completed_runs + num_runs), edge_dfs
            )
            miss_probs = miss_probs * (1 - self._survival(depth)) ** num_runs
            completed_runs = completed_runs + num_runs
        return merge_components(
            write_scratch_table(reduce(DataFrame.union, edge_dfs).distinct())
        )

    def runs_needed(self, miss_probs: np.ndarray, depth: int) -> int:
        """Return the number of additional runs needed to reach the target recall.

        `miss_probs[k]` is the probability that a pair has k matching tokens and is not yet found.
        """
        run_miss_probs = 1 - self._survival(depth)
        num_runs = 1
        while miss_probs @ run_miss_probs**num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs

    def split(self, signatures: np.ndarray, rows: np.ndarray, paths: np.ndarray):
        """Extend each set's paths by one level. The path determines which tokens to split on."""
        for _ in range(_SPLITS_PER_LEVEL):
            seeds = splitmix64(paths)
            num_children = (1 / self.threshold + seeds / 2.0**64).astype(np.int64)
            rows = np.repeat(rows, num_children)
            ordinals = positions_in_segment(sizes_to_offsets(num_children))
            child_hashes = splitmix64(
                np.repeat(seeds, num_children) + ordinals.astype(np.uint64)
            )
            paths = (
                child_hashes
                ^ signatures[rows, child_hashes % np.uint64(SIGNATURE_LENGTH)]
            )
        return rows, paths.view(np.int64)

    @cached_property
    def _agreements_at_threshold(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        coefficients = np.array(
            [math.comb(SIGNATURE_LENGTH, count) for count in match_counts], float
        )
        return (
            coefficients
            * self.threshold**match_counts
            * (1 - self.threshold) ** match_counts[::-1]
        )

    @cached_property
    def _least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. Uses 5% of the false negative budget."""
        cdf = self._agreements_at_threshold.cumsum()
        return int(np.searchsorted(cdf, (1 - self.recall) / 20))

    def _survival(self, depth: int) -> np.ndarray:
        """Return the probability that one run finds a pair at `depth`, by matching token count."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        num_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival_probs = (match_counts >= self._least_agreement).astype(float)
        for _ in range(depth):
            miss_probs = 1 - survival_probs * match_counts / SIGNATURE_LENGTH
            survival_probs = 1 - miss_probs**num_children * (
                1 - extra_child_prob + extra_child_prob * miss_probs
            )
        return survival_probs

    def _run(self, sets: DataFrame, run_ids: range, edge_dfs: list[DataFrame]) -> int:
        """Append the (node, root) edges these runs find to `edge_dfs`; return the depth reached."""
        root_paths = F.sequence(
            F.lit(run_ids.start).cast("long"), F.lit(run_ids.stop - 1)
        )
        frontier = sets.withColumn("paths", root_paths)
        small_bucket_dfs = []
        depth = 0
        is_small = F.col("count") <= self.bucket_limit
        while True:
            members, (max_bucket_size,) = materialize_with_metrics(
                self._shared_buckets(frontier), F.max("count")
            )
            small_bucket_dfs.append(members.where(is_small))
            depth += _SPLITS_PER_LEVEL
            if (max_bucket_size or 0) <= self.bucket_limit:
                break
            large_buckets = members.where(~is_small)
            needs_split = ~F.col("alike")
            flags, (num_to_split,) = materialize_with_metrics(
                self._alike(large_buckets, sets), F.count_if(needs_split)
            )
            flagged = large_buckets.join(flags, "bucket")
            edge_dfs.append(flagged.where("alike").select("node", "root"))
            if not num_to_split:
                break
            paths = (
                flagged.where(needs_split).groupBy("node").agg(F.collect_list("bucket"))
            )
            frontier = paths.toDF("node", "paths").join(sets, "node")
        edge_dfs.append(
            self._brute_force(reduce(DataFrame.union, small_bucket_dfs), sets)
        )
        return depth

    def _shared_buckets(self, frontier: DataFrame) -> DataFrame:
        """Return the members of the next level's non-singleton buckets, with `count` and `root`."""

        def extend_paths(batches: Batches) -> Batches:
            for batch in batches:
                rows = segment_ids(
                    sizes_to_offsets(batch["paths"].value_lengths().to_numpy())
                )
                paths = batch["paths"].flatten().to_numpy()
                rows, buckets = self.split(_signature_matrix(batch), rows, paths)
                yield pa.record_batch(
                    {"bucket": buckets, "node": batch["node"].take(rows)}
                )

        input_df = frontier.select("node", "signature", "paths")
        members = map_batches(input_df, extend_paths, "bucket long, node long")
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("count"), F.min("node").alias("root")
        )
        return join_totals(members, bucket_stats.where("count > 1"), "bucket")

    def _alike(self, large_buckets: DataFrame, sets: DataFrame) -> DataFrame:
        """Estimate for each `bucket` whether an average pair of members would be a candidate."""

        def classify_buckets(batch: pa.RecordBatch, buckets: list[slice]) -> Batches:
            tokens, is_similar = _signature_matrix(batch), []
            for rows in buckets:
                left, right = np.triu_indices(rows.stop - rows.start, 1)
                num_matches = np.count_nonzero(
                    tokens[rows][left] == tokens[rows][right]
                )
                is_similar.append(
                    num_matches >= self._least_agreement * max(len(left), 1)
                )
            starts = [rows.start for rows in buckets]
            yield pa.record_batch(
                {"bucket": batch["bucket"].take(starts), "alike": is_similar}
            )

        is_sampled = uniform("bucket", "node") * F.col("count") < _NUM_WITNESSES
        sample = large_buckets.where(
            is_sampled | (F.col("node") == F.col("root"))
        ).join(sets, "node")
        input_df = sample.select("bucket", "signature")
        return map_groups(
            input_df, ["bucket"], [], classify_buckets, "bucket long, alike boolean"
        )

    def _brute_force(self, small_buckets: DataFrame, sets: DataFrame) -> DataFrame:
        """Compare all signatures in each bucket and return the candidates' connected components."""

        def find_components(batch: pa.RecordBatch, buckets: list[slice]) -> Batches:
            # Sort buckets by descending size so that all pairs at a given row offset fall in one
            # prefix of the batch, which can be compared with a shifted view of itself.
            counts = np.array([rows.stop - rows.start for rows in buckets])
            batch = batch.take(np.argsort(-np.repeat(counts, counts), kind="stable"))
            tokens = _signature_matrix(batch).T.copy()
            sizes = batch["size"].to_numpy()
            nodes, node_indices = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for offset in range(1, counts.max()):
                end = counts[counts > offset].sum()
                matches = (tokens[:, : end - offset] == tokens[:, offset:end]).view(
                    np.uint8
                )
                left = np.flatnonzero(
                    matches.sum(axis=0, dtype=np.uint8) >= self._least_agreement
                )
                pair_sizes = sizes[left], sizes[left + offset]
                left = left[
                    np.minimum(*pair_sizes) / np.maximum(*pair_sizes) >= self.threshold
                ]
                union_components(roots, node_indices[left], node_indices[left + offset])
            components = pa.record_batch({"node": nodes, "root": nodes[roots]})
            yield components.filter(np.bincount(roots)[roots] > 1)

        # Near-duplicates collide on most paths, so deduplicate buckets with identical members.
        member_lists = small_buckets.groupBy("bucket").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        )
        distinct_buckets = member_lists.groupBy("nodes").agg(
            F.min("bucket").alias("bucket")
        )
        members = distinct_buckets.select(
            "bucket", F.explode("nodes").alias("node")
        ).join(sets, "node")
        input_df = members.select("bucket", "node", "size", "signature")
        return map_groups(
            input_df, ["bucket"], [], find_components, "node long, root long"
        )


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    buffer = b"".join(batch["signature"].to_pylist())
    return np.frombuffer(buffer, np.uint16).reshape(-1, SIGNATURE_LENGTH)
