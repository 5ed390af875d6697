"""Bucket sequences by length to minimize padding, and batch them within a token budget."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.literals import array_literal
from quadpulse.llm.arrays import sizes_to_offsets
from quadpulse.operators.ranking import with_places
from quadpulse.sources.scratch import write_scratch_table


def bucket_batches(
    token_counts: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65536,
) -> DataFrame:
    """Plan training batches for documents with `doc_id` and `n_tokens` columns.

    Each document is split into sequences of at most `max_length` tokens, so nothing is truncated.
    Bucket boundaries come from the sequence length histogram, which has at most `max_length` rows.
    Within a bucket, sequences are ordered by length, id and piece, and each batch takes as many
    padded sequences as fit in the budget; only a bucket's last batch may have fewer.

    Returns one row per sequence: `doc_id`, `piece` (0-based), `token_start`, `n_tokens`, `bucket`,
    `padded_length`, `padding`, `batch_id` (0-based, contiguous) and `slot` in the batch.

    A document with a null or zero token count keeps one row, with a null bucket and batch.
    Duplicate rows and rows with a null id are packed like any other. Other columns are dropped,
    and an empty input produces an empty plan.
    """
    if not (0 < max_length <= token_budget and buckets > 0):
        raise ValueError(
            "there must be a bucket, and the budget must hold the longest sequence"
        )
    sequences = write_scratch_table(_split_into_sequences(token_counts, max_length))
    histogram = dict(
        sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    limits = optimal_boundaries(histogram, buckets)

    bucket_sizes = np.zeros(len(limits), np.int64)
    np.add.at(
        bucket_sizes, np.searchsorted(limits, list(histogram)), list(histogram.values())
    )
    batch_sizes = token_budget // np.array(limits, np.int64)
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    length = F.col("n_tokens")
    bucket_cases = (
        F.when(length.between(1, limit), i) for i, limit in enumerate(limits)
    )
    bucketed = sequences.withColumn(
        "bucket", F.coalesce(*bucket_cases, F.lit(None).cast("int"))
    )
    ranked = with_places(bucketed, ["n_tokens", "doc_id", "piece"], group="bucket")
    padded_length, batch_size, batch_offset = (
        F.get(array_literal(values, "long"), "bucket")
        for values in (limits, batch_sizes.tolist(), batch_offsets.tolist())
    )
    row_index = F.col("place") - 1
    return ranked.select(
        *bucketed.columns,
        padded_length.alias("padded_length"),
        (padded_length - length).alias("padding"),
        (batch_offset + F.call_function("div", row_index, batch_size)).alias(
            "batch_id"
        ),
        (row_index % batch_size).alias("slot"),
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` bucket upper bounds that minimize padding for a length histogram.

    Uses dynamic programming: `cost[j]` is the padded size of the `j` shortest lengths, and each
    iteration allows one more bucket. Ties are broken in favour of the wider last bucket.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths[1:]], np.int64)
    )
    cost, splits = lengths * cum_counts, []
    for _ in range(min(buckets, len(histogram)) - 1):
        cost, split = _add_bucket(cost, lengths, cum_counts)
        splits.append(split)
    ends = [len(histogram)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return [int(lengths[end]) for end in sorted(set(ends) - {0})]


def _add_bucket(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum costs and split points with one more bucket.

    Uses divide and conquer, since the last bucket's optimal start is non-decreasing in its end.
    """
    new_cost, split = np.zeros((2, len(cost)), np.int64)
    stack = [(1, len(cost) - 1, 0, len(cost) - 1)]
    while stack:
        lo, hi, min_start, max_start = stack.pop()
        if lo > hi:
            continue
        end = (lo + hi) // 2
        starts = slice(min_start, min(max_start + 1, end))
        candidate_costs = cost[starts] + lengths[end] * (
            cum_counts[end] - cum_counts[starts]
        )
        best = candidate_costs.argmin()
        new_cost[end], split[end] = candidate_costs[best], min_start + best
        stack += [
            (lo, end - 1, min_start, split[end]),
            (end + 1, hi, split[end], max_start),
        ]
    return new_cost, split


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    totals = docs.select(
        "doc_id", F.greatest("n_tokens", F.lit(0)).cast("long").alias("total")
    )
    last_token = F.greatest(F.col("total") - 1, F.lit(0))
    starts = F.sequence(
        F.lit(0).cast("long"), last_token, F.lit(max_length).cast("long")
    )
    sequences = totals.select("*", F.posexplode(starts).alias("piece", "token_start"))
    length = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    return sequences.select("doc_id", "piece", "token_start", length.alias("n_tokens"))
