from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadpulse.llm import queries
from quadpulse.llm.packing import bucket_batches, optimal_boundaries
from tests.helpers import assert_rows
from tests.llm.corpus import table, with_conflicting_columns

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10
)


def make_token_counts(spark, rows):
    return table(spark, rows, "doc_id long, n_tokens long")


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    def total_padded_length(boundaries):
        return sum(
            count * min(x for x in boundaries if x >= length)
            for length, count in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    actual = optimal_boundaries(histogram, buckets)
    assert len(actual) <= buckets
    assert total_padded_length(actual) == min(
        total_padded_length([*candidate, max_length]) for candidate in candidates
    )


def test_plan_matches_hand_computed_example(spark):
    rows = [
        (1, 2),
        (2, 3),
        (2, 3),
        (3, 19),
        (4, 7),
        (None, 3),
        (5, 3),
        (6, 0),
        (7, None),
    ]
    docs = with_conflicting_columns(
        make_token_counts(spark, rows), "bucket", "piece", "place", "total"
    )
    # doc_id, piece, token_start, n_tokens, bucket, padded_length, padding, batch_id, slot
    expected = [
        (1, 0, 0, 2, 0, 3, 1, 0, 0),
        (None, 0, 0, 3, 0, 3, 0, 0, 1),
        (2, 0, 0, 3, 0, 3, 0, 0, 2),
        (2, 0, 0, 3, 0, 3, 0, 0, 3),
        (3, 2, 16, 3, 0, 3, 0, 0, 4),
        (5, 0, 0, 3, 0, 3, 0, 1, 0),
        (4, 0, 0, 7, 1, 8, 1, 2, 0),
        (3, 0, 0, 8, 1, 8, 0, 2, 1),
        (3, 1, 8, 8, 1, 8, 0, 3, 0),
        (6, 0, 0, 0, None, None, None, None, None),
        (7, 0, 0, 0, None, None, None, None, None),
    ]
    assert_rows(
        bucket_batches(docs, max_length=8, buckets=2, token_budget=16), expected
    )


def test_batches_are_full_and_within_budget_with_skewed_lengths(spark):
    rng = Random(1)
    rows = [(n, 40 if n % 3 == 0 else rng.randint(1, 700)) for n in range(3000)]
    plan = bucket_batches(
        make_token_counts(spark, rows), 256, buckets=5, token_budget=1000
    ).collect()
    tokens_by_doc = Counter()
    batches = defaultdict(list)
    for row in plan:
        tokens_by_doc[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert tokens_by_doc == dict(rows) and sorted(batches) == list(range(len(batches)))
    num_partial_batches = 0
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= length <= 1000 / len(batch)
        num_partial_batches += len(batch) < 1000 // length
    assert num_partial_batches <= 5


def test_empty_input_returns_empty_plan(spark):
    assert bucket_batches(make_token_counts(spark, [])).collect() == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        bucket_batches(make_token_counts(spark, []), max_length=10, token_budget=9)


def test_query_packs_all_tokens_with_low_padding_ratio(spark, tiny_dir):
    plan = queries.length_buckets(spark, tiny_dir)
    token_counts = (
        queries.token_counts(spark, tiny_dir).select("doc_id", "n_tokens").collect()
    )
    assert_rows(plan.groupBy("doc_id").sum("n_tokens"), list(map(tuple, token_counts)))
    assert plan.selectExpr("sum(padding) / sum(padded_length)").first()[0] < 0.12
