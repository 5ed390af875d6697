from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from quadpulse.llm import characters, sides, words
from quadpulse.llm.arrays import reduce_segments, iter_pairs_in_runs, union_components
from quadpulse.llm.tasks import map_groups
from tests.llm.corpus import connected_components

TEXTS = st.lists(
    st.text(st.sampled_from(words.WHITESPACE) | st.characters(codec="utf-8"))
)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_losslessly_before_whitespace(texts):
    batch = words.split_words(pa.array(["left out", *texts], pa.string())[1:])
    pieces = batch.vocabulary.take(batch.codes).to_pylist()
    actual = [pieces[start:end] for start, end in pairwise(batch.bounds)]
    assert actual == [regex.findall(r"\s*\S+|\s+", text) for text in texts]


def test_normalize_letters_returns_lowercase_words_padded_with_single_spaces():
    code_points, offsets = characters.normalize_letters(
        pa.array(["Éa, B2c!", "", "42", "ß"])
    )
    actual = [
        "".join(map(chr, code_points[start:end])) for start, end in pairwise(offsets)
    ]
    assert actual == [" éa b c ", " ", " ", " ß "]


def test_piece_cache_memoizes_and_stays_correct_on_overflow():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(map(len, pieces.to_pylist()), pa.int64())

    cache = words.PieceCache(compute_lengths, max_bytes=200)
    oversized_batch = ["x" * n for n in range(4, 30)]
    for pieces in (["a", "bb"], ["bb", "ccc", "a"], oversized_batch, ["a", "x" * 29]):
        assert cache(pa.array(pieces, pa.large_string())).to_pylist() == list(
            map(len, pieces)
        )
    assert (cache_misses.count("a"), cache_misses.count("x" * 29)) == (1, 2)


def test_reduce_segments_returns_zero_for_empty_segments():
    assert reduce_segments(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]


def test_iter_pairs_in_runs_yields_each_pair_once():
    keys = np.array([5, 5, 5, 5, 7, 2, 2])
    pairs = sorted(
        pair for index_arrays in iter_pairs_in_runs(keys) for pair in zip(*index_arrays)
    )
    assert pairs == [*combinations(range(4), 2), (5, 6)]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_components_uses_lowest_connected_index_as_root(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    roots = np.arange(20)
    adjacency = np.zeros((20, 20), bool)
    union_components(roots, src, dst)
    adjacency[src, dst] = adjacency[dst, src] = True
    assert roots.tolist() == [
        root for _, root in connected_components(range(20), adjacency).values()
    ]


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def emit_group_sizes(batch, groups):
        yield pa.record_batch({"size": [group.stop - group.start for group in groups]})

    df = spark.range(75_000).selectExpr("id % 3 AS one", "id % 2 AS other", "id")
    actual = map_groups(
        df, ["one", "other"], ["id"], emit_group_sizes, "size long"
    ).collect()
    assert [row.size for row in actual] == [12_500] * 6


def test_map_groups_does_not_accumulate_groups_ending_on_batch_boundaries(spark):
    def emit_batch_size(batch, groups):
        yield pa.record_batch({"size": [len(batch)]})

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    df = session.range(3000).selectExpr("id % 100 AS key", "id")
    actual = map_groups(df, ["key"], ["id"], emit_batch_size, "size long").collect()
    assert [row.size for row in actual] == [30] * 100


def test_join_side_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(sides, "MAX_BROADCAST_ROWS", 5)
    plans = [
        sides.prepare_join_side(spark.range(n))._jdf.queryExecution().analyzed()
        for n in (5, 6)
    ]
    assert ["broadcast" in plan.toString() for plan in plans] == [True, False]
