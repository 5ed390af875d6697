import numpy as np
import pytest

from quadpulse.llm import neighbours, queries, vantage_tree
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import make_embeddings, with_conflicting_columns


def brute_force_neighbours(vectors_by_id, query_ids, k):
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors_by_id[query_id]).cumsum(axis=1)[:, -1]
        top_k = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[n]), float(scores[n]))
            for rank, n in enumerate(top_k, 1)
        ]
    return rows


def test_unrelaxed_search_is_exact_with_varying_norms_ties_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = np.round(rng.normal(size=(2400, 4)) * rng.uniform(1, 5, (2400, 1))) + 0.5
    matrix[::3] = matrix[0]
    vectors_by_id = dict(enumerate(matrix.tolist()))
    vectors = make_embeddings(spark, vectors_by_id.items())
    index = neighbours.build_index(vectors, shard_rows=900)
    actual = neighbours.search(
        index, vectors.where("vec_id % 10 = 0"), 7, relax=1, block_rows=100
    )
    assert (index.shards, index.trees.count()) == (3, 2400)
    assert_rows(actual, brute_force_neighbours(vectors_by_id, range(0, 2400, 10), 7))
    assert neighbours.recall(index, vectors.where("vec_id % 10 = 1")) >= 0.9


def test_larger_relax_factor_reduces_comparisons_and_recall():
    matrix = np.random.default_rng(2).normal(size=(20_000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    order, radii = vantage_tree.build_tree(matrix)
    exact_pairs = {
        (row[0], row[2])
        for row in brute_force_neighbours(dict(enumerate(matrix)), range(50), 10)
    }
    comparison_ratios, recalls = [], []
    for relax in (1, 1.5, 8):
        tree = order, matrix[order], radii
        search = vantage_tree.TreeSearch(*tree, np.arange(50), matrix[:50], 10, relax)
        recalls.append(
            len(exact_pairs & set(zip(*search.run()[:2]))) / len(exact_pairs)
        )
        comparison_ratios.append(search.comparisons / (50 * len(matrix)))
    assert 0.25 > comparison_ratios[0] > comparison_ratios[1] > comparison_ratios[2]
    assert recalls[0] == 1 and recalls[1] > 0.95 > recalls[2]


@pytest.fixture(
    params=[slice(1, 2), slice(1, None, 3)], ids=["one_long", "many_long_copies"]
)
def uneven_matrix(request):
    matrix = np.random.default_rng(3).normal(size=(2000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[request.param] = 5 * matrix[1]
    return matrix


def test_query_finds_all_neighbours_with_large_norm_vectors(
    spark, tmp_path, uneven_matrix
):
    vectors_by_id = dict(enumerate(uneven_matrix.tolist()))
    make_embeddings(spark, vectors_by_id.items()).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = queries.nearest_neighbours(spark, str(tmp_path))
    assert_rows(actual, brute_force_neighbours(vectors_by_id, range(0, 2000, 20), 20))


def test_scores_stay_within_relax_factor_with_large_norm_vectors(uneven_matrix):
    query_ids = np.arange(0, 2000, 20)
    order, radii = vantage_tree.build_tree(uneven_matrix)
    tree = order, uneven_matrix[order], radii
    _, _, scores = vantage_tree.TreeSearch(
        *tree, query_ids, uneven_matrix[query_ids], 20, 1.5
    ).run()
    exact_scores = [
        score
        for *_, score in brute_force_neighbours(
            dict(enumerate(uneven_matrix)), query_ids, 20
        )
    ]
    assert (1.5 * scores >= exact_scores).all()


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [2.0, 5.0]),
        (12, [2.0]),
        (13, [-1.0, 1.0]),
    ]
    vectors = make_embeddings(
        spark, [*enumerate(invalid_vectors), *rows, (None, [9.0, 9.0])]
    )
    vectors = with_conflicting_columns(
        vectors, "shard", "block", "place", "score", "rank"
    )
    actual = neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id <= 10")
    )
    assert_rows(actual, [(10, 1, 11, 2.0), (10, 2, 12, 2.0), (10, 3, 13, -1.0)])


def test_empty_inputs_return_no_neighbours(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    for indexed_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert (
            neighbours.search(neighbours.build_index(indexed_df), query_df).collect()
            == []
        )
    with pytest.raises(ValueError, match="at least 1"):
        neighbours.search(
            neighbours.VectorIndex(empty_df, 1, 1), single_row_df, relax=0.5
        )


def test_query_has_high_recall_against_brute_force(spark, large_dir):
    vectors_by_id = {
        row["vec_id"]: row["embedding"] for row in read_rows(large_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors_by_id, [n for n in vectors_by_id if n % 20 == 0], 20
    )
    result = queries.nearest_neighbours(spark, large_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = result.drop("rank").collect()
    assert len(actual) == len(expected)
    assert len(
        set(actual) & {(query_id, *rest) for query_id, _, *rest in expected}
    ) >= 0.99 * len(expected)
