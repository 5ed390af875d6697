from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from quadpulse.llm import linking, queries
from quadpulse.llm.embedding_dedup import find_near_duplicates, spherical_k_means
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import (
    connected_components,
    make_embeddings,
    with_conflicting_columns,
)


def brute_force_dedup(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    components = connected_components(
        range(len(matrix)), unit_vectors @ unit_vectors.T >= 0.95
    )
    return [(n, degree, root, n == root) for n, (degree, root) in components.items()]


def test_reach_one_finds_all_pairs_across_cells_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 5)) * rng.uniform(0.1, 9, (900, 1))
    matrix[::3] = matrix[0] / np.linalg.norm(matrix[0]) + rng.normal(size=(300, 5)) / 10
    matrix[1::30] = matrix[3]
    vectors = make_embeddings(spark, enumerate(matrix.tolist()))
    assert_rows(
        find_near_duplicates(vectors, cells=30, reach=1, block_rows=40),
        brute_force_dedup(matrix),
    )


def test_default_reach_finds_near_threshold_pairs_in_high_dimensions(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1000, 64))
    matrix = np.vstack([originals, originals + 0.31 * rng.normal(size=originals.shape)])
    expected = brute_force_dedup(matrix)
    assert 600 < sum(degree for _, degree, _, _ in expected) < 1800
    assert_rows(
        find_near_duplicates(
            make_embeddings(spark, enumerate(matrix.tolist())), cells=44
        ),
        expected,
    )


@pytest.mark.parametrize("width", [8, 16])
def test_default_reach_finds_near_threshold_pairs_in_low_dimensions(spark, width):
    originals, orthogonal = np.random.default_rng(4).normal(size=(2, 1000, width))
    originals /= np.linalg.norm(originals, axis=1, keepdims=True)
    orthogonal -= (orthogonal * originals).sum(axis=1, keepdims=True) * originals
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    matrix = np.vstack(
        [originals, 0.952 * originals + np.sqrt(1 - 0.952**2) * orthogonal]
    )
    vectors = make_embeddings(spark, enumerate(matrix.tolist()))
    assert_rows(find_near_duplicates(vectors, cells=44), brute_force_dedup(matrix))


def test_shuffle_does_not_replicate_vectors_per_probed_cell(spark):
    cores = spark.sparkContext.defaultParallelism
    matrix = np.random.default_rng(5).normal(size=(1000 * cores, 64))
    with patch.object(
        linking, "map_groups", wraps=linking.map_groups
    ) as map_groups_spy:
        find_near_duplicates(
            make_embeddings(spark, enumerate(matrix.tolist())), cells=16 * cores
        )
    tiles = map_groups_spy.call_args.args[0]
    assert tiles.count() <= cores * len(matrix)
    assert [name for name, dtype in tiles.dtypes if dtype.startswith("array")] == [
        "embedding"
    ]


@pytest.mark.parametrize("cells", [2, 60])
def test_skewed_shards_are_split_into_small_tiles(spark, cells):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(900, 5))
    matrix[::3] = 1 + rng.normal(size=(300, 5)) / 10
    vectors = make_embeddings(spark, enumerate(matrix.tolist()))
    with patch.object(
        linking, "map_groups", wraps=linking.map_groups
    ) as map_groups_spy:
        assert_rows(
            find_near_duplicates(vectors, cells=cells, block_rows=3),
            brute_force_dedup(matrix),
        )
    tile_sizes = (
        map_groups_spy.call_args.args[0].groupBy("group", "low", "high").count()
    )
    assert tile_sizes.where("count > 250").isEmpty()


def test_cell_boundary_pairs_count_once_with_duplicate_and_invalid_rows(spark):
    """The grid produces many ties, and scalar multiples of one vector yield identical centroids."""
    grid = [point for point in product(np.arange(5.0).tolist(), repeat=3) if any(point)]
    matrix = np.array([*grid, *([n / 7] * 3 for n in range(1, 40))])
    rows = [
        *enumerate(matrix.tolist()),
        (None, [1.0] * 3),
        (-1, None),
        (-2, []),
        (0, None),
    ] * 2
    expected = [*brute_force_dedup(matrix), (-1, 0, -1, True), (-2, 0, -2, True)]
    assert_rows(
        find_near_duplicates(make_embeddings(spark, rows), cells=len(matrix)), expected
    )


def test_cosine_threshold_is_exact_beyond_float32_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(64, 64)))[0]
    cosines = 0.95 + np.tile([[1e-10], [-1e-10]], (16, 1))
    matrix = np.vstack(
        [basis[:32], cosines * basis[:32] + np.sqrt(1 - cosines**2) * basis[32:]]
    )
    actual = find_near_duplicates(
        make_embeddings(spark, enumerate(matrix.tolist())), cells=9
    )
    assert_rows(actual.select("vec_id", "n_links"), [(n, 1 - n % 2) for n in range(64)])


def test_centroids_are_normalized_cell_means(spark):
    rng = np.random.default_rng(3)
    unit_vectors = np.repeat(np.eye(3), 30, axis=0) + rng.normal(size=(90, 3)) / 50
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    sample = make_embeddings(spark, enumerate((unit_vectors * 7).tolist())).toDF(
        "node", "embedding"
    )
    centroids = spherical_k_means(sample, cells=2, width=3, iterations=4)
    sums = [
        unit_vectors[(unit_vectors @ centroids.T).argmax(axis=1) == n].sum(axis=0)
        for n in range(2)
    ]
    assert centroids == pytest.approx(
        sums / np.linalg.norm(sums, axis=1, keepdims=True)
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e200]),
        (22, [0.0, 1e-200]),
        (None, [1.0]),
    ]
    vectors = with_conflicting_columns(
        make_embeddings(spark, [*enumerate(invalid_vectors), *rows]), "node", "cells"
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert_rows(find_near_duplicates(vectors), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert_rows(
        find_near_duplicates(make_embeddings(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert_rows(
        queries.embedding_duplicates(spark, sample_dir), brute_force_dedup(matrix)
    )
