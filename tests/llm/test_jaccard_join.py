from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quadpulse.llm import queries, shingles
from quadpulse.llm.chosen_paths import ChosenPaths
from quadpulse.llm.jaccard_join import deduplicate_by_cluster, cluster_similar_documents
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import (
    make_documents,
    jaccard_components,
    generate_text,
    make_documents_with_ids,
    shingle_set,
    with_conflicting_columns,
)


def brute_force_dedup(texts_by_id):
    components = jaccard_components(texts_by_id)
    return [(n, root, degree, n == root) for n, (degree, root) in components.items()]


def mutate_text(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_intersection_sizes_are_exact_for_common_and_rare_shingles():
    rng = Random(1)
    shared_prefix = generate_text(rng, 30)
    base_texts = [f"{shared_prefix} {generate_text(rng, 40)}" for _ in range(40)]
    texts = [mutate_text(rng, rng.choice(base_texts), 2) for _ in range(120)]
    values, offsets = shingles.shingle_sets(pa.array(texts), 5)
    shingle_sets = list(map(shingle_set, texts))
    expected = np.array(
        [[len(left & right) for right in shingle_sets] for left in shingle_sets]
    )
    assert np.array_equal(np.diff(offsets), expected.diagonal())
    across_blocks = shingles.intersection_sizes(
        values, offsets, slice(10, 50), slice(50, 120)
    )
    within_block = shingles.intersection_sizes(
        values, offsets, slice(5, 120), slice(5, 120)
    )
    assert np.array_equal(across_blocks, expected[10:50, 50:])
    assert np.array_equal(np.triu(within_block, 1), np.triu(expected[5:, 5:], 1))


@pytest.mark.parametrize("recall", [0.7, 0.95])
def test_planned_runs_achieve_target_recall_at_threshold(recall):
    # Each 40-shingle text is a prefix of a 50-shingle text, for a Jaccard similarity of 0.8.
    texts = [
        " ".join(f"w{p}x{n}" for n in range(size))
        for size in (44, 54)
        for p in range(1500)
    ]
    signatures = shingles.minhash_signatures(*shingles.shingle_sets(pa.array(texts), 5))
    match_counts = (signatures[:1500] == signatures[1500:]).sum(axis=1)
    assert match_counts.mean() / shingles.SIGNATURE_LENGTH == pytest.approx(
        0.8, abs=0.005
    )

    search = ChosenPaths(0.8, recall, 250)
    runs = search.runs_needed(np.bincount(match_counts, minlength=129) / 1500, depth=6)
    rows = np.repeat(np.arange(3000), runs)
    paths = np.tile(np.arange(runs), 3000)
    paths += rows % 1500 * runs
    for _ in range(2):
        rows, paths = search.split(signatures, rows, paths)
    colliding_pairs = np.unique(
        rows[(rows < 1500) & np.isin(paths, paths[rows >= 1500])]
    )
    assert recall - 0.02 <= len(colliding_pairs) / 1500 < 1


def test_hot_groups_chains_and_shared_passages_match_brute_force(spark):
    rng = Random(2)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    chain = [generate_text(rng, 120)]
    for _ in range(30):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [mutate_text(rng, base, rng.randint(0, 4)) for _ in range(150)] + chain
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 70))}" for _ in range(120)]
    texts += [generate_text(rng, 60) for _ in range(60)] + [chain[7].upper()] * 40
    rng.shuffle(texts)
    actual = cluster_similar_documents(
        make_documents(spark, texts), bucket_limit=25, block_rows=30
    )
    assert_rows(actual, brute_force_dedup(dict(enumerate(texts))))


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    rng = Random(3)
    numbered_words = [f"w{n}" for n in range(15)]
    long_text = generate_text(rng, 120_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Hi  there",
        "hi\tTHERE ",
        "hi there you",
        long_text,
    ]
    texts += [mutate_text(rng, long_text, 500), long_text[: len(long_text) // 2]]
    texts += [" ".join(numbered_words[:size]) for size in (12, 14, 15)]
    rows = [*enumerate(texts), (4, texts[4]), (5, texts[5]), (None, texts[4])]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows),
        "node",
        "size",
        "group",
        "kept",
        "count",
        "sketch",
    )
    clusters = cluster_similar_documents(docs)
    assert_rows(clusters, brute_force_dedup(dict(enumerate(texts))))
    # A Jaccard similarity of 8/10 meets the threshold; 8/11 does not.
    link_counts = clusters.where("doc_id >= 10").select("doc_id", "n_links")
    assert_rows(link_counts, [(10, 1), (11, 2), (12, 1)])
    deduplicated = deduplicate_by_cluster(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in (0, 1, 2, 3, 4, 6, 7, 9, 10, None)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    assert_rows(queries.jaccard_classes(spark, sample_dir), brute_force_dedup(texts))
