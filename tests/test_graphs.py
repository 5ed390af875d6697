"""Tests for communities, bipartite core, PageRank and similarity against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from quadpulse.operators import graphs, regulars, similarity
from quadpulse.queries import content
from quadpulse.schemas import STRING, build_schema
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.sources.tables import create_local_df
from tests import brute_force
from tests.helpers import assert_rows, read_rows


def pair_table(spark, pairs):
    return create_local_df(
        spark, sorted(pairs), build_schema(user_id=STRING, target_id=STRING)
    )


def read_attendances(data_dir):
    return brute_force.distinct_pairs(
        read_rows(data_dir, "app_actions"), "qr_scan_success"
    )


def random_pairs(seed, users, targets, count):
    """Generate (user, target) pairs with overlapping IDs to catch code that conflates the two."""
    rng = random.Random(seed)
    return {
        (str(rng.randrange(users)), str(rng.randrange(targets))) for _ in range(count)
    }


def users_by_target(pairs):
    target_users = defaultdict(set)
    for user, target in pairs:
        target_users[target].add(user)
    return target_users


def expected_communities(pairs):
    groups = []
    for users in users_by_target(pairs).values():
        overlapping = [group for group in groups if group[0] & users]
        merged = users.union(*(group[0] for group in overlapping))
        groups = [group for group in groups if group not in overlapping]
        groups.append((merged, 1 + sum(group[1] for group in overlapping)))
    return [
        (user, min(users), len(users), n_events)
        for users, n_events in groups
        for user in users
    ]


def expected_core(pairs):
    def count_degrees(edges):
        return Counter(
            v for user, event in edges for v in (("user", user), ("event", event))
        )

    core, previous = pairs, None
    while core != previous:
        previous, degree = core, count_degrees(core)
        core = {
            (u, e)
            for u, e in core
            if degree["user", u] >= 3 and degree["event", e] >= 5
        }
    full_degrees = count_degrees(pairs)
    return [(*v, degree, full_degrees[v]) for v, degree in count_degrees(core).items()]


def pairwise_overlaps(pairs):
    """Return (target, other target, shared user count, Jaccard) for every ordered target pair."""
    return [
        (a, b, len(users_a & users_b), len(users_a & users_b) / len(users_a | users_b))
        for (a, users_a), (b, users_b) in permutations(
            users_by_target(pairs).items(), 2
        )
    ]


def expected_top_five_similar(pairs, min_shared):
    expected, ranks = [], Counter()
    for a, b, shared, jaccard in sorted(
        pairwise_overlaps(pairs), key=lambda o: (-o[3], -o[2], o[1])
    ):
        if shared >= min_shared and ranks[a] < 5:
            ranks[a] += 1
            expected.append((a, ranks[a], b, shared, jaccard))
    return expected


def test_communities_match_brute_force(spark, data_dir):
    expected = expected_communities(read_attendances(data_dir))
    assert_rows(content.attendance_communities(spark, data_dir), expected)


def test_finds_many_small_communities(spark):
    pairs = random_pairs(1, users=400, targets=400, count=420)
    assert_rows(
        graphs.find_communities(pair_table(spark, pairs)), expected_communities(pairs)
    )


def test_long_chain_forms_single_community(spark):
    users = [f"{n:04d}" for n in random.Random(2).sample(range(2000), 2000)]
    pairs = {
        (user, str(n + offset)) for n, user in enumerate(users) for offset in (0, 1)
    }
    result_df = (
        graphs.find_communities(pair_table(spark, pairs)).drop("user_id").distinct()
    )
    assert_rows(result_df, [("0000", 2000, 2001)])


def test_bipartite_core_matches_brute_force(spark, data_dir):
    assert_rows(
        content.attendance_core(spark, data_dir),
        expected_core(read_attendances(data_dir)),
    )


@pytest.mark.parametrize("count", [330, 480])
def test_bipartite_core_handles_slow_convergence_and_empty_result(spark, count):
    pairs = random_pairs(4, users=100, targets=60, count=count)
    assert_rows(graphs.bipartite_core(pair_table(spark, pairs)), expected_core(pairs))


def test_author_influence_matches_reference_pagerank(spark, data_dir):
    actions = sorted(
        read_rows(data_dir, "app_actions"), key=lambda row: -row["arrival_no"]
    )
    post_starts = (a for a in actions if a["event_type"] == "create_post_start")
    authors = {
        a["target_id"]: a["user_id"] for a in post_starts if a["user_id"] is not None
    }
    likes = brute_force.distinct_pairs(actions, "like")
    edges = Counter(
        (u, authors[post]) for u, post in likes if authors.get(post, u) != u
    )
    out_weights = Counter(source for source, _ in edges.elements())
    scores = {user: 1.0 for edge in edges for user in edge}
    for _ in range(20):
        dangling_share = sum(scores[u] for u in scores if u not in out_weights) / len(
            scores
        )
        contributions = dict.fromkeys(scores, dangling_share)
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {user: 0.15 + 0.85 * total for user, total in contributions.items()}
    in_degrees = Counter(target for _, target in edges)
    expected = [(user, in_degrees[user], scores[user]) for user in scores]
    assert_rows(content.author_influence(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("regular_from", "min_shared"), [(0, 2), (3, 2), (6, 1), (1000, 2)]
)
def test_audience_similarity_is_exact_with_high_degree_users(
    spark, monkeypatch, regular_from, min_shared
):
    monkeypatch.setattr(similarity, "REGULAR_EVENTS", regular_from)
    monkeypatch.setattr(regulars, "BLOCK_EVENTS", 25)
    pairs = random_pairs(5, users=60, targets=80, count=200)
    for user, step in {"all": 1, "all too": 1, "half": 2, "third": 3}.items():
        pairs |= {(user, str(event)) for event in range(0, 90, step)}
    result_df = similarity.find_similar_audiences(
        pair_table(spark, pairs), min_shared=min_shared
    )
    assert_rows(result_df, expected_top_five_similar(pairs, min_shared))


def test_candidate_count_scales_linearly_with_high_degree_users(spark, monkeypatch):
    candidate_counts = []

    def record_candidate_count(*args):
        candidates_df = write_scratch_table(regulars.best_through_regulars(*args))
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(similarity, "best_through_regulars", record_candidate_count)
    for n_events in (500, 1000):
        rng = random.Random(n_events)
        pairs = {
            (f"r{n}", str(e))
            for n in range(40)
            for e in range(n_events)
            if rng.random() < 0.33
        }
        pairs |= random_pairs(7, users=n_events, targets=n_events, count=3 * n_events)
        result_df = similarity.find_similar_audiences(pair_table(spark, pairs))
        if n_events == 500:
            assert_rows(result_df, expected_top_five_similar(pairs, min_shared=2))
    assert candidate_counts[1] < min(2.3 * candidate_counts[0], 1000 * 999 / 15)


@pytest.mark.usefixtures("tiny_pieces")
def test_finds_all_similar_pairs_with_skewed_posts_and_users(spark):
    pairs = random_pairs(6, users=25, targets=150, count=520)
    pairs |= {("eager", str(post)) for post in range(150)}
    pairs |= {(str(user), "viral") for user in range(400)}
    pairs |= {(str(user), "viral too") for user in range(200, 500)}
    like_counts = Counter(post for _, post in pairs)
    expected = [
        (a, b, shared, jaccard)
        for a, b, shared, jaccard in pairwise_overlaps(pairs)
        if a < b and jaccard >= 0.4 and min(like_counts[a], like_counts[b]) >= 3
    ]
    assert ("viral", "viral too", 200, 0.4) in expected
    assert_rows(similarity.find_similar_posts(pair_table(spark, pairs)), expected)
