"""Tests that evaluate models on held-out outcomes and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quadpulse.functions.calendar import DAY, HOUR
from quadpulse.models import (
    abuse,
    class_year,
    clusters,
    forecasts,
    paths,
    recommendations,
)
from quadpulse.queries import estimates
from quadpulse.queries.defaults import NOW
from quadpulse.queries.estimates import CUTOFF
from quadpulse.sources.scratch import IterationState
from quadpulse.sources.tables import read_actions
from quadpulse.vocabulary import CLASS_YEARS
from tests import brute_force
from tests.helpers import action, action_table, assert_rows, read_rows

FORTNIGHT = 14 * DAY


def read_ordered_actions(data_dir):
    return sorted(read_rows(data_dir, "app_actions"), key=lambda row: row["arrival_no"])


@pytest.fixture(scope="module")
def history(large_dir):
    return read_ordered_actions(large_dir)


def filter_time_range(actions, start, end):
    timestamped = (a for a in actions if a["server_timestamp"] is not None)
    return [a for a in timestamped if start <= a["server_timestamp"] < end]


def assert_prediction_quality(probabilities, positive_keys, least_auc):
    scores = pd.Series(list(probabilities.values()))
    labels = np.array([key in positive_keys for key in probabilities])
    n_pos, n_neg = labels.sum(), (~labels).sum()
    auc = (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert scores.between(0, 1).all()
    assert auc >= least_auc
    assert abs(scores.mean() - labels.mean()) <= 0.15


def test_rsvp_show_model_meets_quality_thresholds(spark, large_dir, history):
    rsvps = brute_force.distinct_pairs(
        filter_time_range(history, CUTOFF - FORTNIGHT, CUTOFF), "rsvp_success"
    )
    attended_before = brute_force.distinct_pairs(
        filter_time_range(history, -np.inf, CUTOFF), "qr_scan_success"
    )
    attended = brute_force.distinct_pairs(
        filter_time_range(history, CUTOFF, CUTOFF + FORTNIGHT), "qr_scan_success"
    )
    predictions = {
        row[:2]: row[2] for row in estimates.rsvp_show_model(spark, large_dir).collect()
    }
    assert predictions.keys() == rsvps - attended_before
    assert_prediction_quality(predictions, attended, least_auc=0.65)


def test_lapse_model_meets_quality_thresholds(spark, large_dir, history):
    recent_counts = Counter(
        a["user_id"] for a in filter_time_range(history, CUTOFF - 28 * DAY, CUTOFF)
    )
    del recent_counts[None]
    retained_users = {
        a["user_id"] for a in filter_time_range(history, CUTOFF, CUTOFF + FORTNIGHT)
    }
    rows = estimates.student_lapse_model(spark, large_dir).collect()
    assert {row.user_id: row.recent_actions for row in rows} == recent_counts
    predictions = {row.user_id: row.lapse_probability for row in rows}
    assert_prediction_quality(
        predictions, recent_counts.keys() - retained_users, least_auc=0.68
    )


def test_turnout_forecast_beats_rsvp_count_baseline(spark, large_dir, history):
    def get_targets(actions, event_type):
        return {a["target_id"] for a in actions if a["event_type"] == event_type} - {
            None
        }

    def count_users(actions, event_type):
        return Counter(
            event for _, event in brute_force.distinct_pairs(actions, event_type)
        )

    past_actions = filter_time_range(history, -np.inf, CUTOFF)
    rsvp_events = get_targets(
        filter_time_range(past_actions, CUTOFF - FORTNIGHT, CUTOFF), "rsvp_success"
    )
    rsvp_counts = count_users(past_actions, "rsvp_success")
    turnout = count_users(
        filter_time_range(history, CUTOFF, CUTOFF + FORTNIGHT), "qr_scan_success"
    )
    events, baseline, forecast = zip(
        *estimates.event_turnout_forecast(spark, large_dir).collect()
    )
    assert sorted(events) == sorted(
        rsvp_events - get_targets(past_actions, "qr_scan_success")
    )
    assert list(baseline) == [rsvp_counts[event] for event in events]
    actual = np.log1p([turnout[event] for event in events])
    assert min(forecast) >= 0
    assert (
        np.abs(np.log1p(forecast) - actual).mean()
        < np.abs(np.log1p(baseline) - actual).mean()
    )


@pytest.mark.parametrize(
    "model",
    [
        forecasts.show_probability,
        forecasts.lapse_probability,
        forecasts.turnout_forecast,
    ],
)
def test_forecasts_ignore_actions_at_or_after_cutoff(spark, data_dir, model):
    actions = read_actions(spark, data_dir)
    expected = model(
        actions.where(F.col("server_timestamp") < CUTOFF), CUTOFF
    ).collect()
    assert all(np.isfinite(row[2]) for row in expected)
    assert_rows(model(actions, CUTOFF), map(tuple, expected))


def split_attendances(actions):
    """Return (train, held_out), holding out the last event of students with at least three."""
    attended = defaultdict(dict)
    for a in actions:
        if a["event_type"] == "qr_scan_success" and None not in (
            a["user_id"],
            a["target_id"],
        ):
            attended[a["user_id"]][a["target_id"]] = True
    held_out = {
        user: events.popitem()[0]
        for user, events in attended.items()
        if len(events) >= 3
    }
    return attended, held_out


def validate_recommendations(rows, train):
    """Check ranks, eligibility and score order, then return each student's recommended events."""
    known_events = set().union(*train.values())
    recs_by_user = defaultdict(list)
    for user, *entry in sorted(rows):
        recs_by_user[user].append(entry)
    for user, attended in train.items():
        eligible = known_events - set(attended)
        ranks, events, scores = (
            [entry[n] for entry in recs_by_user[user]] for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(eligible)) + 1))
        assert len(eligible.intersection(events)) == len(events)
        assert scores == sorted(scores, reverse=True)
    return {
        user: [entry[1] for entry in entries] for user, entries in recs_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_dir, history):
    train, held_out = split_attendances(history)
    recs_by_user = validate_recommendations(
        estimates.event_recommendations(spark, large_dir).collect(), train
    )
    counts = Counter(event for events in train.values() for event in events)
    popular_events = sorted(counts, key=lambda event: (-counts[event], event))
    test_events = {
        user: event for user, event in held_out.items() if event != popular_events[0]
    }
    model_hits = sum(event in recs_by_user[user] for user, event in test_events.items())
    baseline_hits = sum(
        event
        in [candidate for candidate in popular_events if candidate not in train[user]][
            :10
        ]
        for user, event in test_events.items()
    )
    assert model_hits > 2 * baseline_hits


def test_recommendations_fill_top_k_until_eligible_events_exhausted(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_CHUNK", 4)
    train, _ = split_attendances(read_ordered_actions(odd_dir))
    validate_recommendations(
        estimates.event_recommendations(spark, odd_dir).collect(), train
    )


def test_segments_are_compact_with_exact_centroid_distances(spark, large_dir, history):
    counts = Counter((a["user_id"], a["event_type"]) for a in history)
    users, segments, distances = zip(
        *estimates.student_segments(spark, large_dir).collect()
    )
    assert sorted(users) == sorted({user for user, _ in counts} - {None})
    features = np.log1p(
        [[counts[u, event_type] for event_type in clusters.BEHAVIOURS] for u in users]
    )
    features, segments = (features - features.mean(0)) / features.std(0), np.array(
        segments
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(users)), segments])
    assert (centroid_distances.argmin(1) == segments).mean() >= 0.95
    assert np.square(distances).sum() <= 0.45 * np.square(features).sum()


def test_students_with_identical_features_share_one_segment(spark):
    actions = action_table(
        spark, [action("like", user) for user in ("", "a", "b", None)]
    )
    assert_rows(
        clusters.behaviour_segments(actions),
        [(user, 0, 0.0) for user in ("", "a", "b")],
    )


def test_class_year_inference_beats_majority_class_baseline(spark, large_dir, history):
    actions = [a for a in history if a["user_id"] is not None]
    labels = {
        a["user_id"]: a["college_year"]
        for a in actions
        if a["college_year"] in CLASS_YEARS
    }
    held_out = {user for user in labels if user.endswith(("0", "1", "2", "3"))}
    unlabelled = {a["user_id"] for a in actions} - labels.keys()
    rows = estimates.class_year_inference(spark, large_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (u, u in labels) for u in held_out | unlabelled
    )
    assert {row.predicted_year for row in rows} <= set(CLASS_YEARS)
    majority_class = Counter(
        labels[user] for user in labels.keys() - held_out
    ).most_common(1)[0][0]
    accuracy = np.mean(
        [row.predicted_year == labels[row.user_id] for row in rows if row.held_out]
    )
    assert (
        accuracy >= np.mean([labels[user] == majority_class for user in held_out]) + 0.1
    )


def test_held_out_class_years_do_not_leak_into_model(spark, odd_dir):
    actions = read_actions(spark, odd_dir)
    held_out = F.col("user_id").rlike("[0-3]$")
    year = F.col("college_year")
    masked_year = F.when(held_out & year.isin(*CLASS_YEARS), "Junior").otherwise(year)
    expected_df = class_year.infer_class_years(
        actions.withColumn("college_year", masked_year), held_out
    )
    assert_rows(
        class_year.infer_class_years(actions, held_out),
        map(tuple, expected_df.collect()),
    )


def test_injected_abusive_accounts_rank_near_top(spark, sample_dir):
    # Inject three synthetic abusive accounts.
    injected = [action("like", "farmer", "p", NOW - 500 + n // 3) for n in range(300)]
    injected += [
        action("qr_scan_success", "forger", f"e{n}", NOW - n * DAY) for n in range(60)
    ]
    injected += [
        action("pull_to_refresh", "machine", at=NOW - n * HOUR) for n in range(900)
    ]
    actions = read_actions(spark, sample_dir).union(action_table(spark, injected))
    rows = {row.user_id: row for row in abuse.rank_accounts_by_abuse(actions).collect()}
    assert sorted(row.place for row in rows.values()) == list(range(1, len(rows) + 1))
    assert all(rows[user].place <= 6 for user in ("farmer", "forger", "machine"))
    assert rows["farmer"].main_signal in ("repeated_likes", "scoring_burst")
    assert rows["forger"].main_signal == "unbooked_check_ins"
    assert rows["machine"].main_signal == "active_hours"
    assert sum(row.main_signal is not None for row in rows.values()) <= 0.05 * len(rows)


def expected_path_probabilities(actions):
    timelines = defaultdict(list)
    transitions = defaultdict(Counter)
    for a in actions:
        if None not in (a["user_id"], a["server_timestamp"]):
            step = a["server_timestamp"], a["arrival_no"], a["event_type"]
            timelines[a["user_id"]].append(step)
    for timeline in map(sorted, timelines.values()):
        for (ts, _, src), (next_ts, _, dst) in zip(
            timeline, [*timeline[1:], (np.inf, 0, "")]
        ):
            transitions[src][dst if next_ts - ts <= 1800 else None] += 1
    probs = defaultdict(float, rsvp_success=1.0)
    for _ in range(5000):
        for src, counts in transitions.items():
            if src != "rsvp_success":
                probs[src] = (
                    sum(probs[dst] * n for dst, n in counts.items()) / counts.total()
                )
    return [(src, counts.total(), probs[src]) for src, counts in transitions.items()]


def test_path_probabilities_match_brute_force(spark, data_dir):
    expected = expected_path_probabilities(read_rows(data_dir, "app_actions"))
    assert_rows(estimates.rsvp_path_probability(spark, data_dir), expected)


def test_probability_is_exactly_zero_when_goal_is_unreachable(spark):
    visits = ["a a b rsvp_success c", "b c", "c d c d", *["a"] * 30]
    steps = [
        action(state, f"u{n}")
        for n, visit in enumerate(visits)
        for state in visit.split()
    ]
    actions = action_table(spark, steps)
    result_df = paths.goal_probability(actions)
    assert_rows(
        result_df,
        expected_path_probabilities([row.asDict() for row in actions.collect()]),
    )
    assert_rows(
        result_df.where("probability = 0").select("event_type"), [("c",), ("d",)]
    )


def test_long_chain_with_self_loop_converges_in_few_iterations(spark, monkeypatch):
    row_counts = []
    original_advance = IterationState.advance

    def advance_and_record_count(iteration_state, df):
        materialized_df = original_advance(iteration_state, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(IterationState, "advance", advance_and_record_count)
    chain = [f"step {n}" for n in range(2600)]
    spokes = [f"stray {n}" for n in range(300)]
    visits = [
        [*chain, *["sticky"] * 1000, "rsvp_success"],
        ["sticky"] * 1000,
        [
            *(state for spoke in spokes for state in ("hub", spoke)),
            "hub",
            "rsvp_success",
        ],
        *[["hub"]] * 3,
    ]
    steps = [
        action(state, f"u{n}") for n, visit in enumerate(visits) for state in visit
    ]
    expected = [(state, 1, 0.5) for state in chain] + [
        (state, 1, 0.25) for state in spokes
    ]
    expected += [("sticky", 2000, 0.5), ("hub", 304, 0.25), ("rsvp_success", 2, 1.0)]
    assert_rows(paths.goal_probability(action_table(spark, steps)), expected)
    assert len(row_counts) <= 30 and max(row_counts) < 4000
