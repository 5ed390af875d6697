"""Tests for action log analyses, using inputs small enough to verify by hand."""

import pytest

from quadpulse.functions.calendar import DAY, HOUR
from quadpulse.queries import content, students, usage
from quadpulse.queries.defaults import NOW
from tests.helpers import action, assert_rows, with_arrival_numbers, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, actions: query(
        spark, write_tables(tmp_path, {"app_actions": with_arrival_numbers(actions)})
    )


def test_funnel_counts_stages_reached_in_chronological_order(run):
    stages = ("view_event", "rsvp_click", "rsvp_success", "qr_scan_success")
    times_by_user = {
        "all at once": ([5], [5], [5], [5]),
        "second click counts": ([10], [9, 12], [11, 13], [12]),
        "skips the click": ([1, 2], [], [3], [4]),
        "never looked": ([], [1], [2], [3]),
        "undated click": ([1], [None], [2], []),
    }
    actions = [
        action(stage, user, "e", ts)
        for user, stage_times in times_by_user.items()
        for stage, times in zip(stages, stage_times)
        for ts in times
    ]
    click_without_view = action("rsvp_click", target="other")
    assert_rows(
        run(content.rsvp_funnel, [*actions[::-1], click_without_view]),
        [("e", 4, 2, 2, 1, 0.25)],
    )


def test_deduplicates_consecutive_retries_within_five_seconds(run):
    actions = [action("like", at=ts) for ts in (10, 0, 5, 16, 16)]
    actions += [action("like", at=1, metric=7), *[action("like", None, at=0)] * 2]
    deduped_df = run(usage.drop_retries, actions).select("arrival_no", "retries")
    assert_rows(deduped_df, [(2, 2), (4, 1), (6, 0), (7, 0), (8, 0)])


@pytest.mark.usefixtures("tiny_pieces")
def test_drop_retries_keeps_duplicates_with_null_user_or_timestamp_under_skew(
    spark, tmp_path
):
    hot_key_rows = [action("like", "stuck", at=n + n // 100 * 10) for n in range(600)]
    null_rows = [
        action("like", None),
        action("like", "stuck", at=None),
        action("like", None, at=None),
    ]
    rows = with_arrival_numbers([*hot_key_rows, action(None, "", ""), *null_rows * 50])
    deduped_df = usage.drop_retries(
        spark, write_tables(tmp_path, {"app_actions": rows + rows[600:]})
    )
    first_attempts = [(*row, 99) for row in rows[:600:100]] + [(*rows[600], 1)]
    assert_rows(deduped_df, first_attempts + [(*row, 0) for row in rows[601:] * 2])


def test_burst_requires_twenty_scoring_actions_within_sixty_seconds(run):
    def make_burst(user, end):
        return [action("like", user, at=100)] * 18 + [
            action("create_post_start", user, at=end)
        ] * 2

    later_burst = [action("like", "farmer", at=500)] * 20
    actions = [
        *make_burst("farmer", 159),
        *later_burst,
        *make_burst("slower", 160),
        action("unlike", at=100),
    ]
    assert_rows(
        run(students.score_farming_bursts, actions), [("farmer", 20, 159, 28, 48)]
    )


def test_cube_counts_distinct_users_in_every_subtotal(run):
    actions = [
        action("like", "u", "p", year="Senior"),
        action("like", "u", "q"),
        action("like", None, None),
        action("like", "undated", "p", at=None),
    ]
    metrics_by_year = {"Senior": (1, 1, 1), "Alumni": (2, 1, 1), None: (3, 1, 2)}
    expected = [
        (week, year, event_type, *metrics)
        for year, metrics in metrics_by_year.items()
        for week in ("2026_w53", None)
        for event_type in ("like", None)
    ]
    assert_rows(run(usage.activity_cube, actions), expected)


def test_traffic_alerts_compare_each_hour_to_trailing_week_median(run):
    hour = NOW - HOUR
    likes = {5: 30, 4: 20, 3: 19, 2: 40, 1: 57}
    actions = [
        action("like", at=hour - days_ago * DAY + n)
        for days_ago in likes
        for n in range(likes[days_ago])
    ]
    levels = [(30, 0, "spike"), (20, 0, "spike"), (19, 0, "normal"), (40, 0, "spike")]
    levels += [(57, 19, "normal"), (0, 20, "drop")]
    expected = [
        (hour - (5 - day) * DAY, "posts", *level) for day, level in enumerate(levels)
    ]
    assert_rows(run(usage.traffic_alerts, actions), expected)


def test_sessions_span_thirty_minute_gaps_and_hour_boundaries(run):
    times_by_user = {
        "stays": (2000, 3800),
        "returns": (1900, 3701),
        "brief": (3700, 3701, 3701, 3705),
    }
    actions = [
        action("like", user, at=ts)
        for user, times in times_by_user.items()
        for ts in times
    ]
    expected = [(0, 1, 1900, 1 + 1600), (HOUR, 3, 3701, 201 + 1 + 6)]
    assert_rows(run(usage.peak_concurrent_students, actions), expected)
