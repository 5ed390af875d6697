"""Tests for weekly and monthly metrics on small inputs with hand-computed results."""

import pytest

from quadpulse.functions.calendar import DAY, WEEK
from quadpulse.operators import monthly, weekly
from quadpulse.operators.periods import filter_trailing_days
from quadpulse.queries.defaults import NOW
from quadpulse.schemas import SUMMARY_SCHEMAS, TABLE_SCHEMAS
from quadpulse.sources.tables import read_actions, create_local_df
from tests.helpers import action, action_table, assert_rows


def test_weekly_summary_handles_walk_ins_no_shows_and_anonymous_views(spark):
    actions = [
        *[action("view_event", None, "quiz")] * 5,
        *(
            action("rsvp_success", user, "quiz")
            for user in ("ines", "omar", "omar", "tao", "wren")
        ),
        *(
            action("qr_scan_success", user, "quiz")
            for user in ("tao", "ines", "tao", None)
        ),
        action("qr_scan_success", "tao", "choir", year="Senior"),
        action("view_event", "wren", "hike", year="Freshman"),
        *[action("create_post_start", "omar", None, year="Junior")] * 2,
        *[action("view_post", None, "lost-keys")] * 6,
        *[action("like", "ines", "lost-keys")] * 3,
        action("view_comments", "wren", "lost-keys"),
        *[action("view_post", "omar", "menu")] * 8,
        action("like", "omar", "menu"),
        action("like", "tao", "unseen"),
    ]
    results = weekly.summarize(action_table(spark, actions))
    assert_rows(
        results["students"],
        [
            ("ines", "Alumni", 1, ["quiz"], 0, 3, 15, 0, 3, 18),
            ("omar", "Junior", 0, [], 2, 1, 0, 10, 1, 11),
            ("tao", "Senior", 2, ["choir", "quiz"], 0, 1, 30, 0, 1, 31),
            ("wren", "Freshman", 0, [], 0, 0, 0, 0, 0, 0),
        ],
    )
    assert_rows(
        results["events"],
        [
            ("quiz", 5, 5, 2, ["ines", "tao"], 2, 2.5, 40.0, 40.0),
            ("choir", 0, 0, 1, ["tao"], 1, 0.0, 0.0, 0.0),
            ("hike", 1, 0, 0, [], 0, 0.0, 0.0, 0.0),
        ],
    )
    posts = [
        ("lost-keys", 6, 3, 1, 66.7),
        ("menu", 8, 1, 0, 12.5),
        ("unseen", 0, 1, 0, 0.0),
    ]
    assert_rows(results["posts"], posts)
    assert_rows(monthly.post_of_the_month(results["posts"]), posts[:1])


def test_student_scores_deduplicate_scans_but_not_likes(spark):
    scans = [
        action("qr_scan_success", target="e", year=y)
        for y in ("Junior", "Senior", None)
    ]
    actions = [*scans, *[action("like", target="p")] * 3, action("unlike", target="p")]
    scores_df = weekly.compute_student_scores(action_table(spark, actions))
    assert_rows(scores_df, [("u", "Senior", 1, ["e"], 0, 3, 15, 0, 3, 18)])


@pytest.mark.parametrize(
    ("rsvps", "attendees", "ratio", "turnout"),
    [(16, 1, 16.0, 6.2), (203, 200, 1.01, 98.5), (1, 3, 0.33, 300.0), (0, 2, 0.0, 0.0)],
)
def test_rates_round_half_to_even_on_scaled_double(
    spark, rsvps, attendees, ratio, turnout
):
    scans = [action("qr_scan_success", f"u{n}", "e") for n in range(attendees)]
    actions = action_table(spark, [action("rsvp_success", target="e")] * rsvps + scans)
    event = weekly.compute_event_performance(actions).first()
    assert (event.rsvp_to_attendance_ratio, event.turnout_vs_rsvp_pct) == (
        ratio,
        turnout,
    )


@pytest.mark.parametrize("ticks", [1, 1000])
def test_trailing_window_has_inclusive_start_and_no_upper_bound(spark, ticks):
    start = (NOW - WEEK) * ticks
    future = (NOW + DAY) * ticks
    timestamps = [start - 1, start, future, None, NOW]
    recent_df = filter_trailing_days(
        action_table(spark, [action("like", at=ts) for ts in timestamps]), NOW
    )
    seconds_only_rows = [(NOW,)] if ticks == 1 else []
    assert_rows(
        recent_df.select("server_timestamp"), [(start,), (future,), *seconds_only_rows]
    )


def test_trailing_window_keeps_all_rows_without_timestamp_column(spark):
    assert filter_trailing_days(spark.range(3), NOW).count() == 3


def test_missing_column_returns_empty_summaries_with_schema(spark):
    actions = action_table(spark, [action("like", target="p")]).drop("target_id")
    for family, summary_df in weekly.summarize(actions).items():
        assert (
            summary_df.schema.simpleString() == SUMMARY_SCHEMAS[family].simpleString()
        )
        assert summary_df.isEmpty()


def test_monthly_rollup_of_single_week_matches_weekly_summary(spark, odd_dir):
    summaries = weekly.summarize(read_actions(spark, odd_dir))
    stored = {
        family: df.selectExpr("*", "'w' AS week_key")
        for family, df in summaries.items()
    }
    for family, monthly_df in monthly.roll_up(stored).items():
        assert_rows(monthly_df, map(tuple, summaries[family].collect()))


def test_monthly_scores_union_event_lists_and_use_latest_class_year(spark):
    weekly_rows = [
        ("w3", "u", None, None, None, 2),
        ("w2", "u", "Alumni", ["b", None], 1, 0),
        ("w1", "u", "Senior", ["b", "a"], 1, None),
    ]
    scores_df = monthly.student_scores(
        create_local_df(spark, weekly_rows, TABLE_SCHEMAS["stored_student_weeks"])
    )
    assert_rows(scores_df, [("u", "Alumni", 2, ["a", "b"], 2, 2, 30, 10, 2, 42)])


def test_monthly_rate_is_computed_from_summed_counts(spark):
    weekly_rows = [("w1", "p", 1, 1, 0), ("w2", "p", 9, 0, 0)]
    posts_df = monthly.post_performance(
        create_local_df(spark, weekly_rows, TABLE_SCHEMAS["stored_post_weeks"])
    )
    assert_rows(posts_df, [("p", 10, 1, 0, 10.0)])
