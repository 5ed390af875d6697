"""Tests for the on-disk results of cleanup, deleted-user erasure and reconciliation."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from quadpulse.functions.calendar import DAY, WEEK, date_to_day_number, to_utc_datetime
from quadpulse.operators import dashboard, weekly
from quadpulse.plans import erasure, reconciliation
from quadpulse.plans.daily import DailyJob
from quadpulse.queries import upkeep
from quadpulse.queries.defaults import NOW
from quadpulse.schemas import TABLE_SCHEMAS
from quadpulse.sources import folders
from quadpulse.sources.tables import create_local_df
from tests import brute_force
from tests.helpers import (
    action,
    action_table,
    assert_rows,
    with_read_counter,
    with_arrival_numbers,
    read_rows,
    write_tables,
)


def test_cleanup_retains_only_latest_versions(spark, odd_dir):
    store, seen_keys, expected = brute_force.InMemorySummaryStore(odd_dir), set(), []
    actions = sorted(
        read_rows(odd_dir, "app_actions"), key=lambda row: row["arrival_no"]
    )
    for run_date in (date(2026, 12, 31), date(2027, 1, 1), date(2027, 1, 4)):
        now = date_to_day_number(run_date) * DAY
        recent_actions = [
            row for row in actions if now - WEEK <= (row["server_timestamp"] or 0) < now
        ]
        store.write(now, brute_force.summarize(recent_actions))
        seen_keys |= set(store.files)
        store.evict()
        row_counts = {key: len(rows) for key, (_, rows) in store.files.items()}
        expected += [
            (run_date, *key, key in row_counts, row_counts.get(key, 0), 1)
            for key in seen_keys
        ]
    assert_rows(upkeep.store_cleanup(spark, odd_dir), expected)


def test_cleanup_reports_but_keeps_folders_from_other_processes(
    spark, tmp_path, monkeypatch
):
    job = DailyJob(spark, str(tmp_path))
    sections = dashboard.weekly_sections(
        weekly.summarize(action_table(spark, [action("like")]))
    )
    job.publish(sections, to_utc_datetime(NOW))
    monkeypatch.setattr(folders, "_own_folders", set())
    for _ in range(2):
        job.publish(sections, to_utc_datetime(NOW))
    removed_by_folder = dict(job.clean_up(to_utc_datetime(NOW)).collect())
    assert sorted(removed_by_folder.values()) == [False, True]
    assert all(
        Path(folder).exists() != removed
        for folder, removed in removed_by_folder.items()
    )
    assert [row.removed for row in job.clean_up(to_utc_datetime(NOW)).collect()] == [
        False
    ]


def test_erasure_keeps_only_anonymized_activity_for_deleted_users(spark, tmp_path):
    def make_actions(deleted_user_id, year):
        return with_arrival_numbers(
            [
                action("like", deleted_user_id, "gone", year=year),
                action("profile_press", "here", deleted_user_id, year="Junior"),
                action("profile_press", None, "here", year="Junior"),
            ]
        )

    def make_event_weeks(*attendees):
        return [("w", "e", 1, 2, list(attendees)), ("w", "f", 3, 4, None)]

    students = [("w", user, "Senior", ["e"], 1, 1) for user in ("here", "gone", "HERE")]
    before = {
        "app_actions": make_actions("gone", "Senior"),
        "stored_student_weeks": students,
        "stored_event_weeks": make_event_weeks(
            "here", "gone", None, "", "also", "gone", "here"
        ),
    }
    tables = {
        name: create_local_df(spark, rows, TABLE_SCHEMAS[name])
        for name, rows in before.items()
    }
    users = create_local_df(
        spark, [("here", "", ""), ("also", "", "")], TABLE_SCHEMAS["app_users"]
    )
    report = erasure.erase_deleted_users(tables, users, str(tmp_path))

    after = (
        make_actions(None, None),
        students[:1],
        make_event_weeks("here", None, "also", "here"),
    )
    for name, rows in zip(before, after):
        assert_rows(spark.read.parquet(str(tmp_path / name)), rows)
    expected = [
        ("like", 1, 1, 0),
        ("profile_press", 1, 2, 1),
        ("w", 2, 1, 1),
        ("w", 3, 2, 2),
    ]
    assert_rows(report.drop("source"), expected)


def erasure_inputs(spark, actions, students=(), events=()):
    """Return the erasure input tables and a users table whose only user, `here`, is duplicated."""
    rows = dict(zip(erasure.SLICE_COLUMNS, (actions, students, events)))
    tables = {
        name: create_local_df(spark, rows[name], TABLE_SCHEMAS[name]) for name in rows
    }
    user_rows = [("here", "", ""), ("here", "", ""), (None, "", "")]
    return tables, create_local_df(spark, user_rows, TABLE_SCHEMAS["app_users"])


def test_erasure_scans_actions_once_to_find_ids_and_once_to_copy(spark, tmp_path):
    actions = with_arrival_numbers(
        [action("like", "gone"), action("profile_press", "here", "gone")]
    )
    tables, users = erasure_inputs(spark, actions)
    tables["app_actions"], read_counter = with_read_counter(tables["app_actions"])
    erasure.erase_deleted_users(tables, users, str(tmp_path))
    assert read_counter.value == 2 * len(actions)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erasure_counts_nulls_and_duplicates_with_any_join_strategy(
    spark, tmp_path, broadcast_limit
):
    def make_actions(deleted_user_id):
        press = action("profile_press", deleted_user_id, deleted_user_id)
        return (
            with_arrival_numbers(
                [press, action(None, "here", "gone"), action("like", None)]
            )
            * 2
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    students = [
        ("emptied", "gone", None, None, 0, 0),
        (None, None, None, None, 0, 0),
    ] * 2
    events = [("w", "e", 0, 0, ["", None, "here"]), (None, None, 0, 0, [])] * 2
    inputs = erasure_inputs(session, make_actions("gone"), students, events)
    expected = [
        ("app_actions", "profile_press", 4, 2, 0),
        ("app_actions", None, 0, 2, 1),
        ("app_actions", "like", 0, 2, 0),
        ("stored_student_weeks", "emptied", 2, 0, 0),
        ("stored_student_weeks", None, 0, 2, 0),
        ("stored_event_weeks", "w", 2, 2, 1),
        ("stored_event_weeks", None, 0, 2, 0),
    ]
    assert_rows(erasure.erase_deleted_users(*inputs, str(tmp_path)), expected)
    assert_rows(spark.read.parquet(str(tmp_path / "app_actions")), make_actions(None))


def test_erasure_fails_without_writing_report_if_deleted_ids_remain(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure, "_anonymous_actions", lambda actions, _: actions)
    inputs = erasure_inputs(
        spark, with_arrival_numbers([action("profile_press", "here", "gone")])
    )
    with pytest.raises(RuntimeError, match="still name departed students"):
        erasure.erase_deleted_users(*inputs, str(tmp_path))
    assert not (tmp_path / "report").exists()


def test_erasure_fails_if_users_table_is_missing(spark, tmp_path):
    folder = write_tables(tmp_path, dict.fromkeys(erasure.SLICE_COLUMNS, []))
    with pytest.raises(AnalysisException, match="app_users"):
        upkeep.erase_departed_students(spark, folder)


def test_reconciliation_writes_unmatched_attendances_with_source_side(spark, tmp_path):
    students = [
        ("w", "u", None, ["e", "e", "f", None], 0, 0),
        ("other", "u", None, ["e"], 0, 0),
    ]
    events = [("w", "e", 0, 0, ["v", "u", ""])]
    tables = {
        "students": create_local_df(
            spark, students, TABLE_SCHEMAS["stored_student_weeks"]
        ),
        "events": create_local_df(spark, events, TABLE_SCHEMAS["stored_event_weeks"]),
    }
    counts = reconciliation.reconcile(tables, ["w"], str(tmp_path))
    assert_rows(counts, [("w", "e", 1, 0, 2, 30), ("w", "f", 0, 1, 0, -15)])
    unmatched = [
        ("w", "v", "e", "event"),
        ("w", "", "e", "event"),
        ("w", "u", "f", "student"),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "unmatched")), unmatched)
