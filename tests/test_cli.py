"""Tests for CLI commands, run in-process on the shared test SparkSession."""

import json

import pytest

from quadpulse import cli
from quadpulse.operators import dashboard
from quadpulse.plans.daily_counts import DailyCounts
from quadpulse.queries.defaults import NOW
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.streaming.engagement import EventTurnout
from tests.helpers import (
    action,
    assert_rows,
    read_committed_document,
    log_line,
    with_arrival_numbers,
    read_document,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Provide a CLI runner that replaces @ with `tmp_path` and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in line.split()]
    )


def test_generate_daily_and_export_produce_document(run, tmp_path):
    assert run(f"generate --lines 500 --to @/bucket --now {NOW}") == 0
    assert run(f"daily --segments @/bucket --output @/out --now {NOW}") == 0
    assert run("export --output @/out --to @/document") == 0
    scores = [
        s["total_score"]
        for s in read_document(tmp_path / "document")["student_leaderboard"]
    ]
    assert len(scores) == 10
    assert scores == sorted(scores, reverse=True)


def test_local_log_run_carries_forward_adopted_monthly_data(run, tmp_path, capsys):
    (tmp_path / "old.json").write_text(
        json.dumps({"monthly": {"students": [{"user_id": "old"}]}})
    )
    (tmp_path / "hot.log").write_text(log_line(e="like", u="new"))
    assert run("adopt --output @/out --document @/old.json") == 0
    assert run(f"daily --local-log @/hot.log --output @/out --now {NOW + 86400}") == 0
    assert run("export --output @/out --to @/document") == 0
    document = read_document(tmp_path / "document")
    assert document["student_leaderboard"][0]["user_id"] == "new"
    assert document["monthly"]["students"][0]["user_id"] == "old"

    assert run("expired --output @/out") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


@pytest.mark.parametrize(
    "line",
    [
        "daily --output @/out",
        "daily --output @/out --local-log @/missing.log",
        "export --output @/out --to @/document",
        "query report_calendar --data @/missing",
        "stream event-turnout --landing @ --store @/live",
    ],
)
def test_failed_command_returns_exit_code_one(run, line):
    assert run(line) == 1


def test_non_lookup_failure_preserves_previous_document(
    run, odd_dir, tmp_path, monkeypatch
):
    (tmp_path / "hot.log").write_text(log_line(e="like", u="a"))
    daily_command = (
        f"daily --local-log @/hot.log --lookups {odd_dir} --output @/out --now"
    )
    assert run(f"{daily_command} {NOW + 86400}") == 0
    before = read_committed_document(tmp_path / "out/dashboard")

    original_entries = dashboard.entries
    failing_filter = "assert_true(place < 0) IS NULL"
    monkeypatch.setattr(
        dashboard,
        "entries",
        lambda sections: original_entries(sections).where(failing_filter),
    )
    assert run(f"{daily_command} {NOW + 2 * 86400}") == 1
    assert read_committed_document(tmp_path / "out/dashboard") == before


def test_action_table_commands(spark, run, tmp_path):
    actions = with_arrival_numbers([action("rsvp_success", target="e")])
    write_tables(tmp_path / "data", {"app_actions": actions})
    write_tables(tmp_path / "names", {"campus_events": [("e", "Open day")]})

    assert run(f"query trailing_days --data @/data --to @/rows --now {NOW}") == 0
    assert_rows(spark.read.parquet(str(tmp_path / "rows")), actions)
    assert run("query trailing_days --data @/data --to @/rows") == 1

    assert run("backfill --data @/data --store @/weeks") == 0
    assert len(SummaryStore(spark, str(tmp_path / "weeks")).summaries()) == 3

    assert run("merge-counts --data @/data --store @/counts") == 0
    assert DailyCounts(spark, str(tmp_path / "counts")).read().first().actions == 1

    assert (
        run("stream event-turnout --landing @/data --store @/live --lookups @/names")
        == 0
    )
    turnout_df = EventTurnout(spark, str(tmp_path / "live"), events=None).read()
    assert_rows(turnout_df, [("e", "Open day", 1, 0, 0.0)])
