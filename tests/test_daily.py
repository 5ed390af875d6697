"""End-to-end tests for the daily job and for replaying missed runs."""

import json
from datetime import date, timedelta
from functools import reduce

import pytest

from quadpulse.functions.calendar import DAY, WEEK, date_to_day_number, to_utc_datetime
from quadpulse.layout import FAMILIES, LEADERBOARD, MONTHLY_STUDENTS, SECTIONS, TOP_POST
from quadpulse.operators import dashboard, document_values, monthly, weekly
from quadpulse.operators.dashboard import overview
from quadpulse.plans import summaries
from quadpulse.plans.catch_up import replay_daily_runs
from quadpulse.plans.daily import DailyJob
from quadpulse.queries import dashboards, dashboards_sql
from quadpulse.queries.defaults import NOW
from quadpulse.schemas import SUMMARY_SCHEMAS
from quadpulse.sources import nested_document
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.sources.tables import read_actions
from tests import brute_force
from tests.helpers import (
    action,
    action_table,
    assert_rows,
    read_committed_document,
    log_line,
    gzip_lines,
    read_document,
    read_rows,
    run_sql,
    write_tables,
)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def create_bucket(folder, *lines):
    folder.mkdir()
    (folder / f"segment_{NOW}.log.gz").write_bytes(gzip_lines(*lines))
    return str(folder)


def like_log_lines(count, at=NOW - 1):
    return [log_line(at, e="like", id="p", u="u")] * count


def test_first_of_month_run_refreshes_monthly_sections(spark, data_dir):
    week, store = brute_force.daily_run(data_dir, NOW)
    month = store.month()
    expected = brute_force.published(data_dir, week, month, month["posts"][:1])
    assert_rows(dashboards.daily_run(spark, data_dir), expected)


def test_mid_month_run_carries_forward_monthly_sections(spark, data_dir):
    latest_doc = max(
        read_rows(data_dir, "cache_documents"), key=lambda row: row["doc_id"]
    )
    stored_month = json.loads(latest_doc["body"])["monthly"]
    fields = {
        "students": ("user_id", "college_year", "total_score", None),
        "events": ("target_id", None, "actual_attended", "turnout_vs_rsvp_pct"),
        "posts": ("target_id", None, "views", "engagement_rate_pct"),
    }

    def parse_entry(family, entry):
        values = (
            map(entry.get, fields[family]) if isinstance(entry, dict) else [None] * 4
        )
        field_types = [(str,), (str,), (int,), (float, int)]
        return [
            types[0](v) if type(v) in types else None
            for v, types in zip(values, field_types)
        ]

    month = {
        family: [parse_entry(family, entry) for entry in stored_month[family]]
        for family in fields
    }
    week, _ = brute_force.daily_run(data_dir, NOW + DAY)
    top_post = [parse_entry("posts", stored_month["post_of_the_month"])]
    entries = brute_force.published(data_dir, week, month, top_post)
    expected = [(*entry, entry[0].startswith("monthly")) for entry in entries]
    assert_rows(dashboards.daily_run_carry_forward(spark, data_dir), expected)


def test_dashboard_document_contains_all_section_entries_in_rank_order(spark, odd_dir):
    lines = sorted(dashboards.dashboard_document(spark, odd_dir).collect())
    assert [line.line_no for line in lines] == list(range(1, len(lines) + 1))
    document = json.loads("\n".join(line.line_text for line in lines))
    _, expected = run_sql(
        odd_dir, f"FROM ({dashboards_sql.PUBLISH_DOCUMENT}) ORDER BY place"
    )
    for section in SECTIONS:
        section_data = reduce(dict.get, section.name.split("."), document)
        family_spec = FAMILIES[section.family]
        actual = [
            (entry[family_spec.id_column], entry.get(family_spec.label_column))
            for entry in ([section_data] if section == TOP_POST else section_data)
        ]
        assert actual == [row[2:4] for row in expected if row[0] == section.name]


def test_run_writes_all_outputs_and_is_idempotent(spark, odd_dir, tmp_path):
    job = DailyJob(spark, str(tmp_path / "out"), lookups=odd_dir)
    lines = [log_line(e="qr_scan_success", id="e", u=user) for user in ("y", "x")]
    bucket = create_bucket(tmp_path / "bucket", *lines)
    (tmp_path / "bucket/segment_broken.gz").write_bytes(b"made up, and not gzip")
    result = job.run(NOW, segments=bucket)

    quarantine_df = spark.read.parquet(f"{result.run_folder}/quarantine")
    assert_rows(quarantine_df, [("segment_broken.gz", "corrupt", None)])
    report_df = spark.read.parquet(f"{result.run_folder}/report").where(
        "report = 'events'"
    )
    assert_rows(report_df.drop("report"), [(1, "e", "0", "0", "2", "0.0%")])

    job.publication.export_document(str(tmp_path / "document"))
    document = read_committed_document(tmp_path / "out/dashboard")
    assert document == read_document(tmp_path / "document")
    assert list(document) == [
        "last_updated",
        "student_leaderboard",
        "weekly",
        "monthly",
    ]
    assert document["last_updated"] == "2027-01-01T00:00:00+00:00"
    leaderboard = document["student_leaderboard"]
    assert [student["display_name"] for student in leaderboard] == [
        "User (x)",
        "User (y)",
    ]
    assert list(leaderboard[0]) == [*SUMMARY_SCHEMAS["students"].names, "display_name"]
    assert document["monthly"]["events"][0]["attendee_user_ids"] == ["x", "y"]
    assert document["weekly"]["posts"] == []
    assert document["monthly"]["post_of_the_month"] == {}

    totals_before = collect_tuples(job.control_totals())
    job.run(NOW, segments=bucket)
    assert_rows(job.control_totals(), totals_before)


def test_event_with_over_a_million_attendees_produces_one_row_and_one_entry(
    spark, tmp_path
):
    scans_df = spark.range(1_050_000).selectExpr(
        "'w' AS week_key",
        "'e' AS target_id",
        "'qr_scan_success' AS event_type",
        "hex(id) user_id",
    )
    job = DailyJob(spark, str(tmp_path))
    job.store.replace_weeks(
        {
            **job.store.read(),
            "events": weekly.compute_event_performance(scans_df, by=["week_key"]),
        }
    )
    inventory_df = summaries.build_inventory(job.store).where("family = 'events'")
    assert_rows(inventory_df.select("row_count", "listed_ids"), [(1, 1_050_000)])

    month = dashboard.monthly_sections(monthly.roll_up(job.store.read_month()))
    job.publish(
        {**dashboard.weekly_sections(job.store.read_week("w")), **month},
        to_utc_datetime(NOW),
    )
    document = read_committed_document(tmp_path / "dashboard")
    expected_ids = sorted(f"{number:X}" for number in range(1_050_000))
    for (entry,) in (document["weekly"]["events"], document["monthly"]["events"]):
        assert (entry["actual_attended"], entry["attendee_user_ids"]) == (
            1_050_000,
            expected_ids,
        )


def flatten_json(value, path=""):
    """Flatten a JSON value into the row format returned by `daily_run_document`."""
    if isinstance(value, (dict, list)) and value:
        items = value.items() if isinstance(value, dict) else enumerate(value)
        return [
            row for key, child in items for row in flatten_json(child, f"{path}/{key}")
        ]
    if isinstance(value, (int, float)):
        return [(path, "number", None, float(value))]
    json_type = {str: "string", list: "array", dict: "object"}.get(type(value), "null")
    return [(path, json_type, value if json_type == "string" else None, None)]


def test_multipart_document_round_trips_all_values(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(nested_document, "PART_BYTES", 5000)
    monkeypatch.setattr(dashboards, "scratch_folder", lambda _: str(tmp_path))
    values_df = dashboards.daily_run_document(spark, odd_dir)
    document = read_committed_document(tmp_path / "dashboard")
    assert len(list(tmp_path.glob("dashboard/data/*/document/part-*"))) > 3
    assert_rows(values_df, flatten_json(document))

    week, _ = brute_force.daily_run(odd_dir, NOW)
    ranked_ids = [entry[0] for entry in week["students"]]
    assert [entry["user_id"] for entry in document["student_leaderboard"]] == ranked_ids


def test_monthly_sections_carry_forward_unless_manifest_is_corrupt(spark, tmp_path):
    job = DailyJob(spark, str(tmp_path / "out"))

    def run_and_get_scores(now, count):
        job.run(
            now,
            segments=create_bucket(tmp_path / f"bucket{count}", *like_log_lines(count)),
        )
        sections = map(job.publication.read, (LEADERBOARD, MONTHLY_STUDENTS))
        return [section.first().total_score for section in sections]

    assert run_and_get_scores(NOW + DAY, 1) == [1, 1]
    assert run_and_get_scores(NOW + DAY, 2) == [2, 1]
    (tmp_path / "out/dashboard/manifests/0000000003.json").write_text(
        '{"made up and cut'
    )
    assert run_and_get_scores(NOW + DAY, 3) == [3, 3]


def test_run_interrupted_between_writes_commits_nothing(spark, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    bucket = create_bucket(tmp_path / "bucket", *like_log_lines(2))
    original_stage = SummaryStore.stage

    def stage_students_only(store, df, name):
        if "user_id" not in df.columns:
            raise InterruptedError
        return original_stage(store, df, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SummaryStore, "stage", stage_students_only)
        DailyJob(spark, output).run(NOW, segments=bucket)

    job = DailyJob(spark, output)
    assert job.store.summaries() == []
    assert job.publication.manifest() is None
    orphaned_paths = job.store.expired()
    assert len(orphaned_paths) == 1

    job.run(NOW, segments=bucket)
    totals_df = job.control_totals().where("kind = 'summary'").drop("kind")
    expected = {"students": (1, 2), "events": (0, 0), "posts": (1, 0)}
    assert_rows(
        totals_df,
        [(f"{family}_2026_w53.parquet", *n) for family, n in expected.items()],
    )
    assert job.store.expired() == orphaned_paths


@pytest.mark.parametrize("damage", ["missing", "not parquet"])
def test_only_unreadable_lookup_table_falls_back_to_default_labels(
    spark, tmp_path, damage
):
    write_tables(tmp_path, {"app_users": [("u", "Uma", "Ray")], "campus_events": []})
    if damage == "not parquet":
        (tmp_path / "feed_posts.parquet").write_text("made up for the test")
    job = DailyJob(spark, str(tmp_path / "out"), lookups=str(tmp_path))
    job.run(NOW + DAY, segments=create_bucket(tmp_path / "bucket", *like_log_lines(1)))
    labels_df = overview(job.publication.read()).select("label").dropna()
    assert_rows(labels_df, [("Uma Ray (u)",), ("Post (p)",), ("Post (p)",)])
    assert job.publication.manifest()["unreadable_lookups"] == ["feed_posts"]


def test_logs_without_actions_publish_nothing(spark, tmp_path):
    job = DailyJob(spark, str(tmp_path / "out"))
    result = job.run(NOW, segments=create_bucket(tmp_path / "bucket", log_line(e=None)))
    assert not result.published
    assert job.publication.manifest() is None
    assert job.store.summaries() == []


def test_run_with_only_stale_actions_publishes_empty_sections_and_stores_nothing(
    spark, tmp_path
):
    job = DailyJob(spark, str(tmp_path / "out"))
    job.run(
        NOW,
        segments=create_bucket(
            tmp_path / "bucket", *like_log_lines(1, at=NOW - WEEK - 1)
        ),
    )
    assert [s["entries"] for s in job.publication.manifest()["sections"].values()] == [
        0
    ] * 7
    values_df = document_values.flatten(job.publication.document_lines())
    assert_rows(
        values_df, flatten_json(read_committed_document(tmp_path / "out/dashboard"))
    )
    assert job.expired() == []
    assert job.store.summaries() == []


def replay_day_by_day(actions, start, end):
    """Simulate each daily run in memory and return the run log and final summary store."""
    timestamped = [
        action for action in actions if action["server_timestamp"] is not None
    ]
    timestamped.sort(key=lambda action: action["arrival_no"])
    store = brute_force.InMemorySummaryStore()
    month = {"students": [], "posts": []}
    runs = []

    def compute_totals(students):
        return len(students), sum(entry[2] for entry in students)

    for run_date in (start + timedelta(days) for days in range((end - start).days + 1)):
        now = date_to_day_number(run_date) * DAY
        window_actions = [
            action
            for action in timestamped
            if now - WEEK <= action["server_timestamp"] < now
        ]
        if not window_actions:
            continue
        results = brute_force.summarize(window_actions)
        store.write(now, results)
        evicted = max(store.evict(), default=None)
        refreshed = run_date.day == 1 or not month["students"]
        month = store.month() if refreshed else month
        weekly_totals = compute_totals(
            brute_force.rank_summaries("students", results["students"], monthly=False)
        )
        top_post = month["posts"][0][0] if month["posts"] else None
        metrics = (*weekly_totals, *compute_totals(month["students"]), top_post)
        runs.append(
            (run_date, run_date.strftime("%G_w%V"), evicted, refreshed, *metrics)
        )
    return runs, store


def test_replay_matches_sequential_daily_runs(spark, data_dir):
    actions = read_rows(data_dir, "app_actions")
    runs, _ = replay_day_by_day(actions, date(2026, 11, 20), date(2027, 1, 1))
    assert_rows(dashboards.daily_run_catch_up(spark, data_dir), runs)


def test_replay_handles_idle_days_and_days_without_students(spark, tmp_path):
    actions_df = action_table(
        spark,
        [
            action("view_post", None, "early", NOW - 30 * DAY),
            action("like", "u", "late", NOW - 17 * DAY),
            action("like", "v", "late", NOW - 15 * DAY),
        ],
    )
    start, end = date(2026, 11, 28), date(2027, 1, 1)
    runs, _ = replay_day_by_day(
        [row.asDict() for row in actions_df.collect()], start, end
    )
    assert_rows(
        replay_daily_runs(DailyJob(spark, str(tmp_path)), actions_df, start, end), runs
    )


def test_replay_resumes_from_existing_store_and_dashboard(spark, odd_dir, tmp_path):
    start = date(2026, 11, 20)
    split_date = date(2026, 12, 16)
    end = date(2027, 1, 5)
    runs, store = replay_day_by_day(read_rows(odd_dir, "app_actions"), start, end)
    job = DailyJob(spark, str(tmp_path))
    actions_df = read_actions(spark, odd_dir)
    first_replay_df = replay_daily_runs(job, actions_df, start, split_date)
    assert_rows(
        first_replay_df.union(
            replay_daily_runs(job, actions_df, split_date + timedelta(1), end)
        ),
        runs,
    )

    row_counts = [
        (f"{f}_{week}.parquet", len(rows))
        for (f, week), (_, rows) in store.files.items()
    ]
    assert_rows(
        job.control_totals().where("kind = 'summary'").select("item", "row_count"),
        row_counts,
    )
    assert job.publication.manifest()["last_updated"] == "2027-01-05T00:00:00+00:00"
    assert len(list(tmp_path.glob("runs/*/report"))) == 2
