"""Tests for streaming tables with late data, restarts and replayed batches."""

from collections import defaultdict
from functools import partial

import pytest

from quadpulse.functions.calendar import DAY
from quadpulse.queries import live
from quadpulse.sources.segments import stream_segments
from quadpulse.streaming import check_ins, engagement
from quadpulse.streaming.live_table import stream_actions
from quadpulse.streaming.segment_ingest import IngestedSegments
from quadpulse.streaming.visits import Visits
from tests import brute_force
from tests.helpers import (
    action,
    assert_rows,
    log_line,
    gzip_lines,
    read_rows,
    write_tables,
)


class StreamHarness:
    """Writes batches of actions to a landing folder and restarts the streaming query after each."""

    def __init__(self, spark, folder, kind):
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.arrivals = 0
        (folder / "landing").mkdir()

    def land(self, *actions):
        rows = [
            (arrival_no, *row)
            for arrival_no, row in enumerate(actions, start=self.arrivals + 1)
        ]
        self.arrivals += len(rows)
        write_tables(self.folder / f"landing/{self.arrivals}", {"app_actions": rows})
        return self.run()

    def run(self):
        table = self.kind(self.spark, str(self.folder / "live"))
        self.query = table.start(
            stream_actions(self.spark, str(self.folder / "landing"))
        )
        self.query.awaitTermination()
        return table.read()


def remove_checkpoint_commit(folder, batch_id):
    """Delete a batch's commit marker to simulate a crash just after its output was written."""
    for marker in (folder / "checkpoint/commits").glob(f"*{batch_id}*"):
        marker.unlink()


def test_check_ins_keep_one_source_scan_per_user_and_target(spark, data_dir):
    actions = read_rows(data_dir, "app_actions")
    by_arrival = {action["arrival_no"]: action for action in actions}
    rows = live.stream_first_checkins(spark, data_dir).collect()
    expected = brute_force.distinct_pairs(actions, "qr_scan_success")
    assert sorted((row.user_id, row.target_id) for row in rows) == sorted(expected)
    for row in rows:
        scan = {**row.asDict(), "event_type": "qr_scan_success"}
        assert scan.items() <= by_arrival[row.arrival_no].items()


def test_segments_of_any_age_are_ingested_once(spark, data_dir):
    groups = defaultdict(list)
    all_segments = brute_force.select_segments(
        brute_force.read_objects(data_dir), now=0
    )
    for name, _, decoded, _ in brute_force.ingest_segments(all_segments):
        groups[name, decoded["event_type"]].append(decoded)
    expected = []
    for key, rows in groups.items():
        users = {row["user_id"] for row in rows} - {None}
        timestamps = {row["server_timestamp"] for row in rows} - {None}
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        expected.append((*key, len(rows), len(users), *time_range))
    assert_rows(live.stream_segment_ingest(spark, data_dir), expected)


def test_segment_batch_replay_is_idempotent(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def run_ingest():
        table = IngestedSegments(spark, str(tmp_path / "live"), str(landing))
        table.start(stream_segments(spark, str(landing))).awaitTermination()
        return table

    (landing / "segment_1.gz").write_bytes(gzip_lines(log_line(e="like")))
    (landing / "segment_2.gz").write_bytes(b"made up, and not gzip")
    run_ingest()
    remove_checkpoint_commit(tmp_path / "live", 0)
    (landing / "segment_3.gz").write_bytes(gzip_lines(log_line(e="like")))
    (landing / "segment_4 é.gz").touch()
    table = run_ingest()
    assert_rows(
        table.read().select("object_name"), [("segment_1.gz",), ("segment_3.gz",)]
    )
    skipped = [("segment_2.gz", "corrupt", None), ("segment_4 é.gz", "empty", 0)]
    assert_rows(table.quarantined(), skipped)

    (landing / "segment_5.gz").touch()
    table.read().write.parquet(str(tmp_path / "live/table/data/uncommitted/actions"))
    assert_rows(run_ingest().quarantined(), [*skipped, ("segment_5.gz", "empty", 0)])
    assert table.read().count() == 2


def test_check_in_matches_within_fourteen_days_after_rsvp(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, check_ins.RsvpMatches)
    offsets = (-1, 0, 1_209_600, 1_209_601)
    rsvp_times = {
        "period start": 14 * DAY,
        "period end": 14 * DAY - 1,
        "before 1970": -5,
    }
    harness.land(
        *(
            action("qr_scan_success", u, "e", rsvp_times[u] + n)
            for u in rsvp_times
            for n in offsets
        )
    )
    matches = harness.land(
        *(action("rsvp_success", user, "e", ts) for user, ts in rsvp_times.items())
    )
    expected = [
        (user, lead_seconds) for user in rsvp_times for lead_seconds in (0, 1_209_600)
    ]
    assert_rows(matches.select("user_id", "lead_seconds"), expected)


def test_rsvp_join_distributes_hot_key_across_tasks(spark, tmp_path):
    scans = [action("qr_scan_success", target="e")] * 200
    harness = StreamHarness(spark, tmp_path, check_ins.RsvpMatches)
    matches = harness.land(action("rsvp_success", target="e"), *scans)
    files = matches.select("_metadata.file_name")
    rows_per_task = [count for _, count in files.groupBy("file_name").count().collect()]
    assert sum(rows_per_task) == 200 and max(rows_per_task) < 130


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (engagement.HourlyActivity, "actions", [2, 2]),
        (engagement.StudentScores, "total_score", [17]),
        (engagement.StandingLikes, "arrival_no", [3]),
        (check_ins.FirstCheckIns, "arrival_no", [2]),
        (Visits, "actions", [4]),
    ],
)
def test_action_batch_replay_is_idempotent(spark, tmp_path, kind, column, expected):
    harness = StreamHarness(spark, tmp_path, kind)
    batch = [action("like", target="p"), action("qr_scan_success", target="e")]
    harness.land(*batch)
    remove_checkpoint_commit(tmp_path / "live", 0)
    assert_rows(harness.land(*batch).select(column), zip(expected))


@pytest.mark.parametrize("kind", [engagement.HourlyActivity, engagement.PostEngagement])
def test_out_of_range_timestamps_do_not_fail_stream(spark, tmp_path, kind):
    actions = (action("like", target="p", at=ts) for ts in (-(2**63), 2**63 - 1, 0))
    assert not StreamHarness(spark, tmp_path, kind).land(*actions).isEmpty()


@pytest.mark.parametrize(
    "kind",
    [engagement.HourlyActivity, engagement.StudentScores, engagement.PostEngagement],
)
def test_watermark_closes_old_windows_and_evicts_state(spark, tmp_path, kind):
    def make_actions(day, user):
        return [
            action(event_type, user, "t", day * DAY)
            for event_type in ("like", "qr_scan_success")
        ]

    def count_state_rows():
        return sum(op.numRowsTotal for op in harness.query.lastProgress.stateOperators)

    harness = StreamHarness(spark, tmp_path, partial(kind, max_delay=30 * DAY))
    row_count = harness.land(*make_actions(1000, "early")).count()
    state_row_count = count_state_rows()
    on_time_rows = harness.land(
        *make_actions(1100, "recent"), *make_actions(10**9, "wrong clock")
    ).collect()
    assert (len(on_time_rows), count_state_rows()) == (2 * row_count, state_row_count)
    assert_rows(harness.land(*make_actions(1000, "too late")), map(tuple, on_time_rows))
    assert harness.land(*make_actions(1080, "late")).count() == 3 * row_count


def test_late_action_merges_two_visits(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, Visits)
    initial_visits = harness.land(
        *(action("view_post", at=ts) for ts in (1000, 4600, 6401))
    )
    assert initial_visits.count() == 3
    merged_visits = harness.land(action("like", at=2800), action("like", at=900))
    assert_rows(merged_visits, [("u", 900, 4600, 4, 2), ("u", 6401, 6401, 1, 1)])


def test_late_like_does_not_override_newer_unlike(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, engagement.StandingLikes)
    assert harness.land(action("unlike", target="p", at=20)).isEmpty()
    assert harness.land(action("like", target="p", at=10)).isEmpty()
    assert_rows(harness.land(action("like", target="p", at=20)), [("p", "u", 20, 3)])
