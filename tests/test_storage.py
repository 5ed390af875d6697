"""Tests for storage commits, file cleanup and scratch space."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quadpulse.functions.calendar import WEEK
from quadpulse.operators import monthly
from quadpulse.plans import summaries
from quadpulse.plans.daily_counts import DailyCounts
from quadpulse.queries.defaults import NOW
from quadpulse.schemas import LONG, STRING, build_schema
from quadpulse.session import default_setting
from quadpulse.sources import folders, scratch, upsert_table
from quadpulse.sources.publication import IncompletePublishError, Publication
from quadpulse.sources.snapshots import SnapshotStore
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.sources.tables import read_actions, create_local_df, write_table
from tests.helpers import action, action_table, assert_matches_sql, assert_rows


def weekly_likes(spark, num_weeks):
    return action_table(
        spark, [action("like", "u", "p", NOW - n * WEEK) for n in range(num_weeks)]
    )


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*.parquet"))


def test_upsert_overwrites_week_with_empty_result(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path))
    summaries.backfill(store, weekly_likes(spark, 2))
    summaries.upsert_week(store, action_table(spark, [action("check_rank")]), NOW)
    posts = (
        summaries.build_inventory(store)
        .where("family = 'posts'")
        .select("week_key", "row_count")
    )
    assert_rows(posts, [("2026_w52", 1), ("2026_w53", 0)])


def test_backfill_is_idempotent(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path))
    for _ in range(2):
        summaries.backfill(store, weekly_likes(spark, 3))
        assert store.read()["students"].count() == 3


def test_eviction_deletes_files_from_current_run(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path))
    summaries.backfill(store, weekly_likes(spark, 6))
    oldest = next(s for s in store.summaries() if s.week_key == "2026_w48" and s.folder)
    folders.remove_if_owned(spark, f"{tmp_path}/{oldest.folder}")

    assert store.evict() == ["2026_w49", "2026_w48"]
    assert len(list_data_files(tmp_path)) == 2 * 4
    assert store.evict() == []


def test_eviction_expires_files_from_previous_runs_without_deleting(
    spark, tmp_path, monkeypatch
):
    summaries.backfill(SummaryStore(spark, str(tmp_path)), weekly_likes(spark, 5))
    files = list_data_files(tmp_path)
    monkeypatch.setattr(folders, "_own_folders", set())

    store = SummaryStore(spark, str(tmp_path))
    assert store.evict() == ["2026_w49"]
    assert store.read()["students"].count() == 4
    assert list_data_files(tmp_path) == files
    expired = sorted(folder.rpartition("=")[2] for folder in store.expired())
    assert expired == ["posts_2026_w49", "students_2026_w49"]


def test_paths_outside_owned_folders_are_not_deleted(spark, tmp_path):
    owned_folder = folders.allocate_folder(str(tmp_path))
    for folder in (owned_folder, tmp_path / "other"):
        Path(folder).mkdir()
    for path in (str(tmp_path), f"{owned_folder}/..", f"{owned_folder}/../other"):
        assert not folders.remove_if_owned(spark, path)
    assert (tmp_path / "other").exists()


def test_imports_external_summary_files(spark, tmp_path):
    def to_uint32_array(value):
        return pa.array([value], pa.uint32())

    (tmp_path / "old").mkdir()
    post = {
        "target_id": ["p"],
        "views": to_uint32_array(8),
        "likes": to_uint32_array(1),
        "comment_views": to_uint32_array(1),
    }
    files = {
        "students": {"user_id": ["u"]},
        "events": {"target_id": ["e"]},
        "posts": post,
    }
    for family, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / f"old/{family}_2026_w35.parquet")
    (tmp_path / "old/posts_2026_w34.parquet").write_text("made up, and no table")
    store = SummaryStore(spark, str(tmp_path / "store"))
    summaries.load_files(store, str(tmp_path / "old"))
    rollup = monthly.roll_up(store.read_month())
    assert_rows(rollup["posts"], [("p", 8, 1, 1, 25.0)])
    assert rollup["students"].isEmpty()


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    first = SnapshotStore(spark, str(tmp_path))
    second = SnapshotStore(spark, str(tmp_path))
    first.commit({"writer": 1})
    with pytest.raises(FileExistsError):
        second.commit({"writer": 2})
    assert second.latest() == {"writer": 1}


def test_publish_rejects_entries_with_missing_keys(spark, tmp_path):
    schema = build_schema(section=STRING, place=LONG, entry=STRING)
    entries = create_local_df(
        spark, [("student_leaderboard", 1, '{"user_id":"u"}')], schema
    )
    publication = Publication(spark, str(tmp_path))
    with pytest.raises(IncompletePublishError, match="student_leaderboard"):
        publication.publish(entries, "today")
    assert publication.manifest() is None


def test_upsert_table_handles_deletes_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_FOLDERS", 2)
    schema = build_schema(key=STRING, value=LONG)
    table = upsert_table.UpsertTable(spark, str(tmp_path), schema, ["key"])
    batches = [
        {"a": 1, "b": 1},
        {"a": None, "c": 2},
        {"b": 3},
        {"a": 4, "x": None},
        {"c": None},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        df = create_local_df(spark, changes.items(), schema)
        table.apply(df.withColumn("deleted", df.value.isNull()), batch_id)
        table.apply(create_local_df(spark, [("replayed", 0)], schema), batch_id)
        expected |= changes
        assert_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )


def test_versions_from_previous_runs_expire_after_two_compactions(
    spark, tmp_path, monkeypatch
):
    schema = build_schema(key=STRING)
    table = upsert_table.UpsertTable(spark, str(tmp_path), schema, ["key"])
    table.apply(create_local_df(spark, [("a",)], schema), 0)
    first_version = [str(folder) for folder in (tmp_path / "data").iterdir()]
    monkeypatch.setattr(folders, "_own_folders", set())
    for expected in ([], first_version):
        table.compact()
        assert upsert_table.expired_versions(spark, str(tmp_path)) == expected


def test_incremental_merges_match_full_recompute(spark, odd_dir, tmp_path):
    actions = read_actions(spark, odd_dir)
    counts = DailyCounts(spark, str(tmp_path))
    for first, last in [
        (-50, 900),
        (901, 4000),
        (901, 4000),
        (3000, 7000),
        (7001, 10**6),
    ]:
        counts.merge(actions.where(actions.arrival_no.between(first, last)))
    full_recompute_sql = """
        SELECT make_timestamp(server_timestamp * 1000000)::DATE AS activity_date, target_id,
               event_type, count(*) AS actions, min(arrival_no) AS first_arrival,
               max(arrival_no) AS last_arrival
        FROM app_actions WHERE target_id IS NOT NULL AND server_timestamp IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(counts.read(), odd_dir, full_recompute_sql)


def test_writes_all_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(400, numPartitions=1).selectExpr(
        "id", "nullif(id % 40, 0) AS part"
    )
    written_df = write_table(df, str(tmp_path / "table"), partition_by=["part"])
    assert_rows(written_df, [(n, n % 40 or None) for n in range(400)])
    assert len(list_data_files(tmp_path)) == 40


def test_partitioned_write_restores_session_config(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    original_conf = spark.conf.getAll
    write_table(df, str(tmp_path / "table"), partition_by=["part"])
    assert spark.conf.getAll == original_conf
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(df, str(tmp_path / "table"), partition_by=["part"])
    assert spark.conf.getAll == original_conf


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        default_setting(spark, "quadpulse.shared", "default") for _ in range(2)
    )
    with ExitStack() as stack:
        stack.enter_context(first)
        with second:
            stack.close()
            assert spark.conf.get("quadpulse.shared") == "default"
    assert spark.conf.get("quadpulse.shared", None) is None


def test_default_setting_does_not_override_session_config(spark):
    spark.conf.set("quadpulse.chosen", "own")
    with default_setting(spark, "quadpulse.chosen", "default"):
        assert spark.conf.get("quadpulse.chosen") == "own"
    assert spark.conf.get("quadpulse.chosen") == "own"
    spark.conf.unset("quadpulse.chosen")


def test_scratch_tables_are_stored_in_checkpoint_dir_until_cleared(spark):
    with scratch.clear_scratch(spark):
        file = Path(
            scratch.write_scratch_table(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file:")
        )
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
