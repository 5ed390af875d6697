"""Tests for segment selection, decompression, validation and ingestion. All inputs are synthetic."""

import gzip
import json
import random
from codecs import BOM_UTF8
from collections import Counter
from unittest.mock import patch

import pytest

from quadpulse.functions.calendar import WEEK
from quadpulse.operators import extra_fields, segment_checks
from quadpulse.plans import ingest
from quadpulse.queries import logs
from quadpulse.queries.defaults import NOW
from quadpulse.schemas import ACTION_SCHEMA, TABLE_SCHEMAS
from quadpulse.sources import segment_tasks, segments, synthetic
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.sources.tables import read_table, create_local_df
from tests import brute_force
from tests.helpers import assert_rows, log_line, gzip_lines


def test_quarantine_reports_status_of_every_object(spark, data_dir):
    objects = brute_force.read_objects(data_dir)
    expected = [
        (name, *brute_force.segment_status(data)) for name, data in objects.items()
    ]
    assert_rows(logs.segment_quarantine(spark, data_dir), expected)


def test_ingest_loads_rows_from_valid_selected_segments(spark, data_dir):
    rows = brute_force.ingest_segments(
        brute_force.select_segments(brute_force.read_objects(data_dir), NOW)
    )
    expected = [(name, line_no, *action.values()) for name, line_no, action, _ in rows]
    assert_rows(logs.ingest_segments(spark, data_dir), expected)


def test_salvage_accounts_for_every_line(spark, data_dir):
    expected = []
    for name, data in brute_force.select_segments(
        brute_force.read_objects(data_dir), NOW
    ).items():
        lines = brute_force.segment_lines(data)
        counts = Counter(brute_force.decode_line(line)[0] for line in lines or [])
        no_event = counts["no_payload"] + counts["no_event_type"]
        expected.append(
            (
                name,
                bool(lines),
                counts[None],
                counts["bad_line"],
                counts["bad_payload"],
                no_event,
            )
        )
    assert_rows(logs.segment_salvage(spark, data_dir), expected)


def test_coverage_counts_recent_actions_by_ingest_status(spark, data_dir):
    objects = brute_force.read_objects(data_dir)
    file_counts = Counter()
    action_counts = Counter()
    all_segments = brute_force.select_segments(objects, now=0)
    recent = brute_force.select_segments(objects, NOW)
    for name, data in objects.items():
        status = "too_old" if name in all_segments else "ignored"
        if name in recent:
            status = brute_force.segment_status(data)[0].replace("ok", "ingested")
        rows = (
            brute_force.decode_line(line)[1]
            for line in brute_force.segment_lines(data) or []
        )
        file_counts[status] += 1
        action_counts[status] += sum(
            (row["server_timestamp"] or 0) >= NOW - WEEK for row in rows if row
        )
    expected = [
        (status, count, action_counts[status]) for status, count in file_counts.items()
    ]
    assert_rows(logs.ingest_coverage(spark, data_dir), expected)


def test_detects_duplicates_by_decompressed_content(spark, data_dir):
    contents = {
        name: brute_force.try_decompress(d)
        for name, d in brute_force.read_objects(data_dir).items()
    }
    expected = []
    for name, content in contents.items():
        if content:
            copies = [other for other in contents if contents[other] == content]
            expected.append(
                (name, len(content), len(copies), min(copies), name != min(copies))
            )
    assert_rows(logs.duplicate_segments(spark, data_dir), expected)


def test_profiles_completeness_of_standard_and_extra_columns(spark, data_dir):
    rows = brute_force.ingest_segments(
        brute_force.select_segments(brute_force.read_objects(data_dir), NOW)
    )
    merged_rows = [(name, json.loads(line) | action) for name, _, action, line in rows]
    expected = []
    for column in {key for _, row in merged_rows for key in row} - {
        "timestamp",
        "payload",
    }:
        cells = [
            (name, brute_force.as_text(row.get(column))) for name, row in merged_rows
        ]
        non_null = [(name, value) for name, value in cells if value is not None]
        distinct_counts = (
            len({cell[0] for cell in non_null}),
            len({cell[1] for cell in non_null}),
        )
        is_extra = column not in ACTION_SCHEMA.names
        expected.append(
            (
                column,
                is_extra,
                len(non_null),
                len(cells) - len(non_null),
                *distinct_counts,
            )
        )
    assert_rows(logs.segment_union_extra_fields(spark, data_dir), expected)


def test_merged_schema_has_one_column_per_extra_key(spark, odd_dir, tmp_path):
    parsed = segment_checks.parse_segments(read_table(spark, odd_dir, "log_segments"))
    ingest.merge_segment_schemas(parsed, str(tmp_path / "out"))
    table = spark.read.parquet(str(tmp_path / "out/actions"))
    column_by_key = {
        field.metadata["key"]: field.name for field in table.schema if field.metadata
    }
    assert set(column_by_key) == {"", "Node", "node", "User_ID", "a.b c"}
    assert (
        table.where(table[column_by_key["node"]] == "edge").first().target_id == "4711"
    )


def test_expand_extra_fields_has_no_column_limit(spark):
    extras = {f"key{i:04d}": str(i) for i in range(1001)}
    line = json.dumps({"payload": {"e": "like"}, **extras})
    objects = create_local_df(
        spark, [("s", gzip_lines(line))], TABLE_SCHEMAS["log_segments"]
    )
    parsed = extra_fields.with_extra_fields(segment_checks.parse_segments(objects))
    table = extra_fields.expand_extra_fields(
        write_scratch_table(parsed.select("extra_fields"))
    )
    assert [row.asDict() for row in table.collect()] == [extras]


def test_truncated_segment_is_discarded_despite_valid_leading_blocks(spark, tmp_path):
    line = log_line(e="like", id="x" * 1000)
    lines = [
        "made up, and no JSON",
        *[line] * (3 * segment_tasks.BLOCK_BYTES // len(line)),
    ]
    objects = create_local_df(
        spark,
        [("segment_a.gz", gzip_lines(*lines)[:-1])],
        TABLE_SCHEMAS["log_segments"],
    )
    parsed = segment_checks.parse_segments(objects)
    assert parsed.count() > 1000
    salvage_report = ingest.salvage_segments(parsed, str(tmp_path))
    assert_rows(salvage_report, [("segment_a.gz", False, 0, 0, 0, 0)])
    assert all(
        spark.read.parquet(f"{tmp_path}/{t}").isEmpty()
        for t in ("actions", "quarantine")
    )
    assert_rows(
        segment_checks.compute_window_coverage(parsed, NOW), [("corrupt", 1, 0)]
    )


def test_ingest_preserves_special_characters_in_file_names(spark, tmp_path):
    bucket = tmp_path / "bucket"
    output = str(tmp_path / "out")
    bucket.mkdir()
    valid_files = [
        f"segment_x_{tag}.gz" for tag in ("A", "a%20b", "a b", "a+b", "100%", "晴" * 30)
    ]
    for name in valid_files:
        (bucket / name).write_bytes(gzip_lines(log_line(e="like")))
    (bucket / "segment_x_%41.gz").write_bytes(b"made up, and not gzip")
    (bucket / "segment_x_%42.gz").touch()
    table = ingest.ingest_segments(ingest.parse_folder(spark, str(bucket), NOW), output)
    assert_rows(table.select("object_name"), zip(valid_files))
    skipped = [("segment_x_%41.gz", "corrupt", None), ("segment_x_%42.gz", "empty", 0)]
    assert_rows(spark.read.parquet(f"{output}/quarantine"), skipped)


def test_restore_renames_only_invalid_file_names(spark, tmp_path):
    valid_names = [f"segment_x_{tag}.gz" for tag in ("%41", "A", "晴" * 30)]
    names = valid_names + [
        f"segment_x_{tag}.gz" for tag in ("a/b", "a:b", "晴" * 90, "晴" * 91)
    ]
    rows = [
        (name, gzip_lines(log_line(e="like")))
        for name in (*names, "", "..", "segment_1_a/b.gz")
    ]
    bucket = tmp_path / "bucket"
    segments.restore_segments(
        create_local_df(spark, rows, TABLE_SCHEMAS["log_segments"]), str(bucket)
    )
    assert all((bucket / name).exists() for name in valid_names)
    parsed = ingest.parse_folder(spark, str(bucket), NOW)
    assert_rows(
        ingest.ingest_segments(parsed, f"{tmp_path}/out").select("object_name"),
        zip(names),
    )


def test_skipped_segments_and_lines_are_quarantined(spark, tmp_path):
    valid = log_line(e="like")
    malformed = '{"timestamp": 1'
    rows = [
        ("good", gzip_lines(valid)),
        ("mixed", gzip_lines(valid, "", malformed)),
        ("cut", b"\x1f\x8b"),
    ]
    parsed = segment_checks.parse_segments(
        create_local_df(spark, rows, TABLE_SCHEMAS["log_segments"])
    )

    ingested = ingest.ingest_segments(parsed, str(tmp_path / "strict"))
    assert_rows(ingested.select("object_name"), [("good",)])
    quarantined = spark.read.parquet(str(tmp_path / "strict/quarantine"))
    assert_rows(quarantined, [("mixed", "bad_line", 2), ("cut", "corrupt", None)])

    ingest.salvage_segments(parsed, str(tmp_path / "lenient"))
    salvaged = spark.read.parquet(str(tmp_path / "lenient/actions"))
    assert_rows(salvaged.select("object_name", "line_no"), [("good", 1), ("mixed", 1)])
    quarantined = spark.read.parquet(str(tmp_path / "lenient/quarantine"))
    assert_rows(quarantined, [("mixed", 3, "bad_line", malformed)])


@pytest.mark.parametrize("folder", ["missing", "."])
def test_missing_or_empty_folder_returns_empty_table_with_schema(
    spark, tmp_path_factory, folder
):
    parsed = ingest.parse_folder(
        spark, str(tmp_path_factory.mktemp("bucket") / folder), NOW
    )
    table = ingest.ingest_segments(parsed, str(tmp_path_factory.mktemp("out")))
    assert table.columns == ["object_name", "line_no", *ACTION_SCHEMA.names]
    assert table.isEmpty()


def test_folder_ingest_quarantines_every_skipped_file(spark, odd_dir, tmp_path):
    bucket = str(tmp_path / "bucket")
    output = str(tmp_path / "out")
    segments.restore_segments(read_table(spark, odd_dir, "log_segments"), bucket)
    ingest.ingest_segments(ingest.parse_folder(spark, bucket, NOW), output)
    selected = brute_force.select_segments(brute_force.read_objects(odd_dir), NOW)
    statuses = [
        (name, *brute_force.segment_status(data)) for name, data in selected.items()
    ]
    assert {b"", None} <= set(selected.values())
    assert_rows(
        spark.read.parquet(f"{output}/quarantine"),
        [s for s in statuses if s[1] != "ok"],
    )


def test_subfolders_are_not_read_or_inferred_as_partitions(spark, tmp_path):
    bucket = tmp_path / "my bucket"
    for i, folder in enumerate([bucket, bucket / "archive", bucket / "day=1"]):
        folder.mkdir()
        (folder / f"segment_x{i}.gz").write_bytes(gzip_lines(log_line(e="like")))
    output = str(tmp_path / "out")
    table = ingest.ingest_segments(ingest.parse_folder(spark, str(bucket), NOW), output)
    assert_rows(table.select("object_name"), [("segment_x0.gz",)])
    assert spark.read.parquet(f"{output}/quarantine").isEmpty()


def test_old_segments_are_never_opened(spark, tmp_path):
    (tmp_path / f"segment_{NOW}.log.gz").write_bytes(gzip_lines(log_line(e="like")))
    (tmp_path / "segment_1000.log.gz").write_bytes(bytes(5000))
    objects = segments.read_segments(spark, str(tmp_path), NOW)
    # Delete the file after listing so that any attempt to open it fails.
    (tmp_path / "segment_1000.log.gz").unlink()
    assert {row.object_name for row in objects.collect()} == {f"segment_{NOW}.log.gz"}


@pytest.mark.parametrize("is_small_input", [True, False])
def test_files_are_streamed_in_chunks_and_reassembled(spark, tmp_path, is_small_input):
    def build_uncompressed_gzip(line_count):
        """Build a level-0 gzip file whose raw bytes keep the CRLFs, so it is read as one chunk per line."""
        return gzip.compress(
            b"".join(b"%d\r\n" % n for n in range(1, line_count + 1)), compresslevel=0
        )

    line_counts = {"large": 25_000, **{f"small {n}": 5 for n in range(600)}}
    valid_files = {
        tag: build_uncompressed_gzip(count) for tag, count in line_counts.items()
    }
    corrupt_files = {
        "cut": valid_files["large"][:-2],
        "long": gzip_lines() + b"\r\n",
        "bom": BOM_UTF8 + gzip_lines(),
    }
    for tag, content in (valid_files | corrupt_files).items():
        (tmp_path / f"segment_{tag}.gz").write_bytes(content)
    objects = segments.read_segments(spark, str(tmp_path), NOW)
    assert objects.selectExpr("max(length(object_bytes))").first()[0] < 100
    with patch.object(segments, "leaves_cores_idle", lambda _: is_small_input):
        lines = segments.split_segment_lines(objects, large_bytes=1000).collect()
    corrupt_names = {row.object_name for row in lines if row.line_text is None}
    assert corrupt_names == {f"segment_{tag}.gz" for tag in corrupt_files}
    expected = [
        (f"segment_{t}.gz", n + 1, f"{n + 1}\r")
        for t in line_counts
        for n in range(line_counts[t])
    ]
    assert sorted(
        row for row in lines if row.object_name not in corrupt_names
    ) == sorted(expected)


def test_partial_chunk_delimiters_are_preserved(spark, tmp_path):
    text = "".join(random.Random(1).choices("\r\r\r\nx", k=600_000)) + "x"
    (tmp_path / "segment_a.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=0)
    )
    lines = segments.split_segment_lines(
        segments.read_segments(spark, str(tmp_path), NOW)
    ).toArrow()
    assert lines.sort_by("line_no")["line_text"].to_pylist() == text.split("\n")


def test_large_segment_is_split_across_tasks_with_correct_line_numbers(spark):
    padding = "x" * 1000
    line_count = 5 * segment_tasks.BLOCK_BYTES // len(padding)
    large_segment = gzip_lines(
        *(f"{line_no} {padding}" for line_no in range(1, line_count + 1))
    )
    rows = [
        ("large", large_segment),
        *((f"small{n}", gzip_lines("1 a", "2 b")) for n in range(20)),
    ]
    objects = create_local_df(spark, rows, TABLE_SCHEMAS["log_segments"])
    lines = segments.split_segment_lines(objects, large_bytes=1000)
    assert lines.count() == line_count + 40
    assert lines.where("line_no <> split(line_text, ' ')[0]::long").isEmpty()
    partitions = lines.selectExpr("object_name", "spark_partition_id()").distinct()
    assert partitions.where("object_name = 'large'").count() > 1


def test_synthetic_segments_round_trip(spark, tmp_path):
    lines = synthetic.generate_log_lines(spark, 3000, NOW)
    folder = str(tmp_path / "bucket")
    synthetic.write_segments(lines, folder, NOW)
    parsed = ingest.parse_folder(spark, folder, NOW)
    table = ingest.ingest_segments(parsed, str(tmp_path / "out"))
    decoded = (brute_force.decode_line(row.line_text)[1] for row in lines.collect())
    assert_rows(
        table.select(*ACTION_SCHEMA.names),
        [tuple(action.values()) for action in decoded],
    )
