"""Decoding of log lines. The lines, and the damage done to them, are made up for the tests."""

import json
import random

import pyarrow as pa
import pytest

from quadpulse.operators.decode import parse_lines, profile_payloads
from quadpulse.operators.routing import with_family
from quadpulse.plans import ingest
from quadpulse.schemas import ACTION_SCHEMA, TABLE_SCHEMAS
from quadpulse.sources.tables import create_local_df
from tests import brute_force, odd_tables
from tests.helpers import action, action_table, assert_rows, log_line


def assert_decodes_like_python(spark, lines):
    expected = []
    for line_no, line in enumerate(lines):
        reason, decoded = brute_force.decode_line(line)
        expected.append((line_no, line, reason, decoded and tuple(decoded.values())))
    parsed_df = parse_lines(
        create_local_df(spark, enumerate(lines), TABLE_SCHEMAS["hot_log"])
    )
    decoded = f"if(reason IS NULL, struct({', '.join(ACTION_SCHEMA.names)}), NULL)"
    assert_rows(
        parsed_df.selectExpr("line_no", "line_text", "reason", decoded), expected
    )


def test_decodes_edge_case_lines(spark):
    lines = [
        '{"timestamp": 1, "timestamp": 2, "payload": {"e": "first", "e": "last"}}',
        '{"timestamp": {"payload": 1}, "payload": {"t": {"e": "inner"}, "e": ["a", 1]}}',
        '{"timestamp": -9223372036854775808, "payload": {"e": "\\ud83c\\udf93\\u0000", "t": -0}}',
        '{"timestamp": NaN, "payload": {"e": "like"}}',
        '{"timestamp": 01, "payload": {"e": "like"}}',
        '{"timestamp": 1, "payload": {"e": "like",}}',
        '{"timestamp": 1, "payload": {"e": "raw\ttab"}}',
        '{"timestamp": "", "payload": {"e": "like", "t": ""}, "_seal": "x"}',
    ]
    shared_lines = (
        odd_tables.VALID_LINES + odd_tables.BAD_LINES + odd_tables.BAD_PAYLOADS
    )
    assert_decodes_like_python(spark, lines + shared_lines)


def test_decodes_randomly_corrupted_lines(spark):
    rng = random.Random(3)
    valid_lines = [
        log_line(17, e="like", id="p", t=25, u="u", yr=None),
        '{"timestamp":17,"payload":{"e":"like","id":"p","t":25,"x":[1,{"y":"z"}]},"n":"b"}',
    ]
    lines = []
    for _ in range(20_000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", "", *'{}[]",:\\ 1x'])
            line = (
                line[:start] + inserted + line[start + rng.choice([0, 1, 1, 4, 200]) :]
            )
        lines.append(line)
    assert_decodes_like_python(spark, lines)


def test_double_overflow_is_profiled_as_number(spark):
    payload = '{"huge": -1E400, "word": "Infinity", "whole": 100000000000000000000}'
    lines = [f'{{"payload": {payload}}}', json.dumps({"payload": payload})]
    parsed_df = parse_lines(
        create_local_df(spark, enumerate(lines), TABLE_SCHEMAS["hot_log"])
    )
    expected = [("huge", "number", 2), ("word", "string", 2), ("whole", "integer", 2)]
    assert_rows(
        profile_payloads(parsed_df).select("field", "json_type", "line_count"), expected
    )


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    for name in ("a.log", "b.log"):
        lines = ["" if n % 10 == 0 else log_line(e="like", t=n) for n in range(1, 501)]
        (tmp_path / name).write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        rows = ingest.decode_log(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 900
    assert all(row.line_no == row.metric_value for row in rows)


@pytest.mark.parametrize("name", ["missing.log", "empty.log"])
def test_missing_or_empty_log_returns_empty_df_with_schema(spark, tmp_path, name):
    (tmp_path / "empty.log").touch()
    decoded_df = ingest.decode_log(spark, str(tmp_path / name))
    assert decoded_df.select(*ACTION_SCHEMA.names).schema == ACTION_SCHEMA
    assert decoded_df.isEmpty()


def test_family_partitions_can_be_read_independently(spark, tmp_path):
    actions = action_table(
        spark, [action("like"), action("Like"), action("rsvp_click", None)]
    )
    routed_df = ingest.route_actions(actions, str(tmp_path))
    assert_rows(routed_df.drop("family"), map(tuple, actions.collect()))
    other_df = spark.read.parquet(str(tmp_path / "actions/family=other"))
    assert_rows(other_df.select("event_type"), [("Like",)])
    assert routed_df.where("family = 'sessions'").isEmpty()


def test_routing_writes_without_buffering_all_input(spark, tmp_path):
    event_types = ["like", "rsvp_click", "check_rank", "session_end", "Like"]

    def generate_batches_until_files_exist(_):
        batch = pa.record_batch({"event_type": event_types * 1000})
        for _ in range(1000):
            yield batch
            if len(list(tmp_path.rglob("part-*"))) == len(event_types):
                return
        raise AssertionError(
            "five million actions were taken, and a family still has no file"
        )

    seed_df = spark.range(1, numPartitions=1)
    actions = seed_df.mapInArrow(
        generate_batches_until_files_exist, "event_type string"
    )
    routed_df = ingest.route_actions(actions, str(tmp_path))
    families = ["posts", "events", "feed_ui", "sessions", "other"]
    assert_rows(routed_df.distinct(), zip(event_types, families))


def test_missing_event_type_column_defaults_to_other_family(spark):
    assert_rows(with_family(spark.range(1)), [(0, "other")])
