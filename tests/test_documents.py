"""Tests for published documents against hand-computed results. Malformed inputs are synthetic."""

import json
from datetime import date

import pytest

from quadpulse.operators import documents
from quadpulse.queries import dashboards
from quadpulse.schemas import TABLE_SCHEMAS
from quadpulse.sources.tables import read_table, create_local_df
from tests.helpers import assert_rows, write_tables

FULL_DOCUMENT = {
    "last_updated": "yesterday",
    "student_leaderboard": [
        {"user_id": "ines", "college_year": None, "total_score": 3},
        {},
    ],
    "weekly": {"events": [{"target_id": "quiz"}, {"target_id": "QUIZ"}], "posts": None},
    "monthly": {
        "students": [
            {"user_id": "omar", "college_year": "2ème→", "attend_count": 1234567}
        ],
        "events": [{"target_id": "quiz", "views": 2.5, "turnout_vs_rsvp_pct": 1250}, 7],
        "posts": [{"target_id": "p" * 27, "likes": "many", "engagement_rate_pct": 6.0}],
        "post_of_the_month": {"target_id": "top"},
    },
}
DOCUMENT_BODIES = {
    1: json.dumps(FULL_DOCUMENT, indent=2),
    2: json.dumps(FULL_DOCUMENT)[:-1],
    3: '{"last_updated": null, "student_leaderboard": "[1]", "weekly": 5, "monthly": {}}',
    4: '{"weekly": {"last_updated": 1, "posts": [[], null]}}',
    5: json.dumps(
        FULL_DOCUMENT | {"weekly": '{"events": [], "posts": []}', "monthly": None}
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "cache_documents": DOCUMENT_BODIES.items(),
        "app_users": [("ines", "Ines", None), ("omar", "Omar", "Reyes")],
        "campus_events": [("quiz", "Pub quiz")],
        "feed_posts": [("p" * 27, "Lost my keys"), ("top", "Not looked up")],
    }
    return write_tables(tmp_path_factory.mktemp("documents"), tables)


def test_validation_reports_first_failure(spark, folder):
    failures = [None, "json", "leaderboard_empty", "last_updated", "weekly.events"]
    expected = [
        (n, failure is None, failure) for n, failure in enumerate(failures, start=1)
    ]
    assert_rows(dashboards.validate_documents(spark, folder), expected)


def test_section_counts_are_zero_for_missing_or_non_array_sections(spark, folder):
    expected = [
        (1, True, "yesterday", 2, 2, 0),
        (2, False, None, None, None, None),
        (3, True, None, 0, 0, 0),
        (4, True, None, 0, 0, 2),
        (5, True, "yesterday", 2, 0, 0),
    ]
    assert_rows(dashboards.document_section_counts(spark, folder), expected)


def test_monthly_section_is_reused_only_after_day_one_and_with_students(spark, folder):
    day_one = date(2027, 1, 1)
    day_two = date(2027, 1, 2)
    nulls = [None] * 4
    expected = [(n, day_one, True, "first_of_month", *nulls) for n in DOCUMENT_BODIES]
    expected += [(n, day_two, True, "no_monthly_students", *nulls) for n in (3, 4, 5)]
    expected += [(2, day_two, True, "unreadable", *nulls)]
    expected += [(1, day_two, False, "carried", 1, 2, 1, "top")]
    assert_rows(dashboards.monthly_refresh_decision(spark, folder), expected)


def test_dimension_lookup_only_includes_ids_from_labelled_sections(spark, folder):
    expected = [
        ("user", "ines", 2, True, "Ines", None, None),
        ("event", "quiz", 2, True, None, None, "Pub quiz"),
        ("event", "QUIZ", 1, False, None, None, None),
        ("post", "p" * 27, 1, True, None, None, "Lost my keys"),
    ]
    assert_rows(dashboards.dimension_lookup(spark, folder), expected)


def test_report_cells_are_formatted_for_print(spark, folder):
    expected = [
        (1, "students", 1, "1", "omar", "2ème?", "1,234,567", "N/A"),
        (1, "events", 1, "quiz", "2.50", "N/A", "N/A", "1250.0%"),
        (1, "events", 2, *["N/A"] * 5),
        (1, "posts", 1, "p" * 23 + "...", "N/A", "many", "N/A", "6.0%"),
    ]
    assert_rows(dashboards.executive_report(spark, folder), expected)


def test_duplicate_key_uses_last_value_regardless_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '{"last_updated": "first", "x": {"y": 1, "y": 2}, ' + DOCUMENT_BODIES[1][1:]
    parsed_df = documents.parse_documents(
        create_local_df(session, [(1, body)], TABLE_SCHEMAS["cache_documents"])
    )
    assert_rows(documents.validate(parsed_df), [(1, True, None)])
    assert_rows(documents.section_counts(parsed_df), [(1, True, "yesterday", 2, 2, 0)])


def test_parses_document_larger_than_128_mb(spark):
    entry = json.dumps({"user_id": "u" * 1000})
    body_expr = f"""'{{"student_leaderboard": [' || repeat('{entry},', 140000 + id::int) || '1]}}'"""
    documents_df = spark.range(1).selectExpr("id AS doc_id", f"{body_expr} AS body")
    counts_df = documents.section_counts(documents.parse_documents(documents_df))
    assert_rows(counts_df, [(0, True, None, 140_001, 0, 0)])
