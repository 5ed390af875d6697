"""Tests for the main queries' physical plans: scans, JSON parsing and shuffles."""

import re

import pytest

from quadpulse.operators import sequences
from quadpulse.queries import content, dashboards, logs, results, students, usage
from quadpulse.sources.tables import read_actions
from tests.helpers import with_read_counter


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_weekly_window_and_event_type_filters_are_pushed_down(plan_of):
    plan = plan_of(results.weekly_post_performance)
    assert "GreaterThanOrEqual(server_timestamp,1798156800)" in plan
    assert "In(event_type, [like,view_comments,view_post])" in plan
    assert (
        "ReadSchema: struct<server_timestamp:bigint,event_type:string,target_id:string>"
        in plan
    )
    assert count_plan_nodes(plan, "Exchange") == 1


def test_active_week_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(week_key", plan_of(results.monthly_post_performance)
    )


def test_segment_selection_reads_only_object_name_column(plan_of):
    assert "ReadSchema: struct<object_name:string>" in plan_of(logs.segment_selection)


def test_each_line_payload_and_document_is_parsed_once(plan_of):
    assert plan_of(logs.decode_log).count("from_json(") == 2
    assert plan_of(dashboards.document_section_counts).count("from_json(") == 1


def test_unused_id_list_aggregations_are_pruned(plan_of):
    for query in (results.named_event_results, students.score_distribution):
        assert "collect_list" not in plan_of(query)


def test_student_scores_plan_has_no_sort(plan_of):
    assert count_plan_nodes(plan_of(results.weekly_student_scores), "Sort") == 0


@pytest.mark.parametrize("query", [usage.drop_retries, students.class_year_history])
def test_sequence_query_without_skew_uses_one_shuffle_and_no_join(plan_of, query):
    plan = plan_of(query)
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "Join" not in plan


def test_drop_retries_scans_input_twice(spark, sample_dir):
    actions = read_actions(spark, sample_dir)
    instrumented_df, read_counter = with_read_counter(actions)
    deduplicated_rows = sequences.drop_retries(instrumented_df).collect()
    assert sum(1 + row.retries for row in deduplicated_rows) == actions.count()
    assert read_counter.value == 2 * actions.count()


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(content.trending_posts))
