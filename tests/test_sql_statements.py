"""Tests that each query with a DuckDB reference statement returns the same results as DuckDB."""

from unittest.mock import patch

import pytest

from quadpulse.operators import skew
from quadpulse.queries import (
    content,
    content_sql,
    dashboards,
    dashboards_sql,
    live,
    live_sql,
    logs,
    logs_sql,
    results,
    results_sql,
    students,
    students_sql,
    upkeep,
    upkeep_sql,
    usage,
    usage_sql,
)
from tests.helpers import assert_matches_sql, running_ahead

STATEMENTS = {
    dashboards.daily_run_local_log: dashboards_sql.DAILY_RUN_LOCAL_LOG,
    dashboards.publish_document: dashboards_sql.PUBLISH_DOCUMENT,
    dashboards.executive_report: dashboards_sql.EXECUTIVE_REPORT,
    dashboards.validate_documents: dashboards_sql.VALIDATE_DOCUMENTS,
    dashboards.document_section_counts: dashboards_sql.DOCUMENT_SECTION_COUNTS,
    dashboards.monthly_refresh_decision: dashboards_sql.MONTHLY_REFRESH_DECISION,
    dashboards.dimension_lookup: dashboards_sql.DIMENSION_LOOKUP,
    logs.segment_selection: logs_sql.SEGMENT_SELECTION,
    logs.decode_log: logs_sql.DECODE_LOG,
    logs.log_line_rejects: logs_sql.LOG_LINE_REJECTS,
    logs.payload_drift_profile: logs_sql.PAYLOAD_DRIFT_PROFILE,
    logs.route_families: logs_sql.ROUTE_FAMILIES,
    results.trailing_days: results_sql.TRAILING_DAYS,
    results.report_calendar: results_sql.REPORT_CALENDAR,
    results.weekly_student_scores: results_sql.WEEKLY_STUDENT_SCORES,
    results.weekly_event_performance: results_sql.WEEKLY_EVENT_PERFORMANCE,
    results.weekly_post_performance: results_sql.WEEKLY_POST_PERFORMANCE,
    results.monthly_student_scores: results_sql.MONTHLY_STUDENT_SCORES,
    results.monthly_event_performance: results_sql.MONTHLY_EVENT_PERFORMANCE,
    results.monthly_post_performance: results_sql.MONTHLY_POST_PERFORMANCE,
    results.monthly_attendance: results_sql.MONTHLY_ATTENDANCE,
    results.post_of_the_month: results_sql.POST_OF_THE_MONTH,
    results.monthly_report_tables: results_sql.MONTHLY_REPORT_TABLES,
    results.named_student_leaderboard: results_sql.NAMED_STUDENT_LEADERBOARD,
    results.named_event_results: results_sql.NAMED_EVENT_RESULTS,
    results.named_post_results: results_sql.NAMED_POST_RESULTS,
    results.summary_load_check: results_sql.SUMMARY_LOAD_CHECK,
    results.weekly_summary_upsert: results_sql.WEEKLY_SUMMARY_UPSERT,
    results.summary_retention: results_sql.SUMMARY_RETENTION,
    results.weekly_backfill: results_sql.WEEKLY_BACKFILL,
    students.decayed_student_scores: students_sql.DECAYED_STUDENT_SCORES,
    students.net_student_scores: students_sql.NET_STUDENT_SCORES,
    students.rolling_student_scores: students_sql.ROLLING_STUDENT_SCORES,
    students.score_farming_bursts: students_sql.SCORE_FARMING_BURSTS,
    students.class_year_leaderboards: students_sql.CLASS_YEAR_LEADERBOARDS,
    students.leaderboard_movement: students_sql.LEADERBOARD_MOVEMENT,
    students.score_distribution: students_sql.SCORE_DISTRIBUTION,
    students.class_year_history: students_sql.CLASS_YEAR_HISTORY,
    upkeep.erase_departed_students: upkeep_sql.ERASE_DEPARTED_STUDENTS,
    upkeep.attendance_reconciliation: upkeep_sql.ATTENDANCE_RECONCILIATION,
    usage.traffic_alerts: usage_sql.TRAFFIC_ALERTS,
    usage.peak_concurrent_students: usage_sql.PEAK_CONCURRENT_STUDENTS,
    usage.active_users: usage_sql.ACTIVE_USERS,
    usage.cohort_retention: usage_sql.COHORT_RETENTION,
    usage.activity_cube: usage_sql.ACTIVITY_CUBE,
    usage.app_session_lengths: usage_sql.APP_SESSION_LENGTHS,
    usage.action_transitions: usage_sql.ACTION_TRANSITIONS,
    usage.drop_retries: usage_sql.DROP_RETRIES,
    usage.retry_score_inflation: usage_sql.RETRY_SCORE_INFLATION,
    usage.late_arrival_audit: usage_sql.LATE_ARRIVAL_AUDIT,
    usage.monthly_overlap_audit: usage_sql.MONTHLY_OVERLAP_AUDIT,
    content.rsvp_funnel: content_sql.RSVP_FUNNEL,
    content.attendance_roster: content_sql.ATTENDANCE_ROSTER,
    content.event_audience_overlap: content_sql.EVENT_AUDIENCE_OVERLAP,
    content.trending_posts: content_sql.TRENDING_POSTS,
    content.author_reach: content_sql.AUTHOR_REACH,
    content.approx_similar_posts: content_sql.SIMILAR_POSTS,
    live.stream_hourly_activity: live_sql.HOURLY_ACTIVITY,
    live.stream_student_scores: live_sql.STUDENT_SCORES_BY_WEEK,
    live.stream_event_turnout: live_sql.EVENT_TURNOUT,
    live.stream_post_engagement: live_sql.SLIDING_POST_ENGAGEMENT,
    live.stream_like_state: live_sql.STANDING_LIKES,
    live.stream_rsvp_checkin_match: live_sql.RSVP_CHECK_IN_MATCHES,
    live.stream_visits: live_sql.VISITS,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield query futures, lowering the hot-key threshold so small tables exercise skew splitting."""
    with patch.object(skew, "MIN_HOT_ROWS", 20), running_ahead(
        request, spark, data_dir
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(outcomes, data_dir, query):
    assert_matches_sql(outcomes[query].result(), data_dir, STATEMENTS[query])
