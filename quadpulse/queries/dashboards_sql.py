"""DuckDB SQL for dashboard queries and checks on previously published documents."""

from quadpulse.queries import results_sql as results
from quadpulse.queries.logs_sql import DECODE_LOG
from quadpulse.queries.shared_sql import json_object_sql

_Results = tuple[str, str, str]


def _entries(weekly_queries: _Results, monthly_queries: _Results) -> str:
    """Build SQL for one row per published entry from each period's student, event and post queries."""
    return f"""
    WITH monthly_posts AS (
        SELECT *, {results.MONTHLY_POST_PLACE} AS place FROM ({results.with_snippet(monthly_queries[2])}))
    SELECT 'student_leaderboard' AS section, {results.STUDENT_PLACE} AS place, user_id AS entry_id,
           display_name AS label, college_year, total_score AS measure, NULL::DOUBLE AS rate_pct
    FROM ({results.with_display_name(weekly_queries[0])})
    UNION ALL
    SELECT 'weekly.events', {results.EVENT_PLACE}, target_id, name, NULL, actual_attended,
           turnout_vs_rsvp_pct
    FROM ({results.with_event_name(weekly_queries[1])})
    UNION ALL
    SELECT 'weekly.posts', row_number() OVER (ORDER BY views DESC, target_id), target_id,
           content_snippet, NULL, views, engagement_rate_pct
    FROM ({results.with_snippet(weekly_queries[2])})
    UNION ALL
    SELECT 'monthly.students', {results.STUDENT_PLACE}, user_id, NULL, college_year, total_score,
           NULL
    FROM ({monthly_queries[0]})
    UNION ALL
    SELECT 'monthly.events', {results.EVENT_PLACE}, target_id, name, NULL, actual_attended,
           turnout_vs_rsvp_pct
    FROM ({results.with_event_name(monthly_queries[1])})
    UNION ALL
    SELECT 'monthly.posts', place, target_id, content_snippet, NULL, views, engagement_rate_pct
    FROM monthly_posts
    UNION ALL
    SELECT 'monthly.post_of_the_month', place, target_id, NULL, NULL, views, engagement_rate_pct
    FROM monthly_posts WHERE place = 1
    """


PUBLISH_DOCUMENT = _entries(
    (
        results.WEEKLY_STUDENT_SCORES,
        results.WEEKLY_EVENT_PERFORMANCE,
        results.WEEKLY_POST_PERFORMANCE,
    ),
    (
        results.MONTHLY_STUDENT_SCORES,
        results.MONTHLY_EVENT_PERFORMANCE,
        results.MONTHLY_POST_PERFORMANCE,
    ),
)

_LOCAL_RESULTS = (
    results.student_scores_sql("FROM local_week"),
    results.event_performance_sql("FROM local_week"),
    results.post_performance_sql("FROM local_week"),
)

DAILY_RUN_LOCAL_LOG = f"""
WITH local_week AS MATERIALIZED (
    {results.last_week_sql(f"SELECT line_no AS arrival_no, * FROM ({DECODE_LOG})")})
SELECT * FROM ({_entries(_LOCAL_RESULTS, _LOCAL_RESULTS)})
"""

_DOCUMENTS = f"SELECT doc_id, {json_object_sql('body')} AS doc FROM cache_documents"


def _array_length_sql(path: str) -> str:
    return f"coalesce(json_array_length(doc, '$.{path}'), 0)::BIGINT"


def _unnest_entries_sql(path: str) -> str:
    return f"""
    SELECT doc_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM (SELECT doc_id, json_extract(doc, '$.{path}[*]') AS entries FROM ({_DOCUMENTS}))
    """


VALIDATE_DOCUMENTS = f"""
SELECT doc_id, first_failure IS NULL AS passed, first_failure FROM (
    SELECT doc_id, CASE
        WHEN doc IS NULL THEN 'json'
        WHEN NOT json_exists(doc, '$.last_updated') THEN 'last_updated'
        WHEN NOT json_exists(doc, '$.student_leaderboard') THEN 'student_leaderboard'
        WHEN NOT json_exists(doc, '$.weekly') THEN 'weekly'
        WHEN NOT json_exists(doc, '$.monthly') THEN 'monthly'
        WHEN {_array_length_sql("student_leaderboard")} = 0 THEN 'leaderboard_empty'
        WHEN NOT json_exists(doc, '$.student_leaderboard[0].user_id') THEN 'user_id'
        WHEN NOT json_exists(doc, '$.student_leaderboard[0].college_year') THEN 'college_year'
        WHEN NOT json_exists(doc, '$.student_leaderboard[0].total_score') THEN 'total_score'
        WHEN NOT json_exists(doc, '$.weekly.events') THEN 'weekly.events'
        WHEN NOT json_exists(doc, '$.weekly.posts') THEN 'weekly.posts' END AS first_failure
    FROM ({_DOCUMENTS}))
"""

DOCUMENT_SECTION_COUNTS = f"""
SELECT doc_id, doc IS NOT NULL AS readable, doc ->> 'last_updated' AS last_updated,
       CASE WHEN readable THEN {_array_length_sql("student_leaderboard")} END AS leaderboard_students,
       CASE WHEN readable THEN {_array_length_sql("weekly.events")} END AS weekly_events,
       CASE WHEN readable THEN {_array_length_sql("weekly.posts")} END AS weekly_posts
FROM ({_DOCUMENTS})
"""

MONTHLY_REFRESH_DECISION = f"""
WITH dated AS (
    SELECT *, unnest([DATE '2027-01-01', DATE '2027-01-02']) AS run_date FROM ({_DOCUMENTS})),
decided AS (
    SELECT *, CASE WHEN day(run_date) = 1 THEN 'first_of_month'
                   WHEN doc IS NULL THEN 'unreadable'
                   WHEN {_array_length_sql("monthly.students")} = 0 THEN 'no_monthly_students'
                   ELSE 'carried' END AS reason
    FROM dated)
SELECT doc_id, run_date, reason <> 'carried' AS refresh, reason,
       CASE WHEN NOT refresh THEN {_array_length_sql("monthly.students")} END AS carried_students,
       CASE WHEN NOT refresh THEN {_array_length_sql("monthly.events")} END AS carried_events,
       CASE WHEN NOT refresh THEN {_array_length_sql("monthly.posts")} END AS carried_posts,
       CASE WHEN NOT refresh THEN doc ->> '$.monthly.post_of_the_month.target_id' END
           AS carried_top_post
FROM decided
"""

DIMENSION_LOOKUP = f"""
WITH named(kind, id) AS (
    SELECT 'user', entry ->> 'user_id' FROM ({_unnest_entries_sql("student_leaderboard")})
    UNION ALL SELECT 'event', entry ->> 'target_id' FROM ({_unnest_entries_sql("weekly.events")})
    UNION ALL SELECT 'event', entry ->> 'target_id' FROM ({_unnest_entries_sql("monthly.events")})
    UNION ALL SELECT 'post', entry ->> 'target_id' FROM ({_unnest_entries_sql("weekly.posts")})
    UNION ALL SELECT 'post', entry ->> 'target_id' FROM ({_unnest_entries_sql("monthly.posts")})),
known AS (
    SELECT 'user' AS kind, id, first_name, last_name, NULL AS title FROM app_users
    UNION ALL SELECT 'event', id, NULL, NULL, name FROM campus_events
    UNION ALL SELECT 'post', id, NULL, NULL, content FROM feed_posts)
SELECT kind, id, count(*) AS mentions, known.id IS NOT NULL AS found, first_name, last_name, title
FROM named LEFT JOIN known USING (kind, id)
WHERE id IS NOT NULL
GROUP BY ALL
"""


def _format_number_sql(key: str) -> str:
    number = f"TRY_CAST(entry ->> '{key}' AS DOUBLE)"
    return f"""CASE WHEN {number} IS NULL THEN entry ->> '{key}'
                    WHEN {number} = floor({number}) THEN format('{{:,}}', {number}::BIGINT)
                    ELSE format('{{:,.2f}}', {number}) END"""


def _format_percentage_sql(key: str) -> str:
    return f"coalesce(printf('%.1f%%', TRY_CAST(entry ->> '{key}' AS DOUBLE)), entry ->> '{key}')"


EXECUTIVE_REPORT = results.report_cells_sql(f"""
SELECT doc_id, 'students' AS report, place,
       [place::VARCHAR, entry ->> 'user_id', entry ->> 'college_year',
        {_format_number_sql("attend_count")}, {_format_number_sql("total_score")}] AS cells
FROM ({_unnest_entries_sql("monthly.students")}) WHERE place <= 25
UNION ALL
SELECT doc_id, 'events', place,
       [entry ->> 'target_id', {_format_number_sql("views")}, {_format_number_sql("total_rsvps")},
        {_format_number_sql("actual_attended")}, {_format_percentage_sql("turnout_vs_rsvp_pct")}]
FROM ({_unnest_entries_sql("monthly.events")}) WHERE place <= 12
UNION ALL
SELECT doc_id, 'posts', place,
       [entry ->> 'target_id', {_format_number_sql("views")}, {_format_number_sql("likes")},
        {_format_number_sql("comment_views")}, {_format_percentage_sql("engagement_rate_pct")}]
FROM ({_unnest_entries_sql("monthly.posts")}) WHERE place <= 15
""")
