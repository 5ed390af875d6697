"""DuckDB SQL queries for the weekly and monthly results."""

from quadpulse.queries.shared_sql import ISO_WEEK, UTC_DATE, WEEK_AGO, percent_sql

_POINTS = """15 * attend_count AS attend_pts, 5 * post_count AS post_pts, like_count AS like_pts,
             15 * attend_count + 5 * post_count + like_count AS total_score"""

_TURNOUT = f"""actual_attended AS attended,
    CASE WHEN actual_attended > 0 THEN round_even(total_rsvps / actual_attended * 100, 0) / 100
         ELSE 0 END AS rsvp_to_attendance_ratio,
    {percent_sql("actual_attended", "total_rsvps")} AS turnout_vs_rsvp_pct,
    turnout_vs_rsvp_pct AS conversion_rate_pct"""

_ENGAGEMENT = f"{percent_sql('likes + comment_views', 'views')} AS engagement_rate_pct"


def last_week_sql(actions_sql: str) -> str:
    return f"""
    WITH actions AS ({actions_sql})
    SELECT * FROM actions
    WHERE server_timestamp >= {WEEK_AGO}::BIGINT
        * (SELECT CASE WHEN max(server_timestamp) > 1e11 THEN 1000 ELSE 1 END FROM actions)
    """


def student_scores_sql(actions_sql: str, group_by: str = "") -> str:
    """Build the scores query. Extra grouping expressions in `group_by` need a trailing comma."""
    return f"""
    SELECT *, {_POINTS} FROM (
        SELECT {group_by} user_id,
               coalesce(arg_max(college_year, arrival_no), 'Alumni') AS college_year,
               count(DISTINCT target_id) FILTER (event_type = 'qr_scan_success') AS attend_count,
               coalesce(string_agg(DISTINCT target_id, ',' ORDER BY target_id)
                        FILTER (event_type = 'qr_scan_success'), '') AS attended_event_ids,
               count(*) FILTER (event_type = 'create_post_start') AS post_count,
               count(*) FILTER (event_type = 'like') AS like_count
        FROM ({actions_sql}) WHERE user_id IS NOT NULL GROUP BY ALL)
    """


def event_performance_sql(actions_sql: str, group_by: str = "") -> str:
    return f"""
    SELECT *, {_TURNOUT} FROM (
        SELECT {group_by} target_id,
               count(*) FILTER (event_type = 'view_event') AS views,
               count(*) FILTER (event_type = 'rsvp_success') AS total_rsvps,
               count(DISTINCT user_id) FILTER (event_type = 'qr_scan_success') AS actual_attended,
               coalesce(string_agg(DISTINCT user_id, ',' ORDER BY user_id)
                        FILTER (event_type = 'qr_scan_success'), '') AS attendee_user_ids
        FROM ({actions_sql})
        WHERE target_id IS NOT NULL
          AND event_type IN ('view_event', 'rsvp_success', 'qr_scan_success')
        GROUP BY ALL)
    """


def post_performance_sql(actions_sql: str, group_by: str = "") -> str:
    return f"""
    SELECT *, {_ENGAGEMENT} FROM (
        SELECT {group_by} target_id,
               count(*) FILTER (event_type = 'view_post') AS views,
               count(*) FILTER (event_type = 'like') AS likes,
               count(*) FILTER (event_type = 'view_comments') AS comment_views
        FROM ({actions_sql})
        WHERE target_id IS NOT NULL AND event_type IN ('view_post', 'like', 'view_comments')
        GROUP BY ALL)
    """


TRAILING_DAYS = last_week_sql("SELECT * FROM app_actions")
WEEKLY_STUDENT_SCORES = student_scores_sql(TRAILING_DAYS)
WEEKLY_EVENT_PERFORMANCE = event_performance_sql(TRAILING_DAYS)
WEEKLY_POST_PERFORMANCE = post_performance_sql(TRAILING_DAYS)

REPORT_CALENDAR = f"""
SELECT {UTC_DATE} AS run_date, {ISO_WEEK} AS week_key,
       isodow({UTC_DATE}) = 5 AS weekly_report_day, day({UTC_DATE}) = 1 AS monthly_report_day,
       count(*) AS actions
FROM app_actions WHERE server_timestamp IS NOT NULL GROUP BY ALL
"""

_SUMMARY_FILES = """
WITH families(family, required) AS (VALUES
    ('students', ['user_id', 'college_year', 'attended_event_ids', 'post_count', 'like_count']),
    ('events', ['target_id', 'views', 'total_rsvps', 'attendee_user_ids']),
    ('posts', ['target_id', 'views', 'likes', 'comment_views']))
SELECT file_name, family, file_name[length(family) + 2 : -9] AS week_key,
       list_sort([name FOR name IN required
                  IF NOT coalesce(list_contains(column_names, name), false)]) AS missing
FROM summary_files JOIN families ON starts_with(file_name, family || '_')
WHERE ends_with(file_name, '.parquet')
"""

_ALIGNED_WEEKS = (
    f"SELECT week_key FROM ({_SUMMARY_FILES}) GROUP BY week_key HAVING count(*) = 3"
)
_ACTIVE_WEEKS = f"{_ALIGNED_WEEKS} ORDER BY week_key DESC LIMIT 4"


def _month_filter_sql(family: str) -> str:
    return f"""week_key IN (SELECT week_key FROM ({_SUMMARY_FILES})
                            WHERE family = '{family}' AND len(missing) = 0)
               AND week_key IN ({_ACTIVE_WEEKS})"""


MONTHLY_STUDENT_SCORES = f"""
SELECT user_id, college_year, len(ids) AS attend_count,
       coalesce(array_to_string(ids, ','), '') AS attended_event_ids,
       post_count, like_count, {_POINTS}
FROM (SELECT user_id, coalesce(arg_max(college_year, week_key), 'Alumni') AS college_year,
             list_sort(list_distinct(flatten(list(coalesce(attended_event_ids, []))))) AS ids,
             coalesce(sum(post_count), 0)::BIGINT AS post_count,
             coalesce(sum(like_count), 0)::BIGINT AS like_count
      FROM stored_student_weeks WHERE {_month_filter_sql("students")} GROUP BY user_id)
"""

MONTHLY_EVENT_PERFORMANCE = f"""
SELECT target_id, views, total_rsvps, len(ids) AS actual_attended,
       coalesce(array_to_string(ids, ','), '') AS attendee_user_ids, {_TURNOUT}
FROM (SELECT target_id, coalesce(sum(views), 0)::BIGINT AS views,
             coalesce(sum(total_rsvps), 0)::BIGINT AS total_rsvps,
             list_sort(list_distinct(flatten(list(coalesce(attendee_user_ids, []))))) AS ids
      FROM stored_event_weeks WHERE {_month_filter_sql("events")} GROUP BY target_id)
"""

MONTHLY_POST_PERFORMANCE = f"""
SELECT *, {_ENGAGEMENT}
FROM (SELECT target_id, coalesce(sum(views), 0)::BIGINT AS views,
             coalesce(sum(likes), 0)::BIGINT AS likes,
             coalesce(sum(comment_views), 0)::BIGINT AS comment_views
      FROM stored_post_weeks WHERE {_month_filter_sql("posts")} GROUP BY target_id)
"""

MONTHLY_ATTENDANCE = f"""
SELECT target_id, user_id, min(week_key) AS first_week, max(week_key) AS last_week
FROM (SELECT *, unnest(attendee_user_ids) AS user_id
      FROM stored_event_weeks WHERE {_month_filter_sql("events")})
WHERE user_id IS NOT NULL GROUP BY ALL
"""

POST_OF_THE_MONTH = f"""
SELECT * FROM ({MONTHLY_POST_PERFORMANCE})
ORDER BY engagement_rate_pct DESC, views DESC, target_id LIMIT 1
"""

STUDENT_PLACE = "row_number() OVER (ORDER BY total_score DESC, user_id)"
EVENT_PLACE = "row_number() OVER (ORDER BY actual_attended DESC, target_id)"
MONTHLY_POST_PLACE = (
    "row_number() OVER (ORDER BY engagement_rate_pct DESC, views DESC, target_id)"
)


def report_cells_sql(rows_sql: str) -> str:
    """Expand the `cells` list into five columns of truncated, Latin-1-safe text."""
    return rf"""
    WITH printable AS (
        SELECT * REPLACE ([regexp_replace(coalesce(cell, 'N/A'), '[^\x00-\xFF]', '?', 'g')
                           FOR cell IN cells] AS cells)
        FROM ({rows_sql})),
    short AS (
        SELECT * REPLACE ([if(length(cell) > 26, left(cell, 23) || '...', cell)
                           FOR cell IN cells] AS cells)
        FROM printable)
    SELECT * EXCLUDE (cells), cells[1] AS cell_1, cells[2] AS cell_2, cells[3] AS cell_3,
           cells[4] AS cell_4, cells[5] AS cell_5
    FROM short
    """


MONTHLY_REPORT_TABLES = report_cells_sql(f"""
SELECT 'students' AS report, place,
       [place::VARCHAR, user_id, college_year, format('{{:,}}', attend_count),
        format('{{:,}}', total_score)] AS cells
FROM (SELECT *, {STUDENT_PLACE} AS place FROM ({MONTHLY_STUDENT_SCORES})) WHERE place <= 25
UNION ALL
SELECT 'events', place,
       [target_id, format('{{:,}}', views), format('{{:,}}', total_rsvps),
        format('{{:,}}', actual_attended), printf('%.1f%%', turnout_vs_rsvp_pct)]
FROM (SELECT *, {EVENT_PLACE} AS place FROM ({MONTHLY_EVENT_PERFORMANCE})) WHERE place <= 12
UNION ALL
SELECT 'posts', place,
       [target_id, format('{{:,}}', views), format('{{:,}}', likes),
        format('{{:,}}', comment_views), printf('%.1f%%', engagement_rate_pct)]
FROM (SELECT *, {MONTHLY_POST_PLACE} AS place FROM ({MONTHLY_POST_PERFORMANCE})) WHERE place <= 15
""")


def with_display_name(students_sql: str) -> str:
    return rf"""
    SELECT students.*,
           if(id IS NULL, 'User',
              regexp_replace(concat(first_name, ' ', last_name),
                             '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
               || ' (' || left(user_id, 8) || ')' AS display_name
    FROM ({students_sql}) AS students LEFT JOIN app_users ON id = user_id
    """


def with_event_name(events_sql: str) -> str:
    return f"""
    SELECT events.*, if(id IS NULL, 'Event (' || left(target_id, 8) || ')', name) AS name
    FROM ({events_sql}) AS events LEFT JOIN campus_events ON id = target_id
    """


def with_snippet(posts_sql: str) -> str:
    return f"""
    SELECT posts.*,
           CASE WHEN content IS NULL THEN 'Post (' || left(target_id, 8) || ')'
                WHEN length(content) > 40 THEN left(content, 40) || '...'
                ELSE content END AS content_snippet
    FROM ({posts_sql}) AS posts LEFT JOIN feed_posts ON id = target_id
    """


def _union_sections_sql(weekly_sql: str, monthly_sql: str) -> str:
    return f"""SELECT 'weekly' AS section, * FROM ({weekly_sql})
               UNION ALL SELECT 'monthly', * FROM ({monthly_sql})"""


NAMED_STUDENT_LEADERBOARD = f"""
SELECT user_id, {STUDENT_PLACE} AS place, display_name, college_year, total_score
FROM ({with_display_name(WEEKLY_STUDENT_SCORES)})
"""

NAMED_EVENT_RESULTS = f"""
SELECT section, target_id, name, total_rsvps, actual_attended, turnout_vs_rsvp_pct
FROM ({with_event_name(_union_sections_sql(WEEKLY_EVENT_PERFORMANCE, MONTHLY_EVENT_PERFORMANCE))})
"""

NAMED_POST_RESULTS = f"""
SELECT section, target_id, content_snippet, views, engagement_rate_pct
FROM ({with_snippet(_union_sections_sql(WEEKLY_POST_PERFORMANCE, MONTHLY_POST_PERFORMANCE))})
"""

_STORED_ROWS = """
SELECT 'students' AS family, week_key, like_count AS counted, len(attended_event_ids) AS listed
FROM stored_student_weeks
UNION ALL SELECT 'events', week_key, views, len(attendee_user_ids) FROM stored_event_weeks
UNION ALL SELECT 'posts', week_key, views, 0 FROM stored_post_weeks
"""

_STORED_TOTALS = f"""
SELECT files.*, count(stored.family) AS row_count, coalesce(sum(counted), 0)::BIGINT AS total,
       coalesce(sum(listed), 0)::BIGINT AS listed_ids
FROM ({_SUMMARY_FILES}) AS files LEFT JOIN ({_STORED_ROWS}) AS stored USING (family, week_key)
GROUP BY ALL
"""

SUMMARY_LOAD_CHECK = f"""
SELECT family, week_key, row_count, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       CASE WHEN row_count = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
            ELSE 'usable' END AS status
FROM ({_STORED_TOTALS})
"""

WEEKLY_SUMMARY_UPSERT = f"""
WITH results(family, row_count, total, listed_ids) AS (
    SELECT 'students', count(*), sum(like_count), sum(attend_count) FROM ({WEEKLY_STUDENT_SCORES})
    UNION ALL
    SELECT 'events', count(*), sum(views), sum(actual_attended) FROM ({WEEKLY_EVENT_PERFORMANCE})
    UNION ALL
    SELECT 'posts', count(*), sum(views), 0 FROM ({WEEKLY_POST_PERFORMANCE})),
written AS (
    SELECT family, '2026_w53' AS week_key, row_count, coalesce(total, 0)::BIGINT AS total,
           coalesce(listed_ids, 0)::BIGINT AS listed_ids
    FROM results WHERE EXISTS ({TRAILING_DAYS}))
SELECT * FROM written
UNION ALL
SELECT family, week_key, row_count, total, listed_ids
FROM ({_STORED_TOTALS}) ANTI JOIN written USING (family, week_key)
"""

SUMMARY_RETENTION = f"""
WITH decided AS (
    SELECT file_name, family, week_key, row_count,
           CASE WHEN family IS NULL THEN 'ignored'
                WHEN week_key IN ({_ACTIVE_WEEKS}) THEN 'active'
                WHEN week_key IN ({_ALIGNED_WEEKS}) THEN 'evicted'
                ELSE 'unaligned' END AS action
    FROM summary_files LEFT JOIN ({_STORED_TOTALS}) USING (file_name))
SELECT file_name, family, week_key, action, if(action = 'evicted', 0, row_count) AS rows_left
FROM decided
"""

_TIMESTAMPED_ACTIONS = "SELECT * FROM app_actions WHERE server_timestamp IS NOT NULL"
_BY_WEEK = f"{ISO_WEEK} AS week_key,"

WEEKLY_BACKFILL = f"""
SELECT 'students' AS family, week_key, user_id AS entry_id, college_year, total_score AS measure,
       NULL::DOUBLE AS rate_pct
FROM ({student_scores_sql(_TIMESTAMPED_ACTIONS, _BY_WEEK)})
UNION ALL
SELECT 'events', week_key, target_id, NULL, actual_attended, turnout_vs_rsvp_pct
FROM ({event_performance_sql(_TIMESTAMPED_ACTIONS, _BY_WEEK)})
UNION ALL
SELECT 'posts', week_key, target_id, NULL, views, engagement_rate_pct
FROM ({post_performance_sql(_TIMESTAMPED_ACTIONS, _BY_WEEK)})
"""
