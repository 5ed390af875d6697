"""DuckDB SQL queries for data maintenance."""

ERASE_DEPARTED_STUDENTS = """
WITH places AS (
    SELECT 'app_actions' AS source, event_type AS slice, true AS stays,
           [user_id, if(event_type = 'profile_press', target_id, NULL)] AS ids
    FROM app_actions
    UNION ALL
    SELECT 'stored_student_weeks', week_key, user_id IN (SELECT id FROM app_users), [user_id]
    FROM stored_student_weeks
    UNION ALL
    SELECT 'stored_event_weeks', week_key, true, attendee_user_ids FROM stored_event_weeks
), mentions AS (
    SELECT source, slice, count(mentioned) - count(id) AS removed, count(DISTINCT id) AS users
    FROM (SELECT source, slice, unnest(ids) AS mentioned FROM places)
    LEFT JOIN app_users ON id = mentioned
    GROUP BY ALL
)
SELECT source, slice, coalesce(removed, 0) AS ids_removed, count(*) FILTER (stays) AS rows_left,
       coalesce(users, 0) AS users_left
FROM places LEFT JOIN mentions USING (source, slice)
GROUP BY ALL
"""

ATTENDANCE_RECONCILIATION = """
WITH by_students AS (
    SELECT DISTINCT week_key, user_id, unnest(attended_event_ids) AS target_id, 1 AS student
    FROM stored_student_weeks
), by_events AS (
    SELECT DISTINCT week_key, unnest(attendee_user_ids) AS user_id, target_id, 1 AS event
    FROM stored_event_weeks
), listed AS (
    SELECT file_name, unnest(column_names) AS name FROM summary_files
)
SELECT week_key, target_id, count(student + event) AS matched,
       count(*) - count(event) AS only_student_side, count(*) - count(student) AS only_event_side,
       15 * (count(event) - count(student)) AS points_at_stake
FROM by_students FULL JOIN by_events USING (week_key, user_id, target_id)
WHERE user_id IS NOT NULL AND target_id IS NOT NULL
  AND 'students_' || week_key || '.parquet'
      IN (SELECT file_name FROM listed WHERE name = 'attended_event_ids')
  AND 'events_' || week_key || '.parquet'
      IN (SELECT file_name FROM listed WHERE name = 'attendee_user_ids')
GROUP BY ALL
"""
