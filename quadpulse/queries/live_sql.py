"""DuckDB SQL for the final state of the live tables after all actions have been processed."""

from quadpulse.queries import results_sql as results
from quadpulse.queries.shared_sql import FAMILY, ISO_WEEK, TIMESTAMPED_USER_ACTIONS

HOURLY_ACTIVITY = f"""
SELECT floor(server_timestamp / 3600)::BIGINT * 3600 AS hour_start, {FAMILY} AS family,
       count(*) AS actions, count(*) FILTER (user_id IS NULL) AS anonymous_actions
FROM app_actions WHERE server_timestamp IS NOT NULL GROUP BY ALL
"""

STUDENT_SCORES_BY_WEEK = f"""
SELECT week_key, user_id, college_year, attend_count, post_count, like_count, total_score
FROM ({results.student_scores_sql(TIMESTAMPED_USER_ACTIONS, f"{ISO_WEEK} AS week_key,")})
"""

_RSVPS_AND_SCANS = (
    "FROM app_actions WHERE event_type IN ('rsvp_success', 'qr_scan_success')"
)

EVENT_TURNOUT = f"""
SELECT target_id, name, total_rsvps, actual_attended, turnout_vs_rsvp_pct
FROM ({results.with_event_name(results.event_performance_sql(_RSVPS_AND_SCANS))})
"""

_SLIDING_WINDOW_ACTIONS = """
SELECT *, (floor(server_timestamp / 86400)::BIGINT + unnest(range(1, 8))) * 86400 AS window_end
FROM app_actions WHERE server_timestamp IS NOT NULL
"""

SLIDING_POST_ENGAGEMENT = results.post_performance_sql(
    _SLIDING_WINDOW_ACTIONS, "window_end,"
)

STANDING_LIKES = f"""
SELECT target_id, user_id, server_timestamp AS liked_at, arrival_no
FROM ({TIMESTAMPED_USER_ACTIONS}) WHERE event_type IN ('like', 'unlike') AND target_id IS NOT NULL
QUALIFY event_type = 'like' AND row_number() OVER (
    PARTITION BY target_id, user_id ORDER BY server_timestamp DESC, arrival_no DESC) = 1
"""

RSVP_CHECK_IN_MATCHES = """
SELECT rsvps.arrival_no AS rsvp_arrival, scans.arrival_no AS scan_arrival, target_id, user_id,
       scans.server_timestamp - rsvps.server_timestamp AS lead_seconds
FROM app_actions AS rsvps JOIN app_actions AS scans USING (target_id, user_id)
WHERE rsvps.event_type = 'rsvp_success' AND scans.event_type = 'qr_scan_success'
  AND lead_seconds BETWEEN 0 AND 1209600
"""

VISITS = f"""
WITH gaps AS (
    SELECT *, server_timestamp - lag(server_timestamp)
                  OVER (PARTITION BY user_id ORDER BY server_timestamp, arrival_no) AS gap
    FROM ({TIMESTAMPED_USER_ACTIONS})),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800)
                  OVER (PARTITION BY user_id ORDER BY server_timestamp, arrival_no) AS visit_no
    FROM gaps)
SELECT user_id, min(server_timestamp) AS started_at, max(server_timestamp) AS ended_at,
       count(*) AS actions, count(*) FILTER (event_type = 'view_post') AS post_views
FROM numbered GROUP BY user_id, visit_no
"""
