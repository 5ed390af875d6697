"""DuckDB SQL queries for app usage."""

from quadpulse.queries.defaults import NOW
from quadpulse.queries.shared_sql import (
    FAMILY,
    ISO_WEEK,
    TIMESTAMPED_USER_ACTIONS,
    UTC_DATE,
    WEEK_AGO,
)

_USER_TIMELINE_WINDOW = "PARTITION BY user_id ORDER BY server_timestamp, arrival_no"

ACTIVE_USERS = f"""
WITH active AS (SELECT DISTINCT user_id, {UTC_DATE} AS seen FROM ({TIMESTAMPED_USER_ACTIONS})),
marked AS (SELECT *, min(seen) OVER (PARTITION BY user_id) AS first_seen FROM active),
dates AS (SELECT DISTINCT seen AS activity_date FROM active)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (seen = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_seen = activity_date) AS new_users,
       users_1d / users_28d AS stickiness
FROM dates JOIN marked ON seen BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""

COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', {UTC_DATE})::DATE AS monday
    FROM ({TIMESTAMPED_USER_ACTIONS})),
members AS (
    SELECT user_id, min(monday) AS cohort_start,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM active GROUP BY user_id)
SELECT cohort_start, (monday - cohort_start) // 7 AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id)
GROUP BY cohort_start, weeks_since, cohort_users
"""

ACTIVITY_CUBE = f"""
SELECT week_key, college_year, event_type, count(*) AS actions,
       count(DISTINCT user_id) AS users, count(DISTINCT target_id) AS targets
FROM (SELECT * REPLACE (coalesce(college_year, 'Alumni') AS college_year), {ISO_WEEK} AS week_key
      FROM app_actions WHERE server_timestamp IS NOT NULL)
GROUP BY CUBE (week_key, college_year, event_type)
HAVING count(*) > 0
"""

APP_SESSION_LENGTHS = f"""
WITH numbered AS (
    SELECT *, event_type IN ('session_start', 'session_end') AS is_marker,
           count(*) FILTER (event_type IN ('session_start', 'session_end'))
               OVER ({_USER_TIMELINE_WINDOW}) AS marker_no
    FROM ({TIMESTAMPED_USER_ACTIONS})),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, marker_no) - 1 AS actions FROM numbered)
SELECT arrival_no, user_id, server_timestamp AS started_at,
       CASE WHEN lead(event_type) OVER markers = 'session_end'
            THEN lead(server_timestamp) OVER markers - server_timestamp END AS length_seconds,
       actions
FROM counted WHERE is_marker
WINDOW markers AS ({_USER_TIMELINE_WINDOW})
QUALIFY event_type = 'session_start'
"""

ACTION_TRANSITIONS = f"""
WITH steps AS (
    SELECT user_id, event_type AS from_type, lead(event_type) OVER ({_USER_TIMELINE_WINDOW}) AS to_type,
           lead(server_timestamp) OVER ({_USER_TIMELINE_WINDOW}) - server_timestamp AS gap
    FROM ({TIMESTAMPED_USER_ACTIONS}))
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(gap) AS mean_gap
FROM steps WHERE gap <= 1800 GROUP BY from_type, to_type
"""

_RETRY_KEYS = "user_id, event_type, target_id, metric_value"

DROP_RETRIES = f"""
WITH marked AS (
    SELECT *, coalesce(user_id IS NULL OR server_timestamp - lag(server_timestamp)
                       OVER (PARTITION BY {_RETRY_KEYS} ORDER BY server_timestamp, arrival_no) > 5,
                       true) AS kept
    FROM app_actions),
runs AS (
    SELECT *, count(*) FILTER (kept)
                  OVER (PARTITION BY {_RETRY_KEYS} ORDER BY server_timestamp, arrival_no) AS run_no
    FROM marked)
SELECT * EXCLUDE (kept, run_no), count(*) OVER (PARTITION BY {_RETRY_KEYS}, run_no) - 1 AS retries
FROM runs QUALIFY kept
"""

RETRY_SCORE_INFLATION = f"""
WITH marked AS (
    SELECT user_id, if(event_type = 'like', 1, 5) AS worth,
           coalesce(server_timestamp - lag(server_timestamp) OVER (
               PARTITION BY {_RETRY_KEYS} ORDER BY server_timestamp) <= 5, false) AS is_retry
    FROM ({TIMESTAMPED_USER_ACTIONS})
    WHERE event_type IN ('like', 'create_post_start') AND server_timestamp >= {WEEK_AGO})
SELECT user_id, count(*) FILTER (is_retry) AS retries,
       (sum(worth) FILTER (is_retry))::BIGINT AS retry_points,
       (sum(worth) FILTER (NOT is_retry))::BIGINT AS earned_points
FROM marked GROUP BY user_id HAVING retries > 0
"""

LATE_ARRIVAL_AUDIT = f"""
SELECT {UTC_DATE} AS activity_date, count(*) AS actions,
       count(*) FILTER (delay > 60) AS over_minute, count(*) FILTER (delay > 86400) AS over_day,
       count(*) FILTER (delay > 604800) AS over_week, max(delay) AS max_delay
FROM (SELECT *, max(server_timestamp) OVER (ORDER BY arrival_no) - server_timestamp AS delay
      FROM app_actions WHERE server_timestamp < {NOW})
GROUP BY ALL
"""

MONTHLY_OVERLAP_AUDIT = """
WITH runs AS (
    SELECT epoch(unnest([DATE '2026-12-13', DATE '2026-12-20', DATE '2026-12-27',
                         DATE '2027-01-01']))::BIGINT AS run_time)
SELECT target_id, event_type, count(*) AS summed_count, count(DISTINCT arrival_no) AS true_count,
       (summed_count - true_count) / true_count * 100 AS overcount_pct
FROM app_actions JOIN runs ON server_timestamp >= run_time - 604800 AND server_timestamp < run_time
WHERE target_id IS NOT NULL
  AND event_type IN ('view_post', 'like', 'view_comments', 'view_event', 'rsvp_success')
GROUP BY target_id, event_type
"""

TRAFFIC_ALERTS = f"""
WITH hours AS (
    SELECT floor(server_timestamp / 3600)::BIGINT * 3600 AS hour_start, {FAMILY} AS family,
           count(*) AS actions
    FROM app_actions WHERE server_timestamp IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT DISTINCT hour_start + 86400 * unnest(range(8)) AS hour_start, family FROM hours
), levels AS (
    SELECT w.hour_start, w.family, max(coalesce(h.actions, 0)) FILTER (back = 0) AS actions,
           (median(coalesce(h.actions, 0)) FILTER (back > 0))::BIGINT AS baseline
    FROM (SELECT *, unnest(range(8)) AS back FROM wanted WHERE hour_start < {NOW}) w
    LEFT JOIN hours h ON h.family = w.family AND h.hour_start = w.hour_start - 86400 * back
    GROUP BY ALL
)
SELECT *, CASE WHEN actions >= 2 * baseline + 20 THEN 'spike'
               WHEN baseline >= 2 * actions + 20 THEN 'drop' ELSE 'normal' END AS status
FROM levels WHERE actions > 0 OR baseline > 0
"""

PEAK_CONCURRENT_STUDENTS = f"""
WITH spans AS (
    SELECT server_timestamp AS since,
           lead(server_timestamp) OVER (PARTITION BY user_id ORDER BY server_timestamp) AS next
    FROM ({TIMESTAMPED_USER_ACTIONS})
), online AS (
    SELECT moment, count(*) AS users
    FROM (SELECT unnest(range(since, if(next - since <= 1800, next, since + 1))) AS moment
          FROM spans)
    GROUP BY moment
)
SELECT floor(moment / 3600)::BIGINT * 3600 AS hour_start, max(users) AS peak_users,
       first(moment ORDER BY users DESC, moment) AS peak_at, sum(users)::BIGINT AS user_seconds
FROM online GROUP BY hour_start
"""
