"""DuckDB SQL for the event, post and author queries."""

from quadpulse.queries.shared_sql import TIMESTAMPED_USER_ACTIONS, UTC_DATE


def _next_stage_sql(previous_stage: str, event_type: str) -> str:
    return f"""SELECT DISTINCT target_id, user_id, server_timestamp AS reached
               FROM {previous_stage} JOIN app_actions USING (target_id, user_id)
               WHERE event_type = '{event_type}' AND server_timestamp >= {previous_stage}.reached"""


def _stage_student_count_sql(stage: str) -> str:
    return f"(SELECT count(DISTINCT user_id) FROM {stage} WHERE target_id = events.target_id)"


RSVP_FUNNEL = f"""
WITH seen AS (
    SELECT DISTINCT target_id, user_id, server_timestamp AS reached FROM ({TIMESTAMPED_USER_ACTIONS})
    WHERE event_type = 'view_event' AND target_id IS NOT NULL),
clicks AS ({_next_stage_sql("seen", "rsvp_click")}),
bookings AS ({_next_stage_sql("clicks", "rsvp_success")}),
scans AS ({_next_stage_sql("bookings", "qr_scan_success")}),
counted AS (
    SELECT target_id, {_stage_student_count_sql("seen")} AS viewed, {_stage_student_count_sql("clicks")} AS clicked,
           {_stage_student_count_sql("bookings")} AS booked, {_stage_student_count_sql("scans")} AS checked_in
    FROM (SELECT DISTINCT target_id FROM seen) AS events)
SELECT *, checked_in / viewed AS conversion FROM counted
"""

ATTENDANCE_ROSTER = f"""
WITH pairs AS (
    SELECT target_id, user_id,
           coalesce(last(event_type ORDER BY server_timestamp, arrival_no)
                    FILTER (event_type <> 'qr_scan_success') = 'rsvp_success', false) AS booked,
           min(server_timestamp) FILTER (event_type = 'rsvp_success') AS first_rsvp,
           min(server_timestamp) FILTER (event_type = 'qr_scan_success') AS first_scan,
           count(*) FILTER (event_type = 'qr_scan_success') AS scans
    FROM ({TIMESTAMPED_USER_ACTIONS})
    WHERE target_id IS NOT NULL AND event_type IN ('rsvp_success', 'rsvp_cancel', 'qr_scan_success')
    GROUP BY target_id, user_id)
SELECT target_id, user_id,
       CASE WHEN scans > 0 THEN if(booked, 'attended', 'walk_in')
            WHEN NOT booked THEN 'cancelled'
            WHEN max(scans) OVER (PARTITION BY target_id) > 0 THEN 'no_show'
            ELSE 'pending' END AS status,
       first_rsvp, first_scan, scans
FROM pairs
"""


def _audience_overlap_sql(event_type: str) -> str:
    return f"""
    WITH pairs AS (
        SELECT user_id, target_id, count(*) OVER (PARTITION BY target_id) AS size
        FROM app_actions
        WHERE event_type = '{event_type}' AND user_id IS NOT NULL AND target_id IS NOT NULL
        GROUP BY user_id, target_id)
    SELECT a.target_id, b.target_id AS other_id, least(a.size, b.size) AS smaller_size,
           count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
    FROM pairs AS a JOIN pairs AS b ON a.user_id = b.user_id AND a.target_id <> b.target_id
    GROUP BY a.target_id, b.target_id, a.size, b.size
    """


EVENT_AUDIENCE_OVERLAP = f"""
SELECT target_id,
       row_number() OVER (PARTITION BY target_id ORDER BY jaccard DESC, shared DESC, other_id)
           AS place,
       other_id, shared, jaccard
FROM ({_audience_overlap_sql("qr_scan_success")}) WHERE shared >= 2 QUALIFY place <= 5
"""

SIMILAR_POSTS = f"""
SELECT target_id AS post_a, other_id AS post_b, shared, jaccard
FROM ({_audience_overlap_sql("like")}) WHERE target_id < other_id AND smaller_size >= 3 AND jaccard >= 0.4
"""

TRENDING_POSTS = f"""
WITH daily AS (
    SELECT {UTC_DATE} AS activity_date, target_id, count(*) AS interactions
    FROM app_actions
    WHERE event_type IN ('view_post', 'like', 'view_comments')
      AND target_id IS NOT NULL AND server_timestamp IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(yesterday.interactions, 0) AS day_before,
           today.interactions - day_before AS growth
    FROM daily AS today LEFT JOIN daily AS yesterday
      ON today.target_id = yesterday.target_id
     AND today.activity_date = yesterday.activity_date + 1)
SELECT activity_date,
       row_number() OVER (PARTITION BY activity_date
                          ORDER BY growth DESC, interactions DESC, target_id) AS place,
       target_id, interactions, day_before, growth
FROM compared WHERE growth > 0 QUALIFY place <= 10
"""

AUTHOR_REACH = """
WITH authors AS (
    SELECT target_id, arg_min(user_id, arrival_no) AS author_id FROM app_actions
    WHERE event_type = 'create_post_start' AND target_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY target_id)
SELECT author_id, count(DISTINCT target_id) AS posts_started,
       count(DISTINCT target_id) FILTER (
           user_id = author_id AND event_type IN ('create_post_cancel', 'delete_post'))
           AS posts_withdrawn,
       count(*) FILTER (event_type = 'view_post') AS views,
       count(*) FILTER (event_type = 'like') AS likes,
       count(DISTINCT user_id) FILTER (event_type = 'view_post' AND user_id <> author_id)
           AS audience
FROM authors JOIN app_actions USING (target_id)
GROUP BY author_id
"""
