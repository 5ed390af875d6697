"""DuckDB SQL queries for the supplementary student scores and leaderboards."""

from quadpulse.queries.defaults import NOW
from quadpulse.queries.results_sql import WEEKLY_STUDENT_SCORES, student_scores_sql
from quadpulse.queries.shared_sql import TIMESTAMPED_USER_ACTIONS, UTC_DATE, WEEK_AGO

DECAYED_STUDENT_SCORES = f"""
WITH weighted AS (
    SELECT *, pow(0.5, ({NOW} - server_timestamp) / 604800) AS weight,
           row_number() OVER (PARTITION BY user_id, event_type, target_id
                              ORDER BY server_timestamp) = 1 AS is_first
    FROM app_actions WHERE user_id IS NOT NULL AND server_timestamp < {NOW})
SELECT user_id,
       15 * sum(if(event_type = 'qr_scan_success' AND target_id IS NOT NULL AND is_first,
                   weight, 0)) AS attend_pts,
       5 * sum(if(event_type = 'create_post_start', weight, 0)) AS post_pts,
       sum(if(event_type = 'like', weight, 0)) AS like_pts,
       attend_pts + post_pts + like_pts AS decayed_score
FROM weighted GROUP BY user_id
"""

NET_STUDENT_SCORES = f"""
WITH recent AS (SELECT * FROM app_actions WHERE server_timestamp >= {WEEK_AGO}),
last_votes AS (
    SELECT user_id, event_type FROM recent
    WHERE event_type IN ('like', 'unlike') AND target_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, target_id
                               ORDER BY server_timestamp DESC, arrival_no DESC) = 1),
standing_posts AS (
    SELECT user_id, target_id FROM recent
    WHERE event_type = 'create_post_start' AND target_id IS NOT NULL
    EXCEPT
    SELECT user_id, target_id FROM recent
    WHERE event_type IN ('create_post_cancel', 'delete_post')),
counted AS (
    SELECT user_id, total_score AS gross_score, attend_pts,
           (SELECT count(*) FROM standing_posts WHERE user_id = scores.user_id) AS net_posts,
           (SELECT count(*) FROM last_votes
            WHERE user_id = scores.user_id AND event_type = 'like') AS net_likes
    FROM ({student_scores_sql("FROM recent")}) AS scores)
SELECT user_id, gross_score, net_posts, net_likes,
       attend_pts + 5 * net_posts + net_likes AS net_score
FROM counted
"""

_SLIDING_WINDOW_ACTIONS = f"""
SELECT *, {UTC_DATE} + unnest(range(7))::INTEGER AS score_date FROM ({TIMESTAMPED_USER_ACTIONS})
"""

ROLLING_STUDENT_SCORES = f"""
SELECT user_id, score_date, attend_count, post_count, like_count, total_score
FROM ({student_scores_sql(_SLIDING_WINDOW_ACTIONS, "score_date,")}) WHERE total_score > 0
"""

SCORE_FARMING_BURSTS = f"""
WITH scoring AS (
    SELECT user_id, server_timestamp, if(event_type = 'like', 1, 5) AS points
    FROM ({TIMESTAMPED_USER_ACTIONS}) WHERE event_type IN ('like', 'create_post_start')),
bursts AS (
    SELECT user_id, count(*) OVER last_minute AS peak_rows, server_timestamp AS peak_end,
           (sum(points) OVER last_minute)::BIGINT AS peak_points,
           (sum(points) OVER (PARTITION BY user_id))::BIGINT AS all_points
    FROM scoring
    WINDOW last_minute AS (PARTITION BY user_id ORDER BY server_timestamp
                           RANGE BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT * FROM bursts WHERE peak_rows >= 20
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_rows DESC, peak_end) = 1
"""

CLASS_YEAR_LEADERBOARDS = f"""
SELECT college_year, row_number() OVER (class ORDER BY total_score DESC, user_id) AS place,
       user_id, total_score, count(*) OVER class AS class_size,
       coalesce(total_score / nullif(sum(total_score) OVER class, 0), 0) AS class_share
FROM ({WEEKLY_STUDENT_SCORES})
WINDOW class AS (PARTITION BY college_year)
QUALIFY place <= 10
"""


def _ranks(start: int, prefix: str) -> str:
    week_sql = (
        f"FROM app_actions WHERE server_timestamp BETWEEN {start} AND {start} + 604799"
    )
    return f"""SELECT user_id, total_score AS {prefix}_score,
                      rank() OVER (ORDER BY total_score DESC) AS {prefix}_rank
               FROM ({student_scores_sql(week_sql)})"""


LEADERBOARD_MOVEMENT = f"""
SELECT *, previous_rank - current_rank AS places_gained
FROM ({_ranks(WEEK_AGO, "current")})
FULL JOIN ({_ranks(WEEK_AGO - 604800, "previous")}) USING (user_id)
"""

SCORE_DISTRIBUTION = f"""
WITH classes AS (
    SELECT college_year, count(*) AS students, count(*) FILTER (total_score = 0) AS zero_scores,
           avg(total_score) AS mean_score, list(total_score ORDER BY total_score) AS scores
    FROM ({WEEKLY_STUDENT_SCORES}) GROUP BY college_year)
SELECT * EXCLUDE (scores), scores[(students * 50 + 99) // 100] AS p50,
       scores[(students * 90 + 99) // 100] AS p90, scores[(students * 99 + 99) // 100] AS p99,
       scores[students] AS max_score
FROM classes
"""

CLASS_YEAR_HISTORY = """
WITH changes AS (
    SELECT *, college_year IS DISTINCT FROM
              lag(college_year) OVER (PARTITION BY user_id ORDER BY arrival_no) AS changed
    FROM app_actions WHERE user_id IS NOT NULL AND college_year IS NOT NULL),
versions AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY user_id ORDER BY arrival_no)
                  AS version_no
    FROM changes)
SELECT user_id, version_no, college_year, min(arrival_no) AS from_arrival,
       lead(min(arrival_no)) OVER (PARTITION BY user_id ORDER BY version_no) AS to_arrival,
       count(*) AS row_count
FROM versions GROUP BY user_id, version_no, college_year
"""
