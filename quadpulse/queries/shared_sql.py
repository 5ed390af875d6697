"""Shared DuckDB SQL expressions. All queries assume the default run time, `NOW`."""

from quadpulse.queries.defaults import NOW

WEEK_AGO = NOW - 604800

UTC_DATE = "(DATE '1970-01-01' + floor(server_timestamp / 86400)::INTEGER)"
ISO_WEEK = f"strftime({UTC_DATE}, '%G_w%V')"

FAMILY = """CASE
    WHEN event_type IN ('view_post', 'view_comments', 'like', 'unlike', 'delete_post',
                        'create_post_start', 'create_post_cancel') THEN 'posts'
    WHEN event_type IN ('view_event', 'rsvp_click', 'rsvp_success', 'rsvp_cancel',
                        'share_event', 'qr_scan_success') THEN 'events'
    WHEN event_type IN ('pull_to_refresh', 'scroll_depth', 'check_rank',
                        'profile_press') THEN 'feed_ui'
    WHEN event_type IN ('session_start', 'session_end') THEN 'sessions'
    ELSE 'other' END"""

TIMESTAMPED_USER_ACTIONS = """
SELECT * FROM app_actions WHERE user_id IS NOT NULL AND server_timestamp IS NOT NULL
"""


def percent_sql(numerator: str, denominator: str) -> str:
    return f"if({denominator} > 0, round_even(({numerator}) / {denominator} * 100 * 10, 0) / 10, 0)"


def json_object_sql(expr: str) -> str:
    """Build SQL that casts `expr` to JSON if it is a single JSON object, or else yields null."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"
