"""Action types emitted by the app, and their leaderboard point values."""

VIEW_POST = "view_post"
VIEW_COMMENTS = "view_comments"
LIKE = "like"
UNLIKE = "unlike"
DELETE_POST = "delete_post"
POST_START = "create_post_start"
POST_CANCEL = "create_post_cancel"

VIEW_EVENT = "view_event"
RSVP_CLICK = "rsvp_click"
RSVP = "rsvp_success"
RSVP_CANCEL = "rsvp_cancel"
SHARE_EVENT = "share_event"
CHECK_IN = "qr_scan_success"

PULL_TO_REFRESH = "pull_to_refresh"
SCROLL_DEPTH = "scroll_depth"
CHECK_RANK = "check_rank"
PROFILE_PRESS = "profile_press"

SESSION_START = "session_start"
SESSION_END = "session_end"

# Known action types grouped by family. All other types map to OTHER_FAMILY.
ACTION_FAMILIES = {
    "posts": (
        VIEW_POST,
        VIEW_COMMENTS,
        LIKE,
        UNLIKE,
        DELETE_POST,
        POST_START,
        POST_CANCEL,
    ),
    "events": (VIEW_EVENT, RSVP_CLICK, RSVP, RSVP_CANCEL, SHARE_EVENT, CHECK_IN),
    "feed_ui": (PULL_TO_REFRESH, SCROLL_DEPTH, CHECK_RANK, PROFILE_PRESS),
    "sessions": (SESSION_START, SESSION_END),
}
OTHER_FAMILY = "other"

# Leaderboard points per event attended, post started and like given.
ATTEND_POINTS = 15
POST_POINTS = 5
LIKE_POINTS = 1

# Class years of enrolled students, and the default when a student reports none.
CLASS_YEARS = ("Freshman", "Sophomore", "Junior", "Senior")
DEFAULT_YEAR = "Alumni"

# A visit ends when a student has been idle for longer than this many seconds.
VISIT_GAP_SECONDS = 1800
