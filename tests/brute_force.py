"""Pure-Python reference implementations of jobs SQL can't express, favouring clarity over speed."""

import gzip
import json
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone

from quadpulse.schemas import ROLLUP_COLUMNS
from quadpulse.sources.tables import STORED_WEEK_TABLES
from tests.helpers import read_rows

DAY = 86400

# Per family: the ID column, the ID list column, and the event type behind each count column.
ID_COLUMNS = {"students": "user_id", "events": "target_id", "posts": "target_id"}
ID_LIST_COLUMNS = {"students": "attended_event_ids", "events": "attendee_user_ids"}
COUNTED_EVENT_TYPES = {
    "students": {"post_count": "create_post_start", "like_count": "like"},
    "events": {"views": "view_event", "total_rsvps": "rsvp_success"},
    "posts": {"views": "view_post", "likes": "like", "comment_views": "view_comments"},
}


def parse_json_object(text):
    """Return a dict if the text is exactly one standard JSON object, otherwise None."""
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def decode_line(text):
    """Return (None, action) for a valid line, otherwise (rejection reason, None)."""
    if not text.strip(" \t\r\n"):
        return "blank", None
    line = parse_json_object(text)
    if line is None:
        return "bad_line", None
    payload = line.get("payload")
    if payload is None:
        return "no_payload", None
    payload = parse_json_object(payload) if isinstance(payload, str) else payload
    if not isinstance(payload, dict):
        return "bad_payload", None
    if payload.get("e") is None:
        return "no_event_type", None
    return None, {
        "server_timestamp": as_integer(line.get("timestamp")),
        "event_type": as_text(payload["e"]),
        "target_id": as_text(payload.get("id")),
        "metric_value": as_integer(payload.get("t")),
        "user_id": as_text(payload.get("u")),
        "college_year": as_text(payload.get("yr")),
    }


def try_decompress(data):
    try:
        return None if data is None else gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


def segment_lines(data):
    """Return the lines of a segment, or None if it is corrupt."""
    content = try_decompress(data)
    try:
        return None if content is None else content.decode().split("\n")
    except UnicodeDecodeError:
        return None


def segment_status(data):
    lines = segment_lines(data)
    if lines is None:
        return "corrupt", None
    reasons = Counter(decode_line(line)[0] for line in lines)
    line_count = len(lines) - reasons["blank"]
    keys = {key for line in lines for key in parse_json_object(line) or {}}
    failures = {
        "empty": line_count == 0,
        "bad_line": reasons["bad_line"],
        "missing_column": not {"timestamp", "payload"} <= keys,
        "bad_payload": reasons["bad_payload"],
    }
    return (
        next((status for status, failed in failures.items() if failed), "ok"),
        line_count,
    )


def read_objects(data_dir):
    return {
        row["object_name"]: row["object_bytes"]
        for row in read_rows(data_dir, "log_segments")
    }


def select_segments(objects, now):
    def is_selected(name):
        if not (name.startswith("segment_") and name.endswith(".gz")):
            return False
        epoch = re.split(r"[_.]", name)[1]
        return not (epoch.isascii() and epoch.isdigit() and int(epoch) < now - 14 * DAY)

    return {name: data for name, data in objects.items() if is_selected(name)}


def ingest_segments(objects):
    """Return (name, line number, action, line) for each row of valid segments, in arrival order."""
    return [
        (name, line_no, action, line)
        for name, data in sorted(objects.items())
        if segment_status(data)[0] == "ok"
        for line_no, line in enumerate(segment_lines(data), start=1)
        if (action := decode_line(line)[1])
    ]


def summarize(actions):
    """Aggregate actions into summary rows per family. `actions` must be in arrival order."""
    rows = {family: {} for family in ID_COLUMNS}
    for action in actions:
        event_type = action["event_type"]
        user = action["user_id"]
        target = action["target_id"]
        applies_to = {
            "students": True,
            "events": event_type
            in (*COUNTED_EVENT_TYPES["events"].values(), "qr_scan_success"),
            "posts": event_type in COUNTED_EVENT_TYPES["posts"].values(),
        }
        for family, id_column in ID_COLUMNS.items():
            if action[id_column] is None or not applies_to[family]:
                continue
            row = rows[family].setdefault(
                action[id_column], {id_column: action[id_column]}
            )
            for name, counted_type in COUNTED_EVENT_TYPES[family].items():
                row[name] = row.get(name, 0) + (event_type == counted_type)
            if event_type == "qr_scan_success" and None not in (user, target):
                row.setdefault(ID_LIST_COLUMNS[family], set()).add(
                    user if family == "events" else target
                )
            if action["college_year"] is not None:
                row["college_year"] = action["college_year"]
            row.setdefault("college_year", "Alumni")
    return {family: list(rows_by_id.values()) for family, rows_by_id in rows.items()}


def rank_summaries(family, rows, monthly):
    """Return (id, year, measure, rate) per ID in dashboard order. `rows` must be in week order."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[ID_COLUMNS[family]]].append(row)
    entries = []
    for key, group in groups.items():
        sums = {
            name: sum(row[name] or 0 for row in group)
            for name in COUNTED_EVENT_TYPES[family]
        }
        attend_count = len(
            {id_ for row in group for id_ in row.get(ID_LIST_COLUMNS.get(family)) or ()}
            - {None}
        )
        if family == "students":
            years = [
                row["college_year"] for row in group if row["college_year"] is not None
            ]
            score = 15 * attend_count + 5 * sums["post_count"] + sums["like_count"]
            entries.append((key, ["Alumni", *years][-1], score, None))
        elif family == "events":
            entries.append(
                (key, None, attend_count, _percent(attend_count, sums["total_rsvps"]))
            )
        else:
            rate = _percent(sums["likes"] + sums["comment_views"], sums["views"])
            entries.append((key, None, sums["views"], rate))
    sort_by_rate = monthly and family == "posts"
    return sorted(
        entries,
        key=lambda entry: (-entry[3] if sort_by_rate else 0, -entry[2], entry[0]),
    )


def _percent(numerator, denominator):
    return round(numerator / denominator * 100 * 10) / 10 if denominator > 0 else 0.0


class InMemorySummaryStore:
    """An in-memory summary store that maps (family, week) to (column names, rows)."""

    def __init__(self, data_dir=None):
        self.files = {}
        for file in read_rows(data_dir, "summary_files") if data_dir else []:
            if match := re.fullmatch(
                r"(students|events|posts)_(.*)\.parquet", file["file_name"]
            ):
                rows = read_rows(data_dir, STORED_WEEK_TABLES[match[1]])
                week_rows = [row for row in rows if row["week_key"] == match[2]]
                self.files[match.groups()] = (file["column_names"] or [], week_rows)

    def write(self, now, results):
        year, week, _ = datetime.fromtimestamp(now, timezone.utc).isocalendar()
        for family, rows in results.items():
            self.files[family, f"{year}_w{week:02d}"] = (ROLLUP_COLUMNS[family], rows)

    def evict(self):
        expired_weeks = self._aligned()[:-4]
        self.files = {
            key: file for key, file in self.files.items() if key[1] not in expired_weeks
        }
        return expired_weeks

    def month(self):
        rollup = {}
        for family, required in ROLLUP_COLUMNS.items():
            files = (self.files[family, week] for week in self._aligned()[-4:])
            rows = [
                row
                for columns, rows in files
                if set(required) <= set(columns)
                for row in rows
            ]
            rollup[family] = rank_summaries(family, rows, monthly=True)
        return rollup

    def _aligned(self):
        return sorted(
            week
            for week, n in Counter(week for _, week in self.files).items()
            if n == 3
        )


def build_label_lookups(data_dir):
    """Return an ID-to-label function for each family."""
    users, events, posts = (
        {row["id"]: row for row in read_rows(data_dir, table)}
        for table in ("app_users", "campus_events", "feed_posts")
    )

    def get_student_label(key):
        user = users.get(key, {"first_name": "User", "last_name": None})
        return (
            f"{user['first_name'] or ''} {user['last_name'] or ''}".strip()
            + f" ({key[:8]})"
        )

    def get_event_label(key):
        return events[key]["name"] if key in events else f"Event ({key[:8]})"

    def get_post_label(key):
        content = posts.get(key, {}).get("content")
        if content is None:
            return f"Post ({key[:8]})"
        return content if len(content) <= 40 else f"{content[:40]}..."

    return {
        "students": get_student_label,
        "events": get_event_label,
        "posts": get_post_label,
    }


def published(data_dir, weekly, monthly, top_post):
    """Build the dashboard rows from ranked weekly and monthly entries."""
    lookups = build_label_lookups(data_dir)
    sections = {
        "student_leaderboard": (weekly["students"], lookups["students"]),
        "weekly.events": (weekly["events"], lookups["events"]),
        "weekly.posts": (weekly["posts"], lookups["posts"]),
        "monthly.students": (monthly["students"], None),
        "monthly.events": (monthly["events"], lookups["events"]),
        "monthly.posts": (monthly["posts"], lookups["posts"]),
        "monthly.post_of_the_month": (top_post, None),
    }
    return [
        (
            section,
            rank,
            key,
            get_label(key) if get_label and key is not None else None,
            *metrics,
        )
        for section, (entries, get_label) in sections.items()
        for rank, (key, *metrics) in enumerate(entries, start=1)
    ]


def daily_run(data_dir, now):
    """Run the daily job on the segments; return the ranked weekly entries and the updated store."""
    actions = [
        action
        for _, _, action, _ in ingest_segments(
            select_segments(read_objects(data_dir), now)
        )
    ]
    results = summarize(
        [a for a in actions if (a["server_timestamp"] or 0) >= now - 7 * DAY]
    )
    store = InMemorySummaryStore(data_dir)
    store.write(now, results)
    store.evict()
    return {
        family: rank_summaries(family, rows, monthly=False)
        for family, rows in results.items()
    }, store


def distinct_pairs(actions, event_type):
    """Return the distinct non-null (user_id, target_id) pairs for an event type."""
    pairs = {
        (a["user_id"], a["target_id"]) for a in actions if a["event_type"] == event_type
    }
    return {pair for pair in pairs if None not in pair}
