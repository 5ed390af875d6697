"""Small input tables with many edge cases.

All data is synthetic, including the deliberately corrupted files and lines.
Low-cardinality IDs and clustered timestamps make ties, duplicates and boundary cases common.
"""

import gzip
import json
import random

from quadpulse.functions.calendar import DAY, WEEK
from quadpulse.queries.defaults import NOW
from quadpulse.schemas import SUMMARY_SCHEMAS
from quadpulse.vocabulary import ACTION_FAMILIES
from tests.helpers import action, log_line, gzip_lines

# U+FF21 sorts before the emoji by code point, but after it in UTF-16.
USERS = ["", "a", "A", "Ａ", "🎓" * 9, *(f"student-{n:02d}" for n in range(20))]
TARGETS = [
    "",
    "a",
    "x,y",
    "Ａ",
    "🎉",
    "t" * 300,
    *(f"target-{n:02d}" for n in range(12)),
]
YEARS = [
    None,
    None,
    "Freshman",
    "Sophomore",
    "Junior",
    "Senior",
    "Alumni",
    "senior",
    "",
    "三年",
]
KNOWN_TYPES = [name for names in ACTION_FAMILIES.values() for name in names]
TYPES = [
    *KNOWN_TYPES,
    *["like", "qr_scan_success", "view_post"] * 2,
    "Like",
    "like ",
    "",
]


def build_tables():
    rng = random.Random(7)
    return {
        "app_actions": _build_actions(rng),
        "hot_log": _build_hot_log(rng),
        "log_segments": list(_build_segments(rng).items()),
        "cache_documents": list(enumerate(_build_documents())),
        **_build_lookups(),
        **_build_summaries(rng),
    }


def _random_action(rng):
    boundaries = [
        NOW,
        NOW - WEEK,
        NOW - 2 * WEEK,
        NOW - DAY,
        NOW - rng.randrange(50) * DAY,
    ]
    ts = rng.choice(boundaries) + rng.choice(
        [-1801, -1800, -60, -59, -6, -5, -1, 0, 0, 1, 5, 1800]
    )
    return action(
        rng.choice(TYPES),
        user=rng.choice([None, "kiosk", "kiosk", *rng.sample(USERS, 4)]),
        target=rng.choice([None, *TARGETS]),
        at=rng.choices([ts, None, 0, -1, NOW + 9 * DAY], [60, 2, 1, 1, 1])[0],
        year=rng.choice(YEARS),
        metric=rng.choice([None, None, None, -1, 7, 2**62 + 1]),
    )


def _build_actions(rng):
    rows = [_random_action(rng) for _ in range(2000)]
    rows += [action("like", "kiosk", "a", NOW - DAY, "Junior")] * 700
    rows += [
        action("like", "a", "🎉", NOW - 3 * DAY + second)
        for second in range(-30, 40, 3)
    ]
    rng.shuffle(rows)
    numbered_rows = [(3 * index - 50, *row) for index, row in enumerate(rows)]
    rng.shuffle(numbered_rows)
    return numbered_rows


def _random_log_lines(rng, count, ticks=1):
    actions = (_random_action(rng) for _ in range(count))
    return [
        log_line(ts and ts * ticks, e=event_type, id=target, t=metric, u=user, yr=year)
        for ts, event_type, target, metric, user, year in actions
    ]


VALID_LINES = [
    '{"payload": {"u": "a", "e": "like", "src": {"e": "push", "id": "x"}}, "timestamp": 12}',
    ' \t{"timestamp": "soon", "payload": "{\\"e\\": \\"\\", \\"id\\": 4711}", "node": "edge"}\r',
    '{"timestamp": 1.5, "payload": {"e": "like", "t": "12", "yr": true}, "Node": null}',
    '{"timestamp": [1], "payload": {"e": "like", "t": 1.0, "E": "other"}, "a.b c": [1,2]}',
    '{"payload": {"e": "like", "t": 9223372036854775808, "e ": 1e3}, "User_ID": 7, "": "x"}',
    '{"timestamp": 1, "payload": {"e": null, "u": "a", "stack": ["x"]}, "unused": 1}',
    '{"timestamp": 1, "payload": "{}"}',
    '{"timestamp": 1, "payload": null}',
    '{"timestamp": 1, "Payload": {"e": "like"}}',
    "",
    " \t\r",
]
BAD_LINES = [
    '{"timestamp": 17',
    '{"timestamp": 1, "payload": {"e": "like"}} x',
    '{"timestamp": 1, "payload": {"e": "like"}}{"timestamp": 2}',
    '{"timestamp": 1, "payload": {"e": "like"}},{"timestamp": 2}',
    '{"timestamp": 1, "payload": {"e": "like"}}]',
    '[{"timestamp": 1, "payload": {"e": "like"}}]',
    "{'timestamp': 1, 'payload': {'e': 'like'}}",
    "null",
    " ",
]
BAD_PAYLOADS = [
    json.dumps({"timestamp": 1, "payload": payload})
    for payload in (
        "heartbeat",
        "",
        '{"e": "like"',
        '{"e": "like"} 1',
        "null",
        [{"e": "like"}],
        5,
    )
]


def _build_hot_log(rng):
    lines = [
        *_random_log_lines(rng, 400, ticks=1000),
        *_random_log_lines(rng, 20),
        *VALID_LINES,
        *BAD_LINES,
    ]
    lines += [
        *BAD_PAYLOADS,
        log_line(NOW * 1000, e="like", u="two-lines").replace(",", ",\n", 1),
    ]
    rng.shuffle(lines)
    return [(2 * index + 5, line) for index, line in enumerate(lines)][::-1]


def _build_segments(rng):
    def filename(tag, age=DAY):
        return f"segment_{NOW - age}_{tag}.log.gz"

    valid_gzip = gzip_lines(*_random_log_lines(rng, 40))
    return {
        **{
            filename(f"n{n}", n * DAY): gzip_lines(*_random_log_lines(rng, 60))
            for n in range(6)
        },
        filename("odd"): gzip_lines(
            *VALID_LINES, *_random_log_lines(rng, 5), end="\r\n"
        ),
        filename("sound"): valid_gzip,
        filename("copy: 100% é+[x]*"): gzip.compress(
            gzip.decompress(valid_gzip), compresslevel=1
        ),
        filename("members"): gzip_lines(*_random_log_lines(rng, 3))
        + gzip_lines(*_random_log_lines(rng, 1), end=""),
        filename("on-cutoff", 14 * DAY): gzip_lines(*_random_log_lines(rng, 5)),
        filename("too-old", 14 * DAY + 1): gzip_lines(*_random_log_lines(rng, 5)),
        filename("cut-off"): valid_gzip[:-9],
        filename("checksum"): valid_gzip[:-8] + bytes(4) + valid_gzip[-4:],
        filename("trailing"): valid_gzip + b"junk",
        filename("plain"): gzip.decompress(valid_gzip),
        filename("latin-1"): gzip.compress(
            b'{"timestamp": 1, "payload": {"e": "\xe9"}}'
        ),
        filename("unfetched"): None,
        filename("no-bytes"): b"",
        filename("no-text"): gzip_lines(),
        filename("blank"): gzip_lines("", " \r"),
        filename("bad-line"): gzip_lines(
            *_random_log_lines(rng, 5), *BAD_LINES, *BAD_PAYLOADS
        ),
        filename("bad-payload"): gzip_lines(*_random_log_lines(rng, 5), *BAD_PAYLOADS),
        filename("no-timestamp"): gzip_lines('{"ts": 1, "payload": {"e": "like"}}'),
        filename("no-payload"): gzip_lines('{"timestamp": 1, "body": {"payload": 1}}'),
        filename("null-keys"): gzip_lines(
            '{"timestamp": null, "payload": {"e": "like"}}'
        ),
        f"segment_{NOW * 1000}.log.gz": gzip_lines(*_random_log_lines(rng, 5)),
        f"segment_{10**20}.gz": gzip_lines(*_random_log_lines(rng, 5)),
        "segment_recovered.log.gz": gzip_lines(*_random_log_lines(rng, 5)),
        "segment_-5.gz": gzip_lines(*_random_log_lines(rng, 5)),
        "segment_٣.gz": gzip_lines(*_random_log_lines(rng, 5)),
        "segment_007.gz": valid_gzip,
        f"Segment_{NOW}.log.gz": valid_gzip,
        f"segment_{NOW}.log.gz.tmp": valid_gzip,
        f"segment_{NOW}.log.gz\n": valid_gzip,
    }


def _build_lookups():
    names = [
        ("Ada", "Lee"),
        (None, "Lee"),
        (None, None),
        ("", ""),
        ("  Bo\t", "x  y　\n"),
    ]
    texts = ["short", None, "", "é" * 40, "🎉" * 41, " two\nlines ", "w" * 500]
    return {
        "app_users": [
            (user, *names[n % 5]) for n, user in enumerate(USERS) if n % 7 != 1
        ],
        "campus_events": [
            (t, texts[n % 7]) for n, t in enumerate(TARGETS) if n % 5 != 4
        ],
        "feed_posts": [(t, texts[n % 7]) for n, t in enumerate(TARGETS) if n % 6 != 5],
    }


def _build_summaries(rng):
    weeks = ["2025_w52", *(f"2026_w{number}" for number in range(46, 54))]
    files = {
        f"{f}_{week}.parquet": SUMMARY_SCHEMAS[f].names
        for f in SUMMARY_SCHEMAS
        for week in weeks
    }
    del files["posts_2026_w50.parquet"], files["students_2025_w52.parquet"]
    files["posts_2026_w51.parquet"] = ["target_id", "views", "Likes", None]
    files["events_2026_w52.parquet"] = None
    files |= dict.fromkeys(
        ["notes.txt", "Posts_2026_w50.parquet", "posts_2026_w50.parquet.tmp"]
    )
    files |= dict.fromkeys(
        ["posts_.parquet", "posts_a/b=c%20.parquet"], SUMMARY_SCHEMAS["posts"].names
    )

    def random_count():
        return rng.choice([None, 0, 0, 1, 3, 16, 1234567])

    def random_ids(pool):
        return rng.choice([None, [], rng.choices([None, *pool], k=6)])

    def sample_keys(pool, stored_weeks):
        return [(week, key) for week in stored_weeks for key in rng.sample(pool, 14)]

    return {
        "summary_files": list(files.items()),
        "stored_student_weeks": [
            (
                *key,
                rng.choice(YEARS),
                random_ids(TARGETS),
                random_count(),
                random_count(),
            )
            for key in sample_keys(USERS, weeks)
        ],
        "stored_event_weeks": [
            (*key, random_count(), random_count(), random_ids(USERS))
            for key in sample_keys(
                TARGETS, [week for week in weeks if week != "2026_w49"]
            )
        ],
        "stored_post_weeks": [
            (*key, random_count(), random_count(), random_count())
            for key in sample_keys(TARGETS, [*weeks, "", "a/b=c%20"])
        ],
    }


def _build_documents():
    student = {
        "user_id": "a",
        "college_year": "三年",
        "attend_count": 1200,
        "total_score": 2.5,
    }
    event = {
        "target_id": "🎉",
        "views": "many",
        "actual_attended": 3,
        "turnout_vs_rsvp_pct": 1250,
    }
    post = {
        "target_id": "t" * 300,
        "views": "1234",
        "likes": 7.0,
        "engagement_rate_pct": 0.25,
    }
    month = {
        "students": [student, None, {"user_id": 7, "total_score": 30}] * 10,
        "events": [
            event,
            {"turnout_vs_rsvp_pct": "high"},
            {"target_id": "unknown-event"},
        ],
        "posts": [post, 5],
        "post_of_the_month": post,
    }
    base_doc = {
        "last_updated": "2026-12-31T00:00:00+00:00",
        "student_leaderboard": [student, {"user_id": None}, {"user_id": "A"}],
        "weekly": {"events": [event, event], "posts": []},
        "monthly": month,
    }
    overrides = [
        {"last_updated": None, "weekly": {"events": None, "posts": "[1]"}},
        {"student_leaderboard": []},
        {"student_leaderboard": {"user_id": "a"}},
        {"student_leaderboard": ["user_id"]},
        {"student_leaderboard": [{"user_id": None, "college_year": None}]},
        {"weekly": ["events"], "monthly": None},
        {"weekly": {"events": []}, "monthly": {**month, "students": []}},
        {"monthly": {"students": [student], "post_of_the_month": {}}},
    ]
    partial_docs = [
        {key: base_doc[key] for key in base_doc if key != omitted}
        for omitted in base_doc
    ]
    texts = [
        json.dumps(doc)
        for doc in partial_docs + [base_doc | override for override in overrides]
    ]
    text = json.dumps(base_doc, indent=2)
    return [
        "",
        text[:-20],
        text + "}",
        f"[{text}]",
        f"{text},{text}",
        "null",
        *texts,
        text,
    ]
