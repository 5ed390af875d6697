"""Explicit schemas. Schema inference is never used, so empty inputs keep their column types."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the given nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Raw log line and its payload. Payload keys: event type, target, metric, user and class year.
LOG_LINE_SCHEMA = build_schema(timestamp=LONG, payload=STRING)
PAYLOAD_SCHEMA = build_schema(e=STRING, id=STRING, t=LONG, u=STRING, yr=STRING)

ACTION_SCHEMA = build_schema(
    server_timestamp=LONG,
    event_type=STRING,
    target_id=STRING,
    metric_value=LONG,
    user_id=STRING,
    college_year=STRING,
)

# One schema per summary family, shared by the weekly and monthly results.
SUMMARY_SCHEMAS = {
    "students": build_schema(
        user_id=STRING,
        college_year=STRING,
        attend_count=LONG,
        attended_event_ids=STRING_ARRAY,
        post_count=LONG,
        like_count=LONG,
        attend_pts=LONG,
        post_pts=LONG,
        like_pts=LONG,
        total_score=LONG,
    ),
    "events": build_schema(
        target_id=STRING,
        views=LONG,
        total_rsvps=LONG,
        actual_attended=LONG,
        attendee_user_ids=STRING_ARRAY,
        attended=LONG,
        rsvp_to_attendance_ratio=DOUBLE,
        turnout_vs_rsvp_pct=DOUBLE,
        conversion_rate_pct=DOUBLE,
    ),
    "posts": build_schema(
        target_id=STRING,
        views=LONG,
        likes=LONG,
        comment_views=LONG,
        engagement_rate_pct=DOUBLE,
    ),
}

# Columns required for a weekly summary to be included in a monthly rollup.
ROLLUP_COLUMNS = {
    "students": (
        "user_id",
        "college_year",
        "attended_event_ids",
        "post_count",
        "like_count",
    ),
    "events": ("target_id", "views", "total_rsvps", "attendee_user_ids"),
    "posts": ("target_id", "views", "likes", "comment_views"),
}


def _build_stored_weeks_schema(family: str) -> StructType:
    columns = {
        name: SUMMARY_SCHEMAS[family][name].dataType for name in ROLLUP_COLUMNS[family]
    }
    return build_schema(week_key=STRING, **columns)


TABLE_SCHEMAS = {
    "app_actions": build_schema(build_schema(arrival_no=LONG), ACTION_SCHEMA),
    "hot_log": build_schema(line_no=LONG, line_text=STRING),
    "log_segments": build_schema(object_name=STRING, object_bytes=BinaryType()),
    "app_users": build_schema(id=STRING, first_name=STRING, last_name=STRING),
    "campus_events": build_schema(id=STRING, name=STRING),
    "feed_posts": build_schema(id=STRING, content=STRING),
    "summary_files": build_schema(file_name=STRING, column_names=STRING_ARRAY),
    "stored_student_weeks": _build_stored_weeks_schema("students"),
    "stored_event_weeks": _build_stored_weeks_schema("events"),
    "stored_post_weeks": _build_stored_weeks_schema("posts"),
    "cache_documents": build_schema(doc_id=LONG, body=STRING),
}
