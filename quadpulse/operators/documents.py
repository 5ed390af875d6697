"""Parse and validate dashboards published as single JSON documents (`doc_id` and `body` columns).

Each body is parsed with an explicit schema down to the entry level, leaving entries as JSON
strings. This supports documents of any size, and a type mismatch affects only the invalid value.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse import layout
from quadpulse.functions import calendar
from quadpulse.functions.json_values import (
    has_key,
    parse_object_fields,
    get_typed_field,
    with_parsed_json,
)
from quadpulse.layout import FAMILIES, SECTIONS, Section
from quadpulse.operators.dashboard import to_entry_json
from quadpulse.schemas import STRING, STRING_ARRAY, build_schema

DOCUMENT_SCHEMA = build_schema(
    last_updated=STRING,
    student_leaderboard=STRING_ARRAY,
    weekly=build_schema(events=STRING_ARRAY, posts=STRING_ARRAY),
    monthly=build_schema(
        students=STRING_ARRAY,
        events=STRING_ARRAY,
        posts=STRING_ARRAY,
        post_of_the_month=STRING,
    ),
)

# Keys the front end requires at the top level and in the first leaderboard entry.
REQUIRED_KEYS = ("last_updated", "student_leaderboard", "weekly", "monthly")
REQUIRED_STUDENT_KEYS = ("user_id", "college_year", "total_score")

ID_KINDS = {"students": "user", "events": "event", "posts": "post"}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add a parsed `document` column, which is null unless the body is exactly one JSON object."""
    return with_parsed_json(
        documents.select("doc_id", "body"), "document", F.col("body"), DOCUMENT_SCHEMA
    )


def get_text_field(json_text: Column, key: str) -> Column:
    """Extract a JSON field: strings unchanged, other values as JSON, null if missing or null."""
    return parse_object_fields(json_text, build_schema(**{key: STRING}))[key]


def validate(parsed_df: DataFrame) -> DataFrame:
    """Validate each document against the front end's layout and report the first failed check."""
    document, body = F.col("document"), F.col("body")
    first_student = F.get(document[layout.LEADERBOARD.name], 0)
    weekly_json = F.when(document["weekly"].isNotNull(), get_text_field(body, "weekly"))

    def is_key_missing(parent: Column, parent_json: Column, key: str) -> Column:
        """Treat null-valued keys as present. The JSON is reparsed only if the value is null."""
        return parent[key].isNull() & ~has_key(parent_json, key)

    failure_conditions = {
        "json": document.isNull(),
        **{key: is_key_missing(document, body, key) for key in REQUIRED_KEYS},
        "leaderboard_empty": _section_size(layout.LEADERBOARD) == 0,
        **{key: ~has_key(first_student, key) for key in REQUIRED_STUDENT_KEYS},
        **{
            f"weekly.{k}": is_key_missing(document["weekly"], weekly_json, k)
            for k in ("events", "posts")
        },
    }
    first_failure = F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    return parsed_df.select("doc_id", first_failure.alias("first_failure")).select(
        "doc_id", F.col("first_failure").isNull().alias("passed"), "first_failure"
    )


def section_counts(parsed_df: DataFrame) -> DataFrame:
    """Return each document's update time and the entry counts of its weekly sections."""
    is_readable = F.col("document").isNotNull()
    return parsed_df.select(
        "doc_id",
        is_readable.alias("readable"),
        "document.last_updated",
        F.when(is_readable, _section_size(layout.LEADERBOARD)).alias(
            "leaderboard_students"
        ),
        F.when(is_readable, _section_size(layout.WEEKLY_EVENTS)).alias("weekly_events"),
        F.when(is_readable, _section_size(layout.WEEKLY_POSTS)).alias("weekly_posts"),
    )


def refresh_decisions(parsed_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Decide per document and run date whether to recompute or carry forward monthly results."""
    document, day = F.col("document"), F.col("day")
    carryover_columns = {
        "carried_students": _section_size(layout.MONTHLY_STUDENTS),
        "carried_events": _section_size(layout.MONTHLY_EVENTS),
        "carried_posts": _section_size(layout.MONTHLY_POSTS),
        "carried_top_post": get_text_field(
            _section_column(layout.TOP_POST), "target_id"
        ),
    }
    reason = (
        F.when(calendar.is_monthly_report_due(day), "first_of_month")
        .when(F.col("unreadable"), "unreadable")
        .when(F.col("carried_students") == 0, "no_monthly_students")
        .otherwise("carried")
    )
    return (
        parsed_df.withColumns({**carryover_columns, "unreadable": document.isNull()})
        .withColumn(
            "day",
            F.explode(
                F.lit([calendar.date_to_day_number(run_date) for run_date in run_dates])
            ),
        )
        .select(
            "doc_id",
            calendar.day_to_date(day).alias("run_date"),
            (reason != "carried").alias("refresh"),
            reason.alias("reason"),
            *(
                F.when(reason == "carried", F.col(name)).alias(name)
                for name in carryover_columns
            ),
        )
    )


def explode_section_entries(
    parsed_df: DataFrame, limits: Mapping[Section, int | None]
) -> DataFrame:
    """Explode sections into rows of `doc_id`, `section`, `family`, `place` and JSON `entry`.

    `limits` maps each requested section to the number of leading entries to keep, or None for all.
    """
    sections = (
        F.struct(
            F.lit(section.name).alias("section"),
            F.lit(section.family).alias("family"),
            _entries(section, limit).alias("entries"),
        )
        for section, limit in limits.items()
    )
    return (
        parsed_df.select("doc_id", F.inline(F.array(*sections)))
        .select(
            "doc_id",
            "section",
            "family",
            F.posexplode("entries").alias("place", "entry"),
        )
        .withColumn("place", F.col("place").cast("long") + 1)
    )


def publishable_entries(parsed_df: DataFrame) -> DataFrame:
    """Convert one document's entries to the dashboard format; type mismatches become null."""

    def build_typed_entry(family: str) -> Column:
        fields = (
            get_typed_field(F.col("entry"), field.name, field.dataType).alias(
                field.name
            )
            for field in layout.entry_schema(family)
        )
        return F.when(F.col("family") == family, to_entry_json(*fields))

    return explode_section_entries(parsed_df, dict.fromkeys(SECTIONS)).select(
        "section", "place", F.coalesce(*map(build_typed_entry, FAMILIES)).alias("entry")
    )


def ids_to_label(parsed_df: DataFrame) -> DataFrame:
    """Count the entries that reference each `kind` and `id` in the labelled sections."""

    def build_lookup_key(family: str) -> Column:
        entry_id = get_text_field(F.col("entry"), FAMILIES[family].id_column)
        lookup_key = F.struct(
            F.lit(ID_KINDS[family]).alias("kind"), entry_id.alias("id")
        )
        return F.when(F.col("family") == family, lookup_key)

    return (
        explode_section_entries(
            parsed_df, {section: None for section in SECTIONS if section.labelled}
        )
        .select(F.inline(F.array(F.coalesce(*map(build_lookup_key, FAMILIES)))))
        .where(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(F.count("*").alias("mentions"))
    )


def look_up_labels(ids: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the lookup tables on `kind` and `id` to add a `found` flag and names or `title`."""
    normalized_lookups = {
        "students": lookups["students"],
        "events": lookups["events"].withColumnRenamed("name", "title"),
        "posts": lookups["posts"].withColumnRenamed("content", "title"),
    }
    labels = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.withColumn("kind", F.lit(ID_KINDS[family]))
            for family, df in normalized_lookups.items()
        ),
    )
    is_found = F.col("found").isNotNull().alias("found")
    joined_df = ids.join(
        labels.withColumn("found", F.lit(True)), ["kind", "id"], "left"
    )
    return joined_df.select(*ids.columns, is_found, "first_name", "last_name", "title")


def _section_column(section: Section) -> Column:
    return F.col(f"document.{section.name}")


def _section_size(section: Section) -> Column:
    return F.coalesce(F.array_size(_section_column(section)), F.lit(0)).cast("long")


def _entries(section: Section, limit: int | None) -> Column:
    value = _section_column(section)
    if section == layout.TOP_POST:
        return F.when(F.size(F.json_object_keys(value)) > 0, F.array(value))
    return value if limit is None else F.slice(value, 1, limit)
