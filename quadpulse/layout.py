"""Dashboard layout: the sections, their schemas and their sort order."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from quadpulse.schemas import SUMMARY_SCHEMAS, STRING, build_schema


@dataclass(frozen=True)
class ResultFamily:
    """Column roles for a result family, and the lookup table that provides its labels."""

    id_column: str
    label_column: str
    measure_column: str
    lookup_table: str
    rate_column: str | None = None
    list_column: str | None = None


FAMILIES = {
    "students": ResultFamily(
        id_column="user_id",
        label_column="display_name",
        measure_column="total_score",
        lookup_table="app_users",
        list_column="attended_event_ids",
    ),
    "events": ResultFamily(
        id_column="target_id",
        label_column="name",
        measure_column="actual_attended",
        lookup_table="campus_events",
        rate_column="turnout_vs_rsvp_pct",
        list_column="attendee_user_ids",
    ),
    "posts": ResultFamily(
        id_column="target_id",
        label_column="content_snippet",
        measure_column="views",
        lookup_table="feed_posts",
        rate_column="engagement_rate_pct",
    ),
}


def entry_schema(family: str) -> StructType:
    """Return a published entry's schema: the family's summary schema plus its label column."""
    return build_schema(
        SUMMARY_SCHEMAS[family], **{FAMILIES[family].label_column: STRING}
    )


@dataclass(frozen=True)
class Section:
    """A dashboard section, where `name` is its dotted path in the JSON document.

    Entries are sorted by `order` descending, then by id ascending.
    """

    name: str
    family: str
    order: tuple[str, ...]
    labelled: bool = True


_ENGAGEMENT_SORT_KEYS = ("engagement_rate_pct", "views")

LEADERBOARD = Section("student_leaderboard", "students", ("total_score",))
WEEKLY_EVENTS = Section("weekly.events", "events", ("actual_attended",))
WEEKLY_POSTS = Section("weekly.posts", "posts", ("views",))
MONTHLY_STUDENTS = Section(
    "monthly.students", "students", ("total_score",), labelled=False
)
MONTHLY_EVENTS = Section("monthly.events", "events", ("actual_attended",))
MONTHLY_POSTS = Section("monthly.posts", "posts", _ENGAGEMENT_SORT_KEYS)
# The only section that is a single object in the document, not a list.
TOP_POST = Section(
    "monthly.post_of_the_month", "posts", _ENGAGEMENT_SORT_KEYS, labelled=False
)

WEEKLY_SECTIONS = (LEADERBOARD, WEEKLY_EVENTS, WEEKLY_POSTS)
MONTHLY_LISTS = (MONTHLY_STUDENTS, MONTHLY_EVENTS, MONTHLY_POSTS)
MONTHLY_SECTIONS = (*MONTHLY_LISTS, TOP_POST)
SECTIONS = (*WEEKLY_SECTIONS, *MONTHLY_SECTIONS)
