"""Build the three tables of the monthly executive report, with cells formatted for printing."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.json_values import parse_object_fields, evaluate_once
from quadpulse.functions.text import format_number, format_percent, format_report_cell
from quadpulse.layout import MONTHLY_EVENTS, MONTHLY_POSTS, MONTHLY_STUDENTS, Section
from quadpulse.operators.dashboard import section_order
from quadpulse.operators.documents import explode_section_entries
from quadpulse.schemas import STRING, build_schema

# The row limit and the five columns of each table.
REPORT_ROW_LIMITS = {MONTHLY_STUDENTS: 25, MONTHLY_EVENTS: 12, MONTHLY_POSTS: 15}
REPORT_COLUMNS = {
    "students": ("place", "user_id", "college_year", "attend_count", "total_score"),
    "events": (
        "target_id",
        "views",
        "total_rsvps",
        "actual_attended",
        "turnout_vs_rsvp_pct",
    ),
    "posts": ("target_id", "views", "likes", "comment_views", "engagement_rate_pct"),
}

_UNFORMATTED_COLUMNS = ("place", "user_id", "target_id", "college_year")


def from_results(monthly_results: Mapping[str, DataFrame]) -> DataFrame:
    """Build report rows (`report`, `place` and five cells) from each family's monthly results."""
    tables = []
    for section, limit in REPORT_ROW_LIMITS.items():
        # A sort followed by a limit yields one partition, so row ids are consecutive from 0.
        top_df = (
            monthly_results[section.family]
            .orderBy(*section_order(section))
            .limit(limit)
            .coalesce(1)
        )
        ranked_df = top_df.withColumn("place", F.monotonically_increasing_id() + 1)
        tables.append(
            ranked_df.select("place", _build_row(section, _cast_to_string).alias("row"))
        )
    return _format_cells(reduce(DataFrame.union, tables))


def from_entries(published_entries: DataFrame) -> DataFrame:
    """Build report rows from dashboard entries that have `section` and `place` columns."""
    top_df = published_entries.where(F.col("place") <= max(REPORT_ROW_LIMITS.values()))
    return _format_cells(
        top_df.withColumn("row", _build_row_by_section(_cast_to_string)).dropna(
            subset="row"
        )
    )


def from_documents(parsed_df: DataFrame) -> DataFrame:
    """Build report rows per `doc_id` from single-document dashboards, ranked in stored order."""

    def get_entry_text(name: str) -> Column:
        return _cast_to_string(name) if name == "place" else F.col("entry")[name]

    report_schema = build_schema(
        **{name: STRING for names in REPORT_COLUMNS.values() for name in names}
    )
    fields = evaluate_once(parse_object_fields(F.col("entry"), report_schema))
    entries = explode_section_entries(parsed_df, REPORT_ROW_LIMITS).withColumn(
        "entry", fields
    )
    return _format_cells(
        entries.withColumn("row", _build_row_by_section(get_entry_text)), "doc_id"
    )


def _cast_to_string(name: str) -> Column:
    return F.col(name).cast("string")


def _build_row(section: Section, get_text: Callable[[str], Column]) -> Column:
    """Build a struct of the table name and five cells, each with its name and unformatted text."""
    cells = (
        F.struct(F.lit(name).alias("name"), get_text(name).alias("text"))
        for name in REPORT_COLUMNS[section.family]
    )
    return F.struct(
        F.lit(section.family).alias("report"), F.array(*cells).alias("cells")
    )


def _build_row_by_section(get_text: Callable[[str], Column]) -> Column:
    """Build the row struct for an entry's section, or null if the report excludes the entry."""
    row_exprs = (
        F.when(
            (F.col("section") == s.name) & (F.col("place") <= limit),
            _build_row(s, get_text),
        )
        for s, limit in REPORT_ROW_LIMITS.items()
    )
    return F.coalesce(*row_exprs)


def _format_cells(df: DataFrame, *leading_columns: str) -> DataFrame:
    def format_cell(cell: Column) -> Column:
        name, text = cell["name"], cell["text"]
        return format_report_cell(
            F.when(name.isin(*_UNFORMATTED_COLUMNS), text)
            .when(name.endswith("_pct"), format_percent(text))
            .otherwise(format_number(text))
        )

    cells = (F.col("cells")[index].alias(f"cell_{index + 1}") for index in range(5))
    formatted_df = df.withColumn("cells", F.transform("row.cells", format_cell))
    return formatted_df.select(*leading_columns, "row.report", "place", *cells)
