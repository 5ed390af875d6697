"""Assemble weekly and monthly results into ranked, labelled dashboard entries."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import total
from quadpulse.layout import (
    FAMILIES,
    MONTHLY_LISTS,
    SECTIONS,
    TOP_POST,
    WEEKLY_SECTIONS,
    Section,
)
from quadpulse.operators.labels import with_known_labels
from quadpulse.operators.monthly import post_of_the_month
from quadpulse.operators.ranking import with_places
from quadpulse.schemas import STRING, build_schema
from quadpulse.sources.tables import create_local_df

Sections = dict[Section, DataFrame]

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def weekly_sections(results: Mapping[str, DataFrame]) -> Sections:
    return {section: results[section.family] for section in WEEKLY_SECTIONS}


def monthly_sections(results: Mapping[str, DataFrame]) -> Sections:
    list_sections = {section: results[section.family] for section in MONTHLY_LISTS}
    return {**list_sections, TOP_POST: post_of_the_month(results["posts"])}


def label_sections(sections: Sections, labels: Mapping[str, DataFrame]) -> Sections:
    """Add display names from each family's `known_labels` to the sections that show them."""
    return {
        s: with_known_labels(rows, s.family, labels[s.family]) if s.labelled else rows
        for s, rows in sections.items()
    }


def section_order(section: Section) -> list[Column]:
    return [*map(F.desc, section.order), F.asc(FAMILIES[section.family].id_column)]


def to_entry_json(*fields: Column | str) -> Column:
    """Serialise an entry to JSON, preserving null fields."""
    return F.to_json(F.struct(*fields), _KEEP_NULLS_OPTIONS)


def entries(sections: Sections) -> DataFrame:
    """Return the `section`, `place` and JSON `entry` for every row.

    All sections are ranked in one distributed sort and only then serialised to JSON. Rows
    carried over from an earlier publish keep their existing `place`.
    """
    ranked = [
        _to_ranked_entries(s, rows)
        for s, rows in sections.items()
        if "place" in rows.columns
    ]
    unranked = {
        f"row_{i}": s
        for i, s in enumerate(sections)
        if "place" not in sections[s].columns
    }
    if unranked:
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                _with_sort_keys(section, sections[section], name)
                for name, section in unranked.items()
            ),
        )
        order = [F.desc("first_key"), F.desc("last_key"), "entry_id"]
        entry = F.coalesce(
            *(F.to_json(name, _KEEP_NULLS_OPTIONS) for name in unranked)
        ).alias("entry")
        ranked.append(
            with_places(combined, order, group="section").select(
                "section", "place", entry
            )
        )
    return reduce(DataFrame.union, ranked)


def common_columns(family: str) -> dict[str, Column]:
    """Map a family's main columns to the schema shared by all families."""
    spec = FAMILIES[family]
    year = F.col("college_year") if family == "students" else F.lit(None)
    rate = F.col(spec.rate_column) if spec.rate_column else F.lit(None)
    return {
        "entry_id": F.col(spec.id_column),
        "college_year": year.cast("string"),
        "measure": F.col(spec.measure_column),
        "rate_pct": rate.cast("double"),
    }


def overview(published: DataFrame) -> DataFrame:
    """Project the wide table of all published entries to a common schema, one row per entry."""

    def build_entry_struct(family: str) -> Column:
        columns = {
            **common_columns(family),
            "label": F.col(FAMILIES[family].label_column),
        }
        in_family = F.col("section").isin(
            [s.name for s in SECTIONS if s.family == family]
        )
        return F.when(
            in_family, F.struct(*(value.alias(name) for name, value in columns.items()))
        )

    return (
        published.select(
            "section",
            "place",
            F.coalesce(*map(build_entry_struct, FAMILIES)).alias("entry"),
        )
        .select("section", "place", "entry.*")
        .select(
            "section",
            "place",
            "entry_id",
            "label",
            "college_year",
            "measure",
            "rate_pct",
        )
    )


def section_totals(published: DataFrame) -> DataFrame:
    """Return the `row_count` and measure `total` for each `section`, including empty ones."""
    names = [(section.name,) for section in SECTIONS]
    all_sections = create_local_df(
        published.sparkSession, names, build_schema(section=STRING)
    )
    return (
        overview(published)
        .unionByName(all_sections, allowMissingColumns=True)
        .groupBy("section")
        .agg(F.count("place").alias("row_count"), total("measure").alias("total"))
    )


def _to_ranked_entries(section: Section, rows: DataFrame) -> DataFrame:
    entry = to_entry_json(*(column for column in rows.columns if column != "place"))
    return rows.select(
        F.lit(section.name).alias("section"), "place", entry.alias("entry")
    )


def _with_sort_keys(section: Section, rows: DataFrame, name: str) -> DataFrame:
    """Pack rows into a struct, casting their one or two sort keys to two shared double columns."""
    return rows.select(
        F.lit(section.name).alias("section"),
        F.col(section.order[0]).cast("double").alias("first_key"),
        F.col(section.order[-1]).cast("double").alias("last_key"),
        F.col(FAMILIES[section.family].id_column).alias("entry_id"),
        F.struct(*rows.columns).alias(name),
    )
