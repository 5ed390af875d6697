"""Catalog of weekly summaries: which exist, which feed monthly rollups, and which have expired."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.schemas import ROLLUP_COLUMNS, SUMMARY_SCHEMAS

RETENTION_WEEKS = 4

# A listing has three files per week regardless of data volume, so this covers over 600 years.
MAX_SUMMARIES = 100_000

_FILE_NAME_PATTERN = rf"(?s)\A({'|'.join(SUMMARY_SCHEMAS)})_(.*)\.parquet\z"


@dataclass(frozen=True)
class Summary:
    """Metadata for one family's weekly results. `folder` is None if no rows are stored."""

    family: str
    week_key: str
    columns: Sequence[str]
    folder: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.family}_{self.week_key}.parquet"

    @property
    def has_rollup_columns(self) -> bool:
        return set(ROLLUP_COLUMNS[self.family]) <= set(self.columns)


def parse_summary_names(listing_df: DataFrame) -> DataFrame:
    """Keep rows whose `file_name` matches FAMILY_KEY.parquet and add `family` and `week_key`."""
    name = F.col("file_name")
    return listing_df.where(name.rlike(_FILE_NAME_PATTERN)).withColumns(
        {
            "family": F.regexp_extract(name, _FILE_NAME_PATTERN, 1),
            "week_key": F.regexp_extract(name, _FILE_NAME_PATTERN, 2),
        }
    )


def read_catalog(listing_df: DataFrame) -> list[Summary]:
    """Collect the summaries from a folder listing of `file_name` and `column_names`."""
    rows = parse_summary_names(listing_df).take(MAX_SUMMARIES + 1)
    if len(rows) > MAX_SUMMARIES:
        raise ValueError(f"the listing names over {MAX_SUMMARIES} weekly summaries")
    return [Summary(row.family, row.week_key, row.column_names or []) for row in rows]


def get_complete_weeks(summaries: Sequence[Summary]) -> list[str]:
    """Return the weeks that have a summary for every family, newest first."""
    families_by_week: dict[str, set[str]] = {}
    for summary in summaries:
        families_by_week.setdefault(summary.week_key, set()).add(summary.family)
    complete_weeks = (
        week
        for week, families in families_by_week.items()
        if families == set(SUMMARY_SCHEMAS)
    )
    return sorted(complete_weeks, reverse=True)


def select_monthly_summaries(
    summaries: Sequence[Summary], retention_weeks: int = RETENTION_WEEKS
) -> list[Summary]:
    """Select the summaries of the latest `retention_weeks` complete weeks for monthly rollups.

    A summary missing a required column is excluded, with no fallback to an older week.
    """
    active_weeks = get_complete_weeks(summaries)[:retention_weeks]
    return [s for s in summaries if s.week_key in active_weeks and s.has_rollup_columns]


def upsert_summaries(
    summaries: Iterable[Summary], updates: Iterable[Summary]
) -> list[Summary]:
    """Return the summaries with `updates` upserted by family and week."""
    return list({s.file_name: s for s in [*summaries, *updates]}.values())
