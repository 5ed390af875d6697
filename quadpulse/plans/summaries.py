"""Jobs that maintain the summary store."""

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.functions import calendar
from quadpulse.functions.actions import all_not_null
from quadpulse.operators import weekly
from quadpulse.operators.periods import get_recent_actions_or_none
from quadpulse.operators.summary_checks import with_control_totals
from quadpulse.schemas import SUMMARY_SCHEMAS, TABLE_SCHEMAS, STRING, build_schema
from quadpulse.sources import folders
from quadpulse.sources import summary_catalog as catalog
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.sources.tables import read_stored_weeks, read_table, create_local_df

log = logging.getLogger(__name__)


def load_tables(store: SummaryStore, data_dir: str) -> None:
    """Load historical summaries into the store from the input tables in `data_dir`."""
    listing = read_table(store.spark, data_dir, "summary_files")
    store.load(listing, read_stored_weeks(store.spark, data_dir))


def load_files(store: SummaryStore, folder: str) -> None:
    """Fill the store with copies of a folder's files named like students_2026_w52.parquet.

    Other tools may have written them, so each is read with its own schema and then cast.
    """
    spark = store.spark
    file_names = create_local_df(
        spark, zip(folders.list_names(spark, folder)), build_schema(file_name=STRING)
    )
    listing, tables = [], store.read([])
    for file_name, family, week_key in catalog.parse_summary_names(
        file_names
    ).collect():
        try:
            raw_df = spark.read.parquet(f"{folder}/{file_name}")
        except (PySparkException, Py4JJavaError):
            log.warning(
                "%s is no readable table, so it is taken over without rows", file_name
            )
            listing.append((file_name, None))
            continue
        typed_df = raw_df.to(SUMMARY_SCHEMAS[family]).withColumn(
            "week_key", F.lit(week_key)
        )
        tables[family] = tables[family].unionByName(typed_df)
        listing.append((file_name, raw_df.columns))
    store.load(create_local_df(spark, listing, TABLE_SCHEMAS["summary_files"]), tables)


def read_month_tables(
    spark: SparkSession, data_dir: str, families: Iterable[str] = tuple(SUMMARY_SCHEMAS)
) -> dict[str, DataFrame]:
    """Read the monthly rollup inputs directly from the tables in `data_dir`.

    The filter on active weeks is pushed down to the scans, so other weeks are not read.
    """
    active_summaries = catalog.select_monthly_summaries(
        catalog.read_catalog(read_table(spark, data_dir, "summary_files"))
    )
    tables = {}
    for family, df in read_stored_weeks(spark, data_dir, families).items():
        weeks = [
            summary.week_key for summary in active_summaries if summary.family == family
        ]
        tables[family] = df.where(F.col("week_key").isin(weeks))
    return tables


def upsert_week(
    store: SummaryStore, actions: DataFrame, now: int, max_timestamp: int | None = None
) -> str | None:
    """Upsert summaries of the trailing seven days under the week key for `now`, and return the key.

    If the window is empty, leave the store unchanged and return None, since missing logs are
    more likely than a week without activity. `max_timestamp` is the latest timestamp in
    `actions`, if already known.
    """
    recent_actions = get_recent_actions_or_none(actions, now, max_timestamp)
    if recent_actions is None:
        return None
    week_key = calendar.run_week_key(calendar.to_utc_datetime(now))
    store.replace_week(week_key, weekly.summarize(recent_actions))
    return week_key


def backfill(store: SummaryStore, actions: DataFrame) -> None:
    """Rebuild all weekly summaries, grouping actions into non-overlapping ISO weeks."""
    timestamped_actions = actions.where(all_not_null("server_timestamp"))
    with_week_start = timestamped_actions.withColumn(
        "monday", calendar.week_start_day(calendar.day_number())
    )
    week_key = calendar.week_key(F.col("monday"))
    store.replace_weeks(
        {
            family: df.withColumn("week_key", week_key).drop("monday")
            for family, df in weekly.summarize(with_week_start, by=["monday"]).items()
        }
    )


def build_inventory(store: SummaryStore) -> DataFrame:
    """List all stored summaries with control totals computed from their files."""
    return with_control_totals(store.listing(), store.read())


def apply_retention(store: SummaryStore, listing: DataFrame) -> DataFrame:
    """Evict expired weeks and return the retention outcome for each `file_name` in `listing`."""
    evicted = store.evict()
    week_key = F.col("week_key")
    action = (
        F.when(week_key.isNull(), "ignored")
        .when(week_key.isin(evicted), "evicted")
        .when(week_key.isin(catalog.get_complete_weeks(store.summaries())), "active")
        .otherwise("unaligned")
    )
    rows_left = F.when(week_key.isNotNull(), F.coalesce("row_count", F.lit(0)))
    file_names = listing.select("file_name")
    return (
        file_names.join(catalog.parse_summary_names(file_names), "file_name", "left")
        .join(
            build_inventory(store).select("file_name", "row_count"), "file_name", "left"
        )
        .select(
            "file_name",
            "family",
            "week_key",
            action.alias("action"),
            rows_left.alias("rows_left"),
        )
    )
