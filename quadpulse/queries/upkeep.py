"""Data maintenance queries: storage cleanup, erasure of deleted users and reconciliation."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.functions.calendar import DAY, WEEK, to_utc_datetime
from quadpulse.operators import dashboard
from quadpulse.operators.periods import between
from quadpulse.operators.summary_checks import with_control_totals
from quadpulse.plans import erasure, reconciliation, summaries
from quadpulse.plans.daily import DailyJob
from quadpulse.queries.defaults import NOW
from quadpulse.schemas import BOOLEAN, STRING, build_schema
from quadpulse.sources.scratch import scratch_folder, write_scratch_table
from quadpulse.sources.summary_catalog import read_catalog
from quadpulse.sources.tables import (
    read_actions,
    read_stored_weeks,
    read_table,
    create_local_df,
)

# Run offsets in days from `now`: the day before, the same day and three days later.
CLEANUP_RUN_DAYS = (-1, 0, 3)


def store_cleanup(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Report the rows left on disk per summary after each of three publish-and-cleanup runs."""
    job = DailyJob(spark, scratch_folder(spark))
    actions_df = read_actions(spark, data_dir)
    summaries.load_tables(job.store, data_dir)
    seen_keys = set()
    reports = [_build_disk_inventory(job, [], to_utc_datetime(now).date())]
    for run_ts in (now + days * DAY for days in CLEANUP_RUN_DAYS):
        if week_key := summaries.upsert_week(
            job.store, between(actions_df, run_ts - WEEK, run_ts), run_ts
        ):
            seen_keys |= _get_retained_summary_keys(job)
            job.publish(
                dashboard.weekly_sections(job.store.read_week(week_key)),
                to_utc_datetime(run_ts),
            )
            job.store.evict()
            job.clean_up(to_utc_datetime(run_ts))
            reports.append(
                write_scratch_table(
                    _build_disk_inventory(
                        job, seen_keys, to_utc_datetime(run_ts).date()
                    )
                )
            )
    return reduce(DataFrame.union, reports)


def erase_departed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log and summaries with deleted users erased, and count the removed IDs."""
    tables = {name: read_table(spark, data_dir, name) for name in erasure.SLICE_COLUMNS}
    users_df = read_table(spark, data_dir, "app_users")
    return erasure.erase_deleted_users(tables, users_df, scratch_folder(spark))


def attendance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance matches and mismatches in student vs. event summaries by week and event."""
    catalog = read_catalog(read_table(spark, data_dir, "summary_files"))
    tables = read_stored_weeks(spark, data_dir, ("students", "events"))
    weeks = reconciliation.get_comparable_weeks(catalog)
    return reconciliation.reconcile(tables, weeks, scratch_folder(spark))


def _get_retained_summary_keys(job: DailyJob) -> set[tuple[str, str]]:
    return {(summary.family, summary.week_key) for summary in job.store.summaries()}


def _build_disk_inventory(
    job: DailyJob, summary_keys: Iterable[tuple[str, str]], run_date: date
) -> DataFrame:
    retained_keys = _get_retained_summary_keys(job)
    rows = [(*key, key in retained_keys) for key in summary_keys]
    inventory_df = create_local_df(
        job.spark, rows, build_schema(family=STRING, week_key=STRING, kept=BOOLEAN)
    )
    return with_control_totals(inventory_df, job.store.read_disk()).select(
        F.lit(run_date.isoformat()).cast("date").alias("run_date"),
        *inventory_df.columns,
        F.col("row_count").alias("rows_on_disk"),
        F.lit(job.publication.publishes_on_disk())
        .cast("long")
        .alias("publishes_on_disk"),
    )
