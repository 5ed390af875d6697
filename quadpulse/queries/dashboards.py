"""End-to-end runs that publish a dashboard, and checks on previously published dashboards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.functions.calendar import DAY, to_utc_datetime
from quadpulse.operators import (
    dashboard,
    document_values,
    documents,
    monthly,
    report,
    weekly,
)
from quadpulse.operators.periods import filter_trailing_days
from quadpulse.plans import summaries
from quadpulse.plans.catch_up import replay_daily_runs
from quadpulse.plans.daily import DailyJob, RunOutcome
from quadpulse.queries.defaults import NOW
from quadpulse.session import run_concurrently
from quadpulse.sources.log_files import restore_log
from quadpulse.sources.publication import Publication
from quadpulse.sources.scratch import scratch_folder, staging_folder
from quadpulse.sources.segments import restore_segments
from quadpulse.sources.tables import (
    read_actions,
    read_lookups,
    read_table,
    create_local_df,
    repartition_small_scan,
    write_table,
)


def daily_run(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Run the full daily job on gzip segment files and return one row per dashboard entry."""
    job = DailyJob(spark, scratch_folder(spark), lookups=data_dir)
    _run_on_segments(job, data_dir, now)
    return dashboard.overview(job.publication.read())


def daily_run_document(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Run the daily job and flatten the committed document to one row per value."""
    job = DailyJob(spark, scratch_folder(spark), lookups=data_dir)
    if not _run_on_segments(job, data_dir, now).published:
        return create_local_df(spark, [], document_values.VALUES_SCHEMA)
    return document_values.flatten(job.publication.document_lines())


def daily_run_carry_forward(
    spark: SparkSession, data_dir: str, now: int = NOW + DAY
) -> DataFrame:
    """Run the daily job on a non-refresh day, carrying forward the latest monthly sections."""
    job = DailyJob(spark, scratch_folder(spark), lookups=data_dir)
    job.adopt_latest_document(read_table(spark, data_dir, "cache_documents"))
    outcome = _run_on_segments(job, data_dir, now)
    is_carried_forward = F.col("section").startswith("monthly.") & F.lit(
        outcome.monthly_carried
    )
    entries_df = dashboard.overview(job.publication.read()).where(
        F.lit(outcome.published)
    )
    return entries_df.withColumn("carried", is_carried_forward)


def daily_run_local_log(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Bootstrap the first dashboard by running the daily job on the local log, without a bucket."""
    job = DailyJob(spark, scratch_folder(spark), lookups=data_dir)
    with staging_folder(spark) as log_dir:
        restore_log(read_table(spark, data_dir, "hot_log"), log_dir)
        job.run(now, local_log=log_dir)
    return dashboard.overview(job.publication.read())


def daily_run_catch_up(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Backfill six weeks of missed daily runs from empty state and return one row per run."""
    end_date = to_utc_datetime(now).date()
    job = DailyJob(spark, scratch_folder(spark))
    return replay_daily_runs(
        job, read_actions(spark, data_dir), end_date - timedelta(weeks=6), end_date
    )


def publish_document(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Publish a dashboard and return one row per entry.

    Weekly results come from the action table and monthly results from the stored summaries.
    """
    return dashboard.overview(_publish(spark, data_dir, now).read())


def dashboard_document(spark: SparkSession, data_dir: str, now: int = NOW) -> DataFrame:
    """Return the `publish_document` dashboard as numbered lines of one nested JSON document."""
    return (
        _publish(spark, data_dir, now).document_lines().select("line_no", "line_text")
    )


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three formatted report tables for each published document."""
    report_df = report.from_documents(_read_documents(spark, data_dir))
    return write_table(report_df, scratch_folder(spark), partition_by=["report"])


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each published document against the schema the front end requires."""
    return documents.validate(_read_documents(spark, data_dir))


def document_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published document's update time and entry count per weekly section."""
    return documents.section_counts(_read_documents(spark, data_dir))


def monthly_refresh_decision(
    spark: SparkSession, data_dir: str, now: int = NOW
) -> DataFrame:
    """Report whether a run today or tomorrow would refresh or reuse each document's monthly data."""
    today = to_utc_datetime(now).date()
    return documents.refresh_decisions(
        _read_documents(spark, data_dir), [today, today + timedelta(1)]
    )


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the distinct IDs that need labels in published documents to their lookup rows."""
    ids_df = documents.ids_to_label(_read_documents(spark, data_dir))
    return documents.look_up_labels(ids_df, read_lookups(spark, data_dir))


def _publish(spark: SparkSession, data_dir: str, now: int) -> Publication:
    weekly_results = weekly.summarize(
        filter_trailing_days(read_actions(spark, data_dir), now)
    )
    monthly_results = monthly.roll_up(summaries.read_month_tables(spark, data_dir))
    sections = {
        **dashboard.weekly_sections(weekly_results),
        **dashboard.monthly_sections(monthly_results),
    }
    job = DailyJob(spark, scratch_folder(spark), lookups=data_dir)
    job.publish(sections, to_utc_datetime(now))
    return job.publication


def _run_on_segments(job: DailyJob, data_dir: str, now: int) -> RunOutcome:
    segments_df = read_table(job.spark, data_dir, "log_segments")
    with staging_folder(job.spark) as bucket_dir:
        run_concurrently(
            job.spark,
            lambda: summaries.load_tables(job.store, data_dir),
            lambda: restore_segments(segments_df, bucket_dir),
        )
        return job.run(now, segments=bucket_dir)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    published_df = repartition_small_scan(
        read_table(spark, data_dir, "cache_documents"), "doc_id"
    )
    return documents.parse_documents(published_df)
