"""Daily job that builds weekly summaries, monthly rollups, the dashboard and the report from logs.

The output folder contains `summaries`, `dashboard` and `runs`. Each run has a subfolder in `runs`
for its quarantine table and, on the first of the month, the report. The summary store and the
dashboard are each updated by atomic commits, so an interrupted run is safe to retry.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.functions.calendar import MONTHLY_REPORT_DAY, to_utc_datetime
from quadpulse.layout import MONTHLY_LISTS, MONTHLY_SECTIONS, MONTHLY_STUDENTS
from quadpulse.operators import dashboard, documents, monthly, report
from quadpulse.operators.dashboard import Sections
from quadpulse.plans import ingest
from quadpulse.plans.lookups import Labels, load_labels, lookup_paths
from quadpulse.plans.summaries import build_inventory, upsert_week
from quadpulse.schemas import BOOLEAN, SUMMARY_SCHEMAS, STRING, build_schema
from quadpulse.session import run_concurrently
from quadpulse.sources import folders
from quadpulse.sources.log_files import read_log_lines
from quadpulse.sources.publication import Publication
from quadpulse.sources.scratch import clear_scratch, materialize
from quadpulse.sources.summary_store import SummaryStore
from quadpulse.sources.tables import create_local_df, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutcome:
    run_folder: str
    published: bool = False
    monthly_carried: bool = False


def is_monthly_refresh_due(run_date: date, monthly_students: int) -> bool:
    """Return True on the first of the month, or if the monthly results contain no students."""
    return run_date.day == MONTHLY_REPORT_DAY or monthly_students == 0


class DailyJob:
    def __init__(self, spark: SparkSession, output: str, lookups: str | None = None):
        """`lookups` is the folder of the three lookup tables. If omitted, no labels are added."""
        self.spark = spark
        self.output = output.rstrip("/")
        self.lookups = lookups
        self.store = SummaryStore(spark, f"{self.output}/summaries")
        self.publication = Publication(spark, f"{self.output}/dashboard")

    def run(
        self, now: int, segments: str | None = None, local_log: str | None = None
    ) -> RunOutcome:
        """Run as of `now` (epoch seconds) on the `segments` folder if given, else `local_log`."""
        if not segments and not (local_log and folders.exists(self.spark, local_log)):
            raise FileNotFoundError(
                "there is neither a segment folder nor a local log to read"
            )
        run_time = to_utc_datetime(now)
        run_folder = self.new_run_folder(run_time)

        with clear_scratch(self.spark):
            (actions, max_timestamp), labels = run_concurrently(
                self.spark,
                lambda: self._ingest(now, segments, local_log, run_folder),
                self._labels,
            )
            with_sort_key = actions.withColumn(
                "arrival_no", F.struct("object_name", "line_no")
            )
            stored_week = upsert_week(self.store, with_sort_key, now, max_timestamp)
            if stored_week is None and actions.isEmpty():
                log.warning(
                    "The logs hold no actions; summaries and dashboard stay as they are"
                )
                return RunOutcome(run_folder)

            log.info(
                "Stored week: %s. Skipped input is recorded in %s",
                stored_week,
                run_folder,
            )
            weekly_summaries = self.store.read_week(stored_week)
            refresh_due = is_monthly_refresh_due(
                run_time.date(), self.publication.size(MONTHLY_STUDENTS)
            )
            if refresh_due:
                monthly_sections = dashboard.monthly_sections(
                    monthly.roll_up(self.store.read_month())
                )
            else:
                monthly_sections = self.published_month()
            self._publish(
                {**dashboard.weekly_sections(weekly_summaries), **monthly_sections},
                run_time,
                labels,
            )

        log.info(
            "Published, with the month %s",
            "recomputed" if refresh_due else "carried forward",
        )
        for week_key in self.store.evict():
            log.info("Evicted the summaries of %s", week_key)
        for folder in self.expired():
            log.warning("No longer used, but left on disk: %s", folder)
        if run_time.day == MONTHLY_REPORT_DAY:
            self.write_report(f"{run_folder}/report")
        return RunOutcome(run_folder, published=True, monthly_carried=not refresh_due)

    def new_run_folder(self, run_time: datetime) -> str:
        return f"{self.output}/runs/{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def publish(self, sections: Sections, run_time: datetime) -> None:
        """Replace the dashboard. If a lookup table is unreadable, only its labels are omitted."""
        with clear_scratch(self.spark):
            self._publish(sections, run_time, self._labels())

    def expired(self) -> list[str]:
        """Return the folders of evicted weeks, replaced summaries and old dashboard versions."""
        return self.store.expired() + self.publication.expired()

    def clean_up(self, run_time: datetime) -> DataFrame:
        """Delete expired folders written by this process. Other expired folders are only recorded.

        Returns an audit table with each `folder` and whether it was `removed`.
        """
        results = [
            (folder, folders.remove_if_owned(self.spark, folder))
            for folder in self.expired()
        ]
        audit_df = create_local_df(
            self.spark, results, build_schema(folder=STRING, removed=BOOLEAN)
        )
        return write_table(audit_df, f"{self.new_run_folder(run_time)}/cleanup")

    def published_month(self) -> Sections:
        """Read the published monthly sections, keeping `place` and dropping labels."""
        return {
            s: self.publication.read(s).select(
                "place", *SUMMARY_SCHEMAS[s.family].names
            )
            for s in MONTHLY_SECTIONS
        }

    def write_report(self, path: str) -> DataFrame:
        """Write the three executive report tables from the published dashboard."""
        report_df = report.from_entries(self.publication.read(*MONTHLY_LISTS))
        return write_table(report_df, path, partition_by=["report"])

    def control_totals(self) -> DataFrame:
        """Read back each published section and stored summary to get `row_count` and `total`."""
        section_totals = dashboard.section_totals(self.publication.read())
        summary_totals = build_inventory(self.store).select(
            "file_name", "row_count", "total"
        )
        return (
            section_totals.select(F.lit("section"), "*")
            .union(summary_totals.select(F.lit("summary"), "*"))
            .toDF("kind", "item", "row_count", "total")
        )

    def adopt_latest_document(self, documents_df: DataFrame) -> None:
        """Import and publish the latest single-document dashboard, unless it fails to parse."""
        latest_id = documents_df.agg(F.max("doc_id")).first()[0]
        parsed = materialize(
            documents.parse_documents(documents_df.where(F.col("doc_id") == latest_id))
        )
        header = (
            parsed.dropna(subset="document").select("document.last_updated").first()
        )
        if header is not None:
            self.publication.publish(documents.publishable_entries(parsed), header[0])

    def _ingest(
        self, now: int, segments: str | None, local_log: str | None, run_folder: str
    ) -> ingest.StagedActions:
        if segments:
            return ingest.stage_segments(
                ingest.parse_folder(self.spark, segments, now), run_folder
            )
        return ingest.stage_log(read_log_lines(self.spark, local_log), run_folder)

    def _labels(self) -> Labels | None:
        return (
            load_labels(self.spark, lookup_paths(self.lookups))
            if self.lookups
            else None
        )

    def _publish(
        self, sections: Sections, run_time: datetime, labels: Labels | None
    ) -> None:
        labeled_sections = (
            dashboard.label_sections(sections, labels.known) if labels else sections
        )
        unreadable = labels.unreadable if labels else ()
        self.publication.publish(
            dashboard.entries(labeled_sections), run_time.isoformat(), unreadable
        )
