"""Parquet store for weekly summaries, keyed by family and week."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.schemas import SUMMARY_SCHEMAS, STRING, build_schema
from quadpulse.session import run_concurrently
from quadpulse.sources.snapshots import SnapshotStore
from quadpulse.sources.summary_catalog import (
    RETENTION_WEEKS,
    Summary,
    get_complete_weeks,
    select_monthly_summaries,
    read_catalog,
    upsert_summaries,
)
from quadpulse.sources.tables import read_folders, create_local_df, write_partitions

_LISTING_SCHEMA = build_schema(file_name=STRING, family=STRING, week_key=STRING)


class SummaryStore:
    """Apply each change as a single commit, so a week's three summaries appear atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._snapshots = SnapshotStore(spark, root)

    def summaries(self) -> list[Summary]:
        manifest = self._snapshots.latest() or {"summaries": []}
        return [Summary(**entry) for entry in manifest["summaries"]]

    def listing(self) -> DataFrame:
        """Return `file_name`, `family` and `week_key` for every summary, including empty ones."""
        rows = [(s.file_name, s.family, s.week_key) for s in self.summaries()]
        return create_local_df(self.spark, rows, _LISTING_SCHEMA)

    def read(self, summaries: Sequence[Summary] | None = None) -> dict[str, DataFrame]:
        """Read the given summaries (default: all) into one DataFrame per family, with `week_key`.

        Only those summaries' files are opened. They may be staged and not yet committed.
        """
        selected_summaries = self.summaries() if summaries is None else summaries
        tables = {}
        for family, schema in SUMMARY_SCHEMAS.items():
            family_folders = sorted(
                _referenced_folders(s for s in selected_summaries if s.family == family)
            )
            paths = [self._snapshots.path(folder) for folder in family_folders]
            tables[family] = read_folders(
                self.spark, paths, build_schema(schema, week_key=STRING)
            )
        return tables

    def read_week(self, week_key: str | None) -> dict[str, DataFrame]:
        """Read one week's results by family. The tables are empty if the week does not exist."""
        tables = self.read([s for s in self.summaries() if s.week_key == week_key])
        return {family: df.drop("week_key") for family, df in tables.items()}

    def read_month(self) -> dict[str, DataFrame]:
        """Read the input rows for the monthly rollups, by family."""
        return self.read(select_monthly_summaries(self.summaries()))

    def read_disk(self) -> dict[str, DataFrame]:
        """Read all data files on disk, whether or not the current manifest references them."""
        partition_maps = map(self._snapshots.partitions, self._snapshots.data_folders())
        all_partitions = (
            item for partitions in partition_maps for item in partitions.items()
        )
        return self.read(
            [
                Summary(*name.split("_", 1), (), folder)
                for name, folder in all_partitions
            ]
        )

    def stage(self, df: DataFrame, partition_key: Column) -> dict[str, str]:
        """Write rows partitioned by `partition_key` in a single job, without committing them."""
        folder = self._snapshots.new_folder()
        keyed_df = df.withColumn("summary", partition_key)
        write_partitions(keyed_df, self._snapshots.path(folder), ["summary"])
        partition_folders = self._snapshots.partitions(folder)
        if not partition_folders:
            self._snapshots.release([folder])
        return partition_folders

    def stage_families(
        self, tables: Mapping[str, DataFrame], partition_col: str
    ) -> dict[str, dict[str, str]]:
        """Stage all families concurrently. Return folders by family and `partition_col` value."""

        def stage_family(family: str) -> dict[str, str]:
            prefix = f"{family}_"
            staged = self.stage(
                tables[family],
                F.concat(F.lit(prefix), F.col(partition_col).cast("string")),
            )
            return {
                name.removeprefix(prefix): folder for name, folder in staged.items()
            }

        jobs = (partial(stage_family, family) for family in tables)
        return dict(zip(tables, run_concurrently(self.spark, *jobs)))

    def commit(self, staged: Iterable[Summary]) -> None:
        """Commit staged summaries, upserting by family and week."""
        existing = self.summaries()
        self._change(existing, upsert_summaries(existing, staged))

    def replace_week(self, week_key: str, results: Mapping[str, DataFrame]) -> None:
        """Overwrite one week's results. An empty result also replaces its previous version."""
        week_col = F.lit(week_key)
        keyed_results = {
            family: df.withColumn("week_key", week_col)
            for family, df in results.items()
        }
        self.replace_weeks(keyed_results, also=[week_key])

    def replace_weeks(
        self, results: Mapping[str, DataFrame], also: Iterable[str] = ()
    ) -> None:
        """Overwrite all families for each week that has rows in any result or is in `also`."""
        staged = self.stage_families(results, "week_key")
        self.commit(
            Summary(
                family, week, SUMMARY_SCHEMAS[family].names, staged[family].get(week)
            )
            for week in sorted(set(also).union(*staged.values()))
            for family in SUMMARY_SCHEMAS
        )

    def load(self, listing_df: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Import existing summaries from a folder listing and one table per family."""
        catalog = read_catalog(listing_df)
        filtered_tables = {}
        for family, df in tables.items():
            weeks = [s.week_key for s in catalog if s.family == family]
            filtered_tables[family] = df.where(F.col("week_key").isin(weeks))
        staged = self.stage_families(filtered_tables, "week_key")
        self.commit(
            replace(s, folder=staged[s.family].get(s.week_key)) for s in catalog
        )

    def evict(self, retention_weeks: int = RETENTION_WEEKS) -> list[str]:
        """Drop complete weeks older than the latest `retention_weeks` and return their keys.

        Weeks missing a family are retained regardless of age.
        """
        existing = self.summaries()
        evicted_weeks = get_complete_weeks(existing)[retention_weeks:]
        if evicted_weeks:
            self._change(
                existing, [s for s in existing if s.week_key not in evicted_weeks]
            )
        return evicted_weeks

    def discard(self, staged: Iterable[Summary]) -> None:
        """Delete folders staged by this process that the current manifest does not reference."""
        self._snapshots.release(
            _referenced_folders(staged) - _referenced_folders(self.summaries())
        )

    def expired(self) -> list[str]:
        """List folders written by other runs that the store no longer references."""
        return self._snapshots.expired(_referenced_folders(self.summaries()))

    def _change(self, before: list[Summary], after: list[Summary]) -> None:
        self._snapshots.commit({"summaries": [asdict(summary) for summary in after]})
        self._snapshots.release(
            _referenced_folders(before) - _referenced_folders(after)
        )


def _referenced_folders(summaries: Iterable[Summary]) -> set[str]:
    return {summary.folder for summary in summaries if summary.folder}
