"""A keyed, merge-on-read Parquet table with exactly-once upserts and deletes.

Each commit writes only the changed rows, and readers select the latest version of each key. The
full table is rewritten only by compaction, which runs once every MAX_FOLDERS commits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from quadpulse.schemas import LONG, build_schema
from quadpulse.sources.snapshots import SnapshotStore
from quadpulse.sources.tables import read_folders

DELETED = "deleted"
MAX_FOLDERS = 16

_EMPTY_MANIFEST = {"progress": None, "folders": [], "merged": []}


def expired_versions(spark: SparkSession, root: str) -> list[str]:
    """List the folders that other runs wrote for the table at `root` and no reader still needs."""
    snapshots = SnapshotStore(spark, root)
    manifest = snapshots.latest() or _EMPTY_MANIFEST
    return snapshots.expired([*manifest["folders"], *manifest["merged"]])


class UpsertTable:
    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self._snapshots = SnapshotStore(spark, root)

    def progress(self) -> int | None:
        """Return the sequence number of the last commit, or None before the first commit."""
        return self._manifest()["progress"]

    def has_reached(self, progress: int) -> bool:
        committed = self.progress()
        return committed is not None and committed >= progress

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys.

        `prefilter` runs before deduplication to reduce the shuffle. If it keeps a version of a
        key, it must also keep all newer versions.
        """
        paths = [self._snapshots.path(folder) for folder in self._manifest()["folders"]]
        storage_schema = build_schema(
            self.schema, progress=LONG, **{DELETED: BooleanType()}
        )
        versions = prefilter(read_folders(self.spark, paths, storage_schema))
        if len(paths) > 1:
            rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("progress"))
            )
            versions = versions.withColumn("age", rank).where(F.col("age") == 1)
        return versions.where(~F.col(DELETED)).select(*self.schema.names)

    def apply(self, changes: DataFrame, progress: int) -> None:
        """Upsert `changes` (one row per key), deleting keys whose `deleted` column is true.

        `progress` is an increasing sequence number committed with the changes. If the table has
        already reached it, the changes are a duplicate delivery and are ignored.
        """
        if self.has_reached(progress):
            return
        manifest = self._manifest()
        active_folders = [*manifest["folders"], self._write(changes, progress)]
        self._snapshots.commit(
            {**manifest, "progress": progress, "folders": active_folders}
        )
        if len(active_folders) > MAX_FOLDERS:
            self.compact()

    def compact(self) -> None:
        """Merge all versions, retaining old folders for active readers until the next compaction."""
        manifest = self._manifest()
        compacted = self._write(self.read(), manifest["progress"])
        self._snapshots.commit(
            {**manifest, "folders": [compacted], "merged": manifest["folders"]}
        )
        self._snapshots.release(manifest["merged"])

    def _manifest(self) -> dict:
        return self._snapshots.latest() or _EMPTY_MANIFEST

    def _write(self, rows: DataFrame, progress: int | None) -> str:
        folder = self._snapshots.new_folder()
        is_deleted = F.col(DELETED) if DELETED in rows.columns else F.lit(False)
        rows.select(
            *self.schema.names,
            F.lit(progress).cast("long").alias("progress"),
            is_deleted.alias(DELETED),
        ).write.parquet(self._snapshots.path(folder))
        return folder
