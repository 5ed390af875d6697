"""Ingest gzip segments as they land, so that no job has to read a segment twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadpulse.plans.ingest import ingest_segments, parse_files
from quadpulse.schemas import ACTION_SCHEMA, LONG, STRING, build_schema
from quadpulse.sources.segments import extract_object_names
from quadpulse.sources.snapshots import SnapshotStore
from quadpulse.streaming.live_table import LiveTable


class IngestedSegments(LiveTable):
    """Parsed rows from valid segments, and quarantine records for invalid ones.

    Both are committed atomically with the batch ID, so replaying a micro-batch after a restart
    is idempotent.
    """

    schema = build_schema(build_schema(object_name=STRING, line_no=LONG), ACTION_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str, landing: str):
        """`landing` is the source folder of the segment stream."""
        super().__init__(spark, folder)
        self._landing = landing
        self._snapshots = SnapshotStore(spark, f"{folder}/table")

    def read(self) -> DataFrame:
        return self._snapshots.read_appended("actions", self.schema)

    def quarantined(self) -> DataFrame:
        schema = build_schema(object_name=STRING, status=STRING, line_count=LONG)
        return self._snapshots.read_appended("quarantine", schema)

    def append_batch(self, objects: DataFrame, batch_id: int) -> None:
        last_commit = self._snapshots.latest()
        if last_commit and batch_id <= last_commit["batch"]:
            return
        names = extract_object_names(
            self._batch_files(objects.sparkSession, batch_id), self._landing
        )
        folder = self._snapshots.new_folder()
        ingest_segments(
            parse_files(objects, names, self._landing), self._snapshots.path(folder)
        )
        self._snapshots.commit({"batch": batch_id, "folder": folder})

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.append_batch)

    def _batch_files(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """List a batch's files from the checkpoint's source log, which includes zero-byte files."""
        log_glob = (
            f"{self.folder}/checkpoint/sources/0/{{{batch_id},{batch_id}.compact}}"
        )
        log_entries = spark.read.json(log_glob, build_schema(path=STRING, batchId=LONG))
        return log_entries.where(F.col("batchId") == batch_id)
