"""Base classes for tables maintained by a streaming query, in append or update mode.

Mobile clients can deliver actions weeks late or with future timestamps. A watermark would drop
the former and be advanced too far by the latter, so the jobs set none by default. State is
therefore kept on disk in RocksDB and holds only counters and keys, never lists.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quadpulse.functions.calendar import DAY
from quadpulse.schemas import TABLE_SCHEMAS
from quadpulse.session import is_local, get_shuffle_partitions
from quadpulse.sources import folders
from quadpulse.sources.tables import read_folders
from quadpulse.sources.upsert_table import UpsertTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


def stream_actions(
    spark: SparkSession, folder: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Stream actions from Parquet files that land in `folder` or its subfolders."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS["app_actions"])
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


class LiveTable(ABC):
    """A table stored in one folder with its checkpoint, from which a restarted job resumes."""

    schema: StructType
    # Event types that can affect the table, or None for all. A replay skips other types.
    event_types: Sequence[str] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, e.g. "1 minute"; if unset, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).trigger(**trigger)
        with _stream_settings(stream.sparkSession):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


class AppendModeTable(LiveTable):
    """An append-only table using Spark's file sink, whose log ensures exactly-once writes."""

    @abstractmethod
    def new_rows(self, actions: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def read(self) -> DataFrame:
        table_path = f"{self.folder}/table"
        paths = [table_path] if folders.exists(self.spark, table_path) else []
        return read_folders(self.spark, paths, self.schema)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        rows = self.new_rows(stream).select(*self.schema.names)
        return rows.writeStream.format("parquet").option("path", f"{self.folder}/table")


class UpdateModeTable(LiveTable):
    """A table that upserts each micro-batch's changed keys, versioned by batch ID."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.keys)

    @abstractmethod
    def updates(self, actions: DataFrame) -> DataFrame:
        """Return the update-mode stream whose micro-batches are passed to `changes`."""

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert or delete for a micro-batch of `updates`."""
        return batch

    def read(self) -> DataFrame:
        return self.table.read()

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_reached(batch_id):
            # This batch was committed before a restart, but must still run to rebuild the state.
            batch.write.format("noop").mode("append").save()
        else:
            self._store(batch, batch_id)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.apply(self.changes(batch), batch_id)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge_batch)
        )


class PeriodicTable(UpdateModeTable):
    """A table aggregated by time window, so that state for old windows can be evicted.

    Setting `max_delay` (seconds) enables a watermark: a window closes once its end is that far
    behind the start of the latest window. Its rows stay in the table, but late actions for it
    are dropped, as are all actions timestamped more than a day in the future.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay: int | None = None):
        super().__init__(spark, folder)
        self.max_delay = max_delay

    def in_periods(
        self, actions: DataFrame, window_start: Column, window_seconds: int
    ) -> DataFrame:
        """Filter to timestamped actions and add `window_start` as the grouping column `period`."""
        timestamp = F.col("server_timestamp")
        if self.max_delay is None:
            return actions.where(timestamp.isNotNull()).withColumn(
                "period", window_start
            )
        return (
            actions.where(
                timestamp.between(0, F.unix_seconds(F.current_timestamp()) + DAY)
            )
            .withColumn("period", F.timestamp_seconds(window_start))
            .withWatermark("period", f"{self.max_delay + window_seconds} seconds")
        )


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Override session settings while a query starts, which is when it copies them."""
    with _stream_start_lock:
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if is_local(spark):
            # Each partition commits a state store, so more partitions than cores is pure overhead.
            cores = spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = min(
                get_shuffle_partitions(spark), cores
            )
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        _apply_settings(spark, settings)
        try:
            yield
        finally:
            _apply_settings(spark, previous_settings)


def _apply_settings(
    spark: SparkSession, settings: Mapping[str, str | int | None]
) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
