"""Replay historical data through a streaming job to backfill or rebuild a live table.

The data lands in a few batches. Like a scheduled job, the query starts for each batch and stops
once caught up, so every batch after the first resumes from the checkpoint.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import is_event_type
from quadpulse.session import run_concurrently
from quadpulse.sources import folders
from quadpulse.sources.segments import restore_segments, stream_segments
from quadpulse.streaming.live_table import LiveTable, stream_actions

REPLAY_BATCHES = 3


def split_by_arrival(actions: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split actions into `num_batches` consecutive ranges of `arrival_no`."""
    arrival = F.col("arrival_no")
    first, last = (
        bound or 0 for bound in actions.agg(F.min(arrival), F.max(arrival)).first()
    )
    boundaries = [
        first + (last + 1 - first) * i // num_batches for i in range(num_batches + 1)
    ]
    return [
        actions.where(arrival.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def replay_actions(
    actions: DataFrame,
    table: LiveTable,
    landing: str,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay actions into `table` through the `landing` folder, in arrival order."""
    spark = table.spark
    type_filter = (
        is_event_type(*table.event_types) if table.event_types else F.lit(True)
    )
    # Staged batches are hidden: readers skip folders whose names start with an underscore.
    staged = {
        folders.allocate_folder(f"{landing}/_waiting"): df.where(type_filter)
        for df in split_by_arrival(actions, num_batches)
    }
    run_concurrently(
        spark, *(partial(df.write.parquet, path) for path, df in staged.items())
    )
    for path in staged:
        folders.rename(spark, path, folders.allocate_folder(landing))
        table.start(stream_actions(spark, landing)).awaitTermination()


def replay_segments(
    objects: DataFrame,
    table: LiveTable,
    landing: str,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay all archived objects into `table` as files in `landing`, in arbitrary order."""
    hash_bucket = F.pmod(F.xxhash64("object_name"), F.lit(num_batches))
    for batch_index in range(num_batches):
        restore_segments(objects.where(hash_bucket == batch_index), landing)
        table.start(stream_segments(table.spark, landing)).awaitTermination()
