"""Helpers for running Arrow functions inside Spark tasks on chunks of bounded size."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.llm.arrays import sizes_to_offsets, run_offsets
from quadpulse.session import get_shuffle_partitions

# Intermediate arrays use tens of times more memory than the input text.
CHUNK_BYTES = 2 << 20
# The JVM and Python hold several copies of each batch, outside Spark's memory accounting.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

Batches = Iterator[pa.RecordBatch]


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit(""))).alias("text")


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Configure the Python workers for this package and apply `function` with `mapInArrow`."""
    _configure_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a function over Arrow arrays as a UDF."""

    def wrapper(values: pa.Array) -> pa.Array:
        return function(values)

    _configure_workers(spark)
    return F.arrow_udf(wrapper, return_type)


def apply_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `function` to the sanitized `text` column in chunks and return the result column."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    return make_arrow_udf(spark, apply_in_chunks, return_type)(sanitize_text())


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each totalling at most `limit` excluding its last row."""
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit))
    ]


def text_chunk_slices(texts: pa.Array) -> list[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch, list[slice]], Batches],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and apply `function` to batches of complete, sorted groups.

    Unlike `applyInArrow`, each call receives many small groups. The caller must bound group sizes.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, keys):
            yield from function(
                batch,
                [slice(*bounds) for bounds in pairwise(_group_offsets(batch, keys))],
            )
            # Release the batch before buffering the next groups.
            del batch

    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order), apply_to_groups, schema
    )


def sum_over_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `function` to every batch and sum the resulting fixed-shape arrays element-wise."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(function, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    partial_sums_df = map_batches(rows, sum_partition, "place long, value double")
    indices, values = partial_sums_df.groupBy("place").sum("value").toArrow().columns
    sums = np.zeros(shape)
    sums.ravel()[indices.to_numpy()] = values.to_numpy()
    return sums


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.unique(
        np.concatenate([run_offsets(batch[key].to_numpy()) for key in keys])
    )


def _align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch on group boundaries. A group spanning many batches is copied once, when complete."""
    buffered: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffered) if len(buffered) > 1 else buffered[0]
        buffered.clear()
        return combined

    for batch in batches:
        if last_group_start := _group_offsets(batch, keys)[-2]:
            buffered.append(batch[:last_group_start])
        if buffered and any(buffered[-1][key][-1] != batch[key][-1] for key in keys):
            yield flush()
        buffered.append(batch[last_group_start:])
    if buffered:
        yield flush()


def _configure_workers(spark: SparkSession) -> None:
    """Limit Python worker memory usage without overriding existing session settings.

    Also add the driver's package root to the workers' PYTHONPATH, to support source checkouts.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    # Sharing an allocator lets Arrow and NumPy reuse each other's freed memory.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
