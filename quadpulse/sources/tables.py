"""Helpers for reading, writing and repartitioning Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadpulse.layout import FAMILIES
from quadpulse.schemas import TABLE_SCHEMAS
from quadpulse.session import default_setting

STORED_WEEK_TABLES = {
    "students": "stored_student_weeks",
    "events": "stored_event_weeks",
    "posts": "stored_post_weeks",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

# Limit on open files per task in a partitioned write. Each open file buffers one row group.
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_actions")


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the label lookup table for each result family."""
    return {
        name: read_table(spark, data_dir, f.lookup_table)
        for name, f in FAMILIES.items()
    }


def read_stored_weeks(
    spark: SparkSession,
    data_dir: str,
    families: Iterable[str] = tuple(STORED_WEEK_TABLES),
) -> dict[str, DataFrame]:
    """Read the historical weekly summaries for each result family."""
    return {
        name: read_table(spark, data_dir, STORED_WEEK_TABLES[name]) for name in families
    }


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet folders, or return an empty DataFrame with `schema` if there are no paths."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    if partition_by:
        write_partitions(rows, path, partition_by)
    else:
        rows.write.parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a new table partitioned by `partition_by`, using concurrent output writers.

    By default Spark first sorts all of a task's rows uncompressed, which takes many times the
    input size. Here a task sorts its remaining rows only if it reaches the open file limit.
    """
    with default_setting(rows.sparkSession, _MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *partition_by
        ).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small local relation, so Catalyst knows its size and no Python worker starts."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a scan's largest input, based on the file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a scan's estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_scan_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether a scan is so small that most of the cluster's cores would get no split."""
    return estimate_scan_bytes(df) < _default_parallelism(df) * (_MIN_SPLIT_BYTES // 2)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before costly parsing. Large scans are unchanged."""
    return (
        df.repartition(_default_parallelism(df), key) if leaves_cores_idle(df) else df
    )


def compact_small_files(df: DataFrame, key: str, task_bytes: int) -> DataFrame:
    """Repartition a scan into tasks of about `task_bytes` if it reads mostly small files.

    Spark assigns a task at most 32 files, however small, so each task would write a tiny file.
    """
    num_partitions = max(
        _default_parallelism(df), estimate_scan_bytes(df) // task_bytes
    )
    return (
        df.repartition(num_partitions, key)
        if df.rdd.getNumPartitions() > 2 * num_partitions
        else df
    )


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
