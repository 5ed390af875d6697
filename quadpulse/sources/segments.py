"""Process gzip log segments stored as files or as a table of `object_name` and `object_bytes`."""

from collections.abc import Callable
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from quadpulse.functions.calendar import DAY
from quadpulse.schemas import TABLE_SCHEMAS, STRING, build_schema
from quadpulse.session import get_shuffle_partitions
from quadpulse.sources import folders, segment_tasks
from quadpulse.sources.tables import (
    compact_small_files,
    leaves_cores_idle,
    read_folders,
    create_local_df,
)

# Segments are named segment_<epoch seconds>[_<tag>].log.gz and read with a 14-day lookback.
NAME_PREFIX = "segment_"
NAME_SUFFIX = ".gz"
LOOKBACK_DAYS = 14

# Larger files are repartitioned after decompression so their lines are parsed in parallel.
LARGE_SEGMENT_BYTES = 4 << 20
# Target compressed bytes per task for smaller files, which one task both decompresses and parses.
TASK_BYTES = 16 << 20

# These options make the text reader return chunks of a file without decompressing it. Files of
# any size can then be streamed through Hadoop's file systems without having to fit in one row.
_GZIP_PASSTHROUGH_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": NAME_SUFFIX,
    # The same option under its name in the shaded Hadoop client bundled with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": NAME_SUFFIX,
    "lineSep": segment_tasks.CHUNK_DELIMITER.decode(),
}
_GZIP_MAGIC = b"\x1f\x8b"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_NAMES_PER_TASK = 50_000
# Subfolder of a restored folder that maps sanitized file names to the original object names.
_NAME_MAPPING_DIR = "_stand_ins"


def is_segment(name: Column) -> Column:
    return name.startswith(NAME_PREFIX) & name.endswith(NAME_SUFFIX)


def name_epoch(name: Column) -> Column:
    """Extract the epoch seconds from a segment name, or null if absent."""
    digits = F.regexp_extract(name, rf"\A{NAME_PREFIX}([0-9]+)[_.]", 1)
    return F.when(is_segment(name), digits.try_cast("long"))


def selection_status(
    name: Column, now: int, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Classify a file name as 'ignored', 'too_old' or 'selected'.

    Segments of unknown age are selected to avoid data loss.
    """
    return (
        F.when(~is_segment(name), "ignored")
        .when(name_epoch(name) < now - lookback_days * DAY, "too_old")
        .otherwise("selected")
    )


def read_segments(
    spark: SparkSession, folder: str, now: int, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Read the selected segments without opening other files. A missing folder yields no rows."""
    if not folders.exists(spark, folder):
        return create_local_df(spark, [], TABLE_SCHEMAS["log_segments"])
    files_df = _read_top_level_files(spark, spark.read, folder)
    status = selection_status(F.col("_metadata.file_name"), now, lookback_days)
    return _to_object_chunks(files_df.where(status == "selected"))


def list_input_files(objects_df: DataFrame) -> DataFrame:
    """Return the `path` of every file listed by a scan, read or not. The list stays in the JVM."""
    spark = objects_df.sparkSession
    scala = objects_df.sparkSession._jvm.scala
    input_files = scala.collection.immutable.ArraySeq.unsafeWrapArray(
        objects_df._jdf.inputFiles()
    )
    paths = scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    paths_rdd = spark._jsc.parallelize(paths, paths.size() // _NAMES_PER_TASK + 1).rdd()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    ).toDF("path")


def extract_object_names(files: DataFrame, folder: str) -> DataFrame:
    """Return the `object_name` of each URI in `path` that is a direct child of the folder."""
    top_level_df = files.where(_is_in_folder(files.sparkSession, F.col("path"), folder))
    return top_level_df.select(_file_name(F.col("path")))


def with_archived_names(rows: DataFrame, folder: str) -> DataFrame:
    """Restore the original `object_name` of files whose names `restore_segments` sanitized."""
    spark = rows.sparkSession
    path = f"{folder}/{_NAME_MAPPING_DIR}/names"
    if not folders.exists(spark, path):
        return rows
    mapping_df = read_folders(
        spark, [path], build_schema(object_name=STRING, archived_name=STRING)
    )
    joined_df = rows.join(mapping_df, "object_name", "left")
    restored_df = joined_df.withColumn(
        "object_name", F.coalesce("archived_name", "object_name")
    )
    return restored_df.select(rows.columns)


def stream_segments(
    spark: SparkSession, folder: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Stream segments as they arrive in a folder, regardless of age. Files must appear atomically.

    By default Spark starts one listing task per file in a batch, which takes longer than reading
    small segments. Listing parallelism is capped at one task per core unless already configured.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    reader = spark.readStream.options(
        pathGlobFilter=f"{NAME_PREFIX}*{NAME_SUFFIX}",
        maxBytesPerTrigger=batch_bytes,
        maxFileAge="36500d",
    )
    return _to_object_chunks(_read_top_level_files(spark, reader, folder))


def restore_segments(objects_df: DataFrame, folder: str) -> None:
    """Restore archived objects as files under their original names.

    Invalid file names are sanitized in a way that preserves their selection status. Objects with
    null bytes are written as truncated files so that readers report them as corrupt.
    """
    spark = objects_df.sparkSession
    folders.make_dirs(spark, folder)
    uri = quote(folders.qualify_path(spark, folder), safe="/:@")
    files_df = objects_df.select(
        _is_valid_file_name(F.col("object_name")).alias("object_name"),
        F.col("object_name").alias("archived_name"),
        F.coalesce("object_bytes", F.lit(_GZIP_MAGIC)).alias("object_bytes"),
    )
    is_renamed = F.col("object_name") != F.col("archived_name")
    observation = Observation()
    observed_df = files_df.observe(
        observation, F.count_if(is_renamed).alias("stand_ins")
    )
    result_df = _run(
        observed_df,
        partial(segment_tasks.write_files, uri),
        segment_tasks.WRITE_RESULT_SCHEMA,
    )
    result_df.write.format("noop").mode("append").save()
    if observation.get["stand_ins"]:
        mapping_df = files_df.where(is_renamed).drop("object_bytes")
        mapping_df.write.parquet(f"{folder}/{_NAME_MAPPING_DIR}/names", mode="append")


def split_segment_lines(
    objects_df: DataFrame, large_bytes: int = LARGE_SEGMENT_BYTES
) -> DataFrame:
    """Decompress segments into rows of `object_name`, `line_no` (1-based) and `line_text`.

    Every object yields at least one row; an empty object yields a blank line. A corrupt object ends
    with a row whose line number and text are null, and its earlier lines must be discarded. Gzip is
    not splittable, so one task decompresses each file. Large files, and inputs too small to
    saturate the cluster, are then repartitioned to parallelize the more expensive parsing step.
    """
    if leaves_cores_idle(objects_df):
        blocks_df = _repartition_blocks(_decompress(objects_df))
    else:
        is_file_source = "size" in objects_df.columns
        size = (
            F.col("size") if is_file_source else F.zeroifnull(F.length("object_bytes"))
        )
        small_df = _decompress(_compact_objects(objects_df.where(size <= large_bytes)))
        blocks_df = small_df.union(
            _repartition_blocks(_decompress(objects_df.where(size > large_bytes)))
        )
    lines = F.posexplode_outer(F.split("text", "\n")).alias("offset", "line_text")
    return blocks_df.select("object_name", "first_line", lines).select(
        "object_name",
        (F.col("first_line") + F.col("offset")).alias("line_no"),
        "line_text",
    )


def compute_segment_digests(objects_df: DataFrame) -> DataFrame:
    """Return `object_name`, `digest` and `unpacked_bytes` for every valid gzip object."""
    return _run(objects_df, segment_tasks.fingerprint, segment_tasks.DIGEST_SCHEMA)


def _read_top_level_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read a folder's top-level files. Recursive lookup is used to disable partition discovery."""
    files_df = reader.load(
        folder, "text", recursiveFileLookup=True, **_GZIP_PASSTHROUGH_OPTIONS
    )
    return files_df.where(_is_in_folder(spark, F.col("_metadata.file_path"), folder))


def _is_in_folder(spark: SparkSession, uri: Column, folder: str) -> Column:
    expected_path = F.concat(
        F.lit(folders.get_uri_path(spark, folder)), F.substring_index(uri, "/", -1)
    )
    return uri.endswith(expected_path)


def _file_name(uri: Column) -> Column:
    """Extract the decoded file name from a URI, where a plus sign is literal and not a space."""
    encoded = F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("object_name")


def _is_valid_file_name(name: Column) -> Column:
    """Return the name if it is a valid file name, otherwise a sanitized replacement.

    Hadoop rejects colons, treats some names as hidden, and adds five bytes for checksum file names.
    """
    is_invalid = name.rlike(r"[/:\x00]|\A([._]|\z)") | (F.octet_length(name) > 250)
    prefix = F.regexp_extract(name, r"\A[^/:\x00]{0,48}", 0)
    suffix = F.when(name.endswith(NAME_SUFFIX), NAME_SUFFIX).otherwise("")
    return F.when(
        is_invalid, F.concat(prefix, F.lit("~"), F.md5(name), suffix)
    ).otherwise(name)


def _to_object_chunks(files: DataFrame) -> DataFrame:
    """Return one row per file chunk. Filters on `size` are pushed down to the file listing."""
    return files.select(
        _file_name(F.col("_metadata.file_path")),
        F.col("value").cast("binary").alias("object_bytes"),
        F.col("_metadata.file_size").alias("size"),
    )


def _compact_objects(objects_df: DataFrame) -> DataFrame:
    """Apply `compact_small_files`, keeping each object's chunks together and in order."""
    indexed_df = objects_df.withColumn("chunk", F.monotonically_increasing_id())
    compacted_df = compact_small_files(indexed_df, "object_name", TASK_BYTES)
    return (
        objects_df
        if compacted_df is indexed_df
        else compacted_df.sortWithinPartitions("chunk")
    )


def _run(objects_df: DataFrame, func: Callable, output_schema: pa.Schema) -> DataFrame:
    return objects_df.mapInArrow(func, from_arrow_schema(output_schema))


def _decompress(objects_df: DataFrame) -> DataFrame:
    return _run(objects_df, segment_tasks.unpack, segment_tasks.BLOCK_SCHEMA)


def _repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.repartition(
        get_shuffle_partitions(blocks_df.sparkSession), "object_name", "first_line"
    )
