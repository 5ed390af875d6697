"""Metadata operations on Hadoop-compatible file systems (HDFS, object stores, local)."""

import posixpath
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_own_folders: set[str] = set()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_uri_path(spark: SparkSession, folder: str) -> str:
    """Return the percent-encoded path component of a folder's URI, with a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises FileExistsError if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises FileExistsError if it already exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def allocate_folder(parent: str) -> str:
    """Allocate a unique path under `parent`, owned by this process. Only these can be removed."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    _own_folders.add(posixpath.normpath(folder))
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder allocated by this process, or one of its partitions; ignore other paths.

    A missing folder is not an error. Returns whether this process owns the folder.
    """
    normalized_path = posixpath.normpath(folder)
    if _own_folders.isdisjoint((normalized_path, posixpath.dirname(normalized_path))):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    return True
