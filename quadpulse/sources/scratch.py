"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadpulse.session import is_local
from quadpulse.sources import folders
from quadpulse.sources.tables import write_table

# Folders to delete when this thread's innermost `clear_scratch` block exits.
_pending_cleanup: ContextVar[list[str]] = ContextVar("to_clear")


def _get_scratch_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quadpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _allocate_scratch_folder(spark: SparkSession) -> str:
    return folders.allocate_folder(f"{_get_scratch_root(spark)}/quadpulse")


def scratch_folder(spark: SparkSession) -> str:
    """Return an unused path in the shared checkpoint directory."""
    folder = _allocate_scratch_folder(spark)
    _pending_cleanup.get([]).append(folder)
    return folder


@contextmanager
def clear_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, invalidating their results."""
    created_folders: list[str] = []
    token = _pending_cleanup.set(created_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in created_folders:
            folders.remove_if_owned(spark, folder)


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it on exit."""
    folder = _allocate_scratch_folder(spark)
    try:
        yield folder
    finally:
        folders.remove_if_owned(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table. Prefer this to `materialize` for joins or repeated reads.

    A table gives Spark an accurate size for choosing a join strategy, whereas a checkpoint inherits
    an estimate that is multiplied with every join. A table also supports column pruning.
    """
    return write_table(df, scratch_folder(df.sparkSession))


class IterationState:
    """The state table carried between iterations of a job. Only the latest version is retained."""

    def __init__(self, aggregate: Column | None = None):
        """`aggregate` is a metric observed during each write and exposed as `figure`."""
        self._aggregate = F.count("*") if aggregate is None else aggregate
        self._folder = None
        self.figure = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize and return the next state, which may derive from the previous one."""
        spark = df.sparkSession
        observation = Observation()
        folder = scratch_folder(spark)
        materialized_df = write_table(
            df.observe(observation, self._aggregate.alias("figure")), folder
        )
        self.figure = observation.get["figure"]
        if self._folder:
            folders.remove_if_owned(spark, self._folder)
        self._folder = folder
        return materialized_df
