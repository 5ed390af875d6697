"""Atomic commits to a folder using versioned manifests.

Data is written to new, immutable folders under `data/`. It becomes visible when the next
manifest version, which lists the folders in use, is committed under `manifests/`.
A job that fails partway leaves only unreferenced folders, which readers never see.
"""

import json
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadpulse.schemas import STRING, build_schema
from quadpulse.sources import folders
from quadpulse.sources.tables import read_folders, create_local_df


class SnapshotStore:
    """Manage the manifests under a root folder. Data paths are relative, so the root can move."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        names = folders.list_names(spark, self.path("manifests"))
        versions = [name.removesuffix(".json") for name in names]
        self._version = max(
            (int(version) for version in versions if version.isdecimal()), default=0
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def _manifest_path(self, version: int) -> str:
        return self.path(f"manifests/{version:010d}.json")

    def refresh(self) -> None:
        """Advance to the latest version, picking up commits from other writers."""
        while folders.exists(self.spark, self._manifest_path(self._version + 1)):
            self._version += 1

    def latest(self) -> dict | None:
        """Return the latest manifest, or None before the first commit."""
        self.refresh()
        if self._version == 0:
            return None
        return json.loads(
            folders.read_text(self.spark, self._manifest_path(self._version))
        )

    def read_appended(self, table: str, schema: StructType) -> DataFrame:
        """Read an append-only table where each commit adds data under its manifest's `folder`."""
        if self.latest() is None:
            return create_local_df(self.spark, [], schema)
        commits_df = self.spark.read.json(
            self.path("manifests"), build_schema(folder=STRING), multiLine=True
        )
        df = read_folders(self.spark, [self.path(f"data/*/{table}")], schema)
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -4), "/", 2
        )
        return (
            df.withColumn("folder", folder)
            .join(commits_df, "folder", "left_semi")
            .drop("folder")
        )

    def commit(self, manifest: dict) -> None:
        """Commit the next manifest version. Fails if a concurrent writer committed it first."""
        text = json.dumps(manifest, indent=2)
        folders.create_text_file(
            self.spark, self._manifest_path(self._version + 1), text
        )
        self._version += 1

    def new_folder(self) -> str:
        return folders.allocate_folder(self.path("data")).removeprefix(f"{self.root}/")

    def data_folders(self) -> list[str]:
        """List all data folders on disk, whether or not a manifest references them."""
        return [
            f"data/{name}" for name in folders.list_names(self.spark, self.path("data"))
        ]

    def partitions(self, folder: str) -> dict[str, str]:
        """Map each partition value in a partitioned folder to its subfolder."""
        names = (
            name
            for name in folders.list_names(self.spark, self.path(folder))
            if "=" in name
        )
        return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def release(self, obsolete_folders: Iterable[str]) -> None:
        """Delete the obsolete folders written by this process; `expired` lists the rest."""
        for folder in obsolete_folders:
            folders.remove_if_owned(self.spark, self.path(folder))

    def expired(self, referenced_folders: Iterable[str]) -> list[str]:
        """Return the paths of all data not in `referenced_folders`."""
        referenced = set(referenced_folders)
        unreferenced = []
        for folder in self.data_folders():
            partition_folders = set(self.partitions(folder).values())
            if partition_folders & referenced:
                unreferenced += sorted(partition_folders - referenced)
            elif folder not in referenced:
                unreferenced.append(folder)
        return [self.path(folder) for folder in unreferenced]
