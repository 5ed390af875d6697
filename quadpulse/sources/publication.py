"""Publish the dashboard atomically and read it back.

Each section is stored as a folder of JSON Lines for downstream jobs, one entry per line with its
`place`. The same content is also written as one nested document for the front end. The manifest
records `last_updated`, the document's files, and each section's folder and size. It is committed
last, so readers see either the complete old dashboard or the complete new one.
"""

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadpulse.functions.actions import total
from quadpulse.layout import SECTIONS, Section, entry_schema
from quadpulse.schemas import LONG, SUMMARY_SCHEMAS, STRING, build_schema
from quadpulse.session import run_concurrently
from quadpulse.sources import folders
from quadpulse.sources.nested_document import NestedDocument
from quadpulse.sources.snapshots import SnapshotStore
from quadpulse.sources.tables import create_local_df

log = logging.getLogger(__name__)

_PLACE_PREFIX = r'\A\{"place":(\d+),'


class IncompletePublishError(ValueError):
    """The output is missing keys required by the front end. Nothing was committed."""


class Publication:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._snapshots = SnapshotStore(spark, root)

    def manifest(self) -> dict | None:
        """Return the current manifest. A corrupt publication gives None so a run can replace it."""
        try:
            manifest = self._snapshots.latest()
            paths = [
                self._snapshots.path(folder)
                for folder in _get_section_folders(manifest, SECTIONS)
            ]
        except (ValueError, KeyError, TypeError) as error:
            log.warning("Ignoring the unreadable dashboard manifest: %r", error)
            return None
        if all(folders.exists(self.spark, path) for path in paths):
            return manifest
        log.warning(
            "Ignoring the published dashboard, as some of its sections are gone"
        )
        return None

    def size(self, section: Section) -> int:
        manifest = self.manifest()
        return manifest["sections"][section.name]["entries"] if manifest else 0

    def publish(
        self,
        entries_df: DataFrame,
        last_updated: str | None,
        unreadable_lookups: Sequence[str] = (),
    ) -> None:
        """Write `section`, `place` and JSON `entry` rows, validate the output, and commit."""
        folder = self._snapshots.new_folder()
        manifest = {
            "last_updated": last_updated,
            "unreadable_lookups": list(unreadable_lookups),
            "sections": self._write_sections(entries_df, folder),
        }
        _, document_files = run_concurrently(
            self.spark,
            lambda: self._audit(manifest),
            lambda: self._write_document(manifest, f"{folder}/document"),
        )
        self._snapshots.refresh()
        self._snapshots.commit({**manifest, "document": document_files})

    def read(self, *sections: Section) -> DataFrame:
        """Read `section`, `place` and all entry fields for the given sections (default: all)."""
        selected_sections = sections or SECTIONS
        fields = {
            f.name: f.dataType
            for s in selected_sections
            for f in entry_schema(s.family)
        }
        return self._read(
            self.manifest(),
            selected_sections,
            "json",
            build_schema(place=LONG, **fields),
        )

    def export_document(self, path: str) -> None:
        """Export the nested document to a new folder."""
        manifest = self._required_manifest()
        NestedDocument(manifest).write(self._entries(manifest), path)

    def document_lines(self) -> DataFrame:
        """Read the committed document: `line_no`, `line_text`, and entry `section` and `place`."""
        manifest = self._required_manifest()
        folder = self._snapshots.path(posixpath.dirname(manifest["document"][0]))
        return NestedDocument(manifest).read(self.spark, folder)

    def publishes_on_disk(self) -> int:
        return len(self._snapshots.data_folders())

    def expired(self) -> list[str]:
        """List folders of earlier publications. Publishing retains them for in-flight readers."""
        manifest = self._snapshots.latest()
        document_roots = [
            part.rsplit("/", 2)[0] for part in (manifest or {}).get("document", [])
        ]
        return self._snapshots.expired(
            [*document_roots, *_get_section_folders(manifest, SECTIONS)]
        )

    def _required_manifest(self) -> dict:
        if manifest := self.manifest():
            return manifest
        raise FileNotFoundError(f"nothing is published in {self._snapshots.root}")

    def _entries(self, manifest: dict) -> DataFrame:
        return self._read(
            manifest, SECTIONS, "text", build_schema(value=STRING)
        ).select(
            "section",
            F.regexp_extract("value", _PLACE_PREFIX, 1).cast("long").alias("place"),
            F.concat(F.lit("{"), F.substr("value", F.instr("value", ",") + 1)).alias(
                "entry"
            ),
        )

    def _write_sections(self, entries_df: DataFrame, folder: str) -> dict[str, dict]:
        """Write entries as JSON Lines and return each section's `folder`, `entries` and `bytes`."""

        def build_size_metrics(section: Section) -> Column:
            entry_bytes = F.when(
                F.col("section") == section.name, F.octet_length("entry")
            )
            return F.array(F.count(entry_bytes), total(entry_bytes)).alias(section.name)

        json_line = F.concat(
            F.lit('{"place":'), "place", F.lit(","), F.substr("entry", F.lit(2))
        )
        observation = Observation()
        observed_df = entries_df.observe(
            observation, *map(build_size_metrics, SECTIONS)
        )
        lines_df = observed_df.sortWithinPartitions("section", "place").select(
            "section", json_line
        )
        lines_df.write.partitionBy("section").text(self._snapshots.path(folder))
        partition_folders = self._snapshots.partitions(folder)
        return {
            name: {
                "folder": partition_folders.get(name),
                "entries": count,
                "bytes": size,
            }
            for name, (count, size) in observation.get.items()
        }

    def _write_document(self, manifest: dict, folder: str) -> list[str]:
        """Write and validate the nested document, and return its part files in order."""
        document = NestedDocument(manifest)
        path = self._snapshots.path(folder)
        document.write(self._entries(manifest), path)
        if not document.is_complete(self.spark, path):
            raise IncompletePublishError("the nested document lacks keys or entries")
        names = folders.list_names(self.spark, path)
        return [f"{folder}/{name}" for name in names if name.startswith("part-")]

    def _read(
        self,
        manifest: dict | None,
        sections: Sequence[Section],
        file_format: str,
        row_schema: StructType,
    ) -> DataFrame:
        schema = build_schema(row_schema, section=STRING)
        paths = [
            self._snapshots.path(folder)
            for folder in _get_section_folders(manifest, sections)
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            paths, file_format, schema, basePath=paths[0].rsplit("/", 1)[0]
        )

    def _audit(self, manifest: dict) -> None:
        """Validate that every written entry has the keys required by its section."""
        missing_keys = F.array_except(_required_keys(), F.json_object_keys("value"))
        lines_df = self._read(manifest, SECTIONS, "text", build_schema(value=STRING))
        invalid_df = (
            lines_df.where(~F.array_size(missing_keys).eqNullSafe(0))
            .select("section")
            .distinct()
        )
        if invalid_sections := sorted(row.section for row in invalid_df.collect()):
            raise IncompletePublishError(
                f"entries lack required keys in {', '.join(invalid_sections)}"
            )


def _required_keys() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("section") == s.name, F.lit(SUMMARY_SCHEMAS[s.family].names))
            for s in SECTIONS
        )
    )


def _get_section_folders(
    manifest: dict | None, sections: Sequence[Section]
) -> list[str]:
    section_folders = (
        []
        if manifest is None
        else [manifest["sections"][s.name]["folder"] for s in sections]
    )
    return [folder for folder in section_folders if folder]
