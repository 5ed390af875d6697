"""Read and write the dashboard as the single nested JSON document used by the front end.

Each entry takes one line, and the enclosing JSON structure (the frame) takes the lines between
sections. Line numbers can therefore be derived from section sizes, allowing parallel I/O.
"""

import json
import math
import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse.layout import SECTIONS, TOP_POST
from quadpulse.schemas import LONG, STRING, build_schema
from quadpulse.sources.log_files import read_log_lines
from quadpulse.sources.tables import create_local_df

# Target size of each part file. Concatenating the parts in name order yields the full document.
PART_BYTES = 128 << 20


class NestedDocument:
    def __init__(self, manifest: dict):
        """`manifest` provides `last_updated` and each section's `entries` and `bytes`."""
        sections = [manifest["sections"][section.name] for section in SECTIONS]
        self._frame = _frame(manifest)
        self._frame_lines = list(
            accumulate((s["entries"] + 1 for s in sections), initial=1)
        )
        self._parts = (
            sum(section.get("bytes", 0) for section in sections) // PART_BYTES + 1
        )
        self._lines_per_part = math.ceil(self._frame_lines[-1] / self._parts)

    def write(self, entries: DataFrame, path: str) -> None:
        """Write rows of `section`, `place` and JSON `entry` to a new folder."""
        section_starts = zip(SECTIONS, self._frame_lines)
        start_line = F.coalesce(
            *(F.when(F.col("section") == s.name, line) for s, line in section_starts)
        )
        comma = F.when(F.col("place") > 1, ",").otherwise("")
        frame_rows = zip(self._frame_lines, self._frame)
        lines_df = (
            create_local_df(
                entries.sparkSession,
                frame_rows,
                build_schema(line_no=LONG, line_text=STRING),
            )
            .coalesce(1)
            .union(
                entries.select(start_line + F.col("place"), F.concat(comma, "entry"))
            )
        )
        partition_id = F.floor((F.col("line_no") - 1) / self._lines_per_part).cast(
            "int"
        )
        sorted_df = lines_df.repartitionById(
            self._parts, partition_id
        ).sortWithinPartitions("line_no")
        sorted_df.select("line_text").write.text(path)

    def is_complete(self, spark: SparkSession, path: str) -> bool:
        """Check that the counts of frame lines (which hold the section keys) and entries match."""
        is_frame_line = F.col("value").isin(self._frame)
        counts_df = spark.read.text(path).agg(F.count_if(is_frame_line), F.count("*"))
        return tuple(counts_df.first()) == (len(self._frame), self._frame_lines[-1])

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read each line's `line_no` and `line_text`, plus `section` and `place` for entries."""
        partition_id = F.regexp_extract("object_name", r"part-(\d+)[^/]*$", 1).cast(
            "long"
        )
        global_line_no = partition_id * self._lines_per_part + F.col("line_no")
        lines_df = read_log_lines(spark, path).select(
            global_line_no.alias("line_no"), "line_text"
        )
        return lines_df.select("*", self._position().alias("at")).select(
            *lines_df.columns, "at.*"
        )

    def _position(self) -> Column:
        line_no, positions = F.col("line_no"), []
        for section, start_line, end_line in zip(
            SECTIONS, self._frame_lines, self._frame_lines[1:]
        ):
            fields = F.lit(section.name).alias("section"), (line_no - start_line).alias(
                "place"
            )
            positions.append(
                F.when((line_no > start_line) & (line_no < end_line), F.struct(*fields))
            )
        return F.coalesce(*positions)


def _frame(manifest: dict) -> list[str]:
    """Return the JSON fragments that go before, between and after the sections' entries."""
    placeholder = uuid.uuid4().hex
    document = {"last_updated": manifest["last_updated"]}
    for section in SECTIONS:
        group, _, key = section.name.rpartition(".")
        parent = document.setdefault(group, {}) if group else document
        parent[key] = placeholder if section == TOP_POST else [placeholder]
    fragments = json.dumps(document).split(json.dumps(placeholder))
    if not manifest["sections"][TOP_POST.name]["entries"]:
        fragments[SECTIONS.index(TOP_POST)] += "{}"
    return fragments
