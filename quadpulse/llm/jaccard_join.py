"""Near-duplicate document detection using a Jaccard similarity self-join on word shingles.

The Chosen Path algorithm finds candidate groups from 256-byte signatures. Only candidate texts
are then shuffled, and their shingles are compared exactly, so no link is below the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.llm import shingles
from quadpulse.llm.arrays import sizes_to_offsets, reduce_segments, splitmix64
from quadpulse.llm.chosen_paths import BUCKET_LIMIT, ChosenPaths
from quadpulse.llm.linking import (
    Comparator,
    Pairs,
    assign_block,
    collapse_duplicates,
    link_in_groups,
    expand_duplicates,
)
from quadpulse.llm.sides import prepare_join_side
from quadpulse.llm.tasks import apply_text_udf, text_chunk_slices, sanitize_text
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table

_SKETCH_SCHEMA = (
    "struct<size: long, fingerprint: struct<high: long, low: long>, signature: binary>"
)
_BLOCK_SHINGLES = 1 << 20


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    bucket_limit: int = BUCKET_LIMIT,
    block_rows: int = 1024,
) -> DataFrame:
    """Link documents whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `class_id` (the lowest id in its cluster), `n_links`
    (the number of directly linked documents, including exact duplicates) and `kept`. A pair exactly
    at the threshold is found with probability at least `recall`, and a more similar pair almost
    certainly.

    Text is split on whitespace and lowercased. A text with fewer than `width` words is one shingle,
    and long texts are not truncated. Null, empty or blank texts are never linked. Duplicate ids
    produce one row, using the text with the most shingles, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("node"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    sketch = apply_text_udf(
        docs.sparkSession, partial(_compute_sketches, width), _SKETCH_SCHEMA
    )
    with_sketches = texts.withColumn(
        "sketch", sketch.withField("text_hash", F.col("text_hash"))
    )
    unique_by_id = with_sketches.groupBy("node").agg(F.max("sketch").alias("sketch"))
    items = write_scratch_table(unique_by_id.select("node", "sketch.*"))
    distinct_sets = write_scratch_table(collapse_duplicates(items.where("size > 0")))

    groups = ChosenPaths(threshold, recall, bucket_limit).groups(distinct_sets)
    grouped = groups.withColumnRenamed("root", "group").join(distinct_sets, "node")
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_rows, F.sum("size") / _BLOCK_SHINGLES)
    )
    with_block_counts = join_totals(
        grouped, grouped.groupBy("group").agg(num_blocks.alias("blocks")), "group"
    )
    candidates = prepare_join_side(
        with_block_counts.select("node", "text_hash", "copies", "group", "blocks")
    )
    members = texts.join(candidates, ["node", "text_hash"]).dropDuplicates(["node"])
    linked = link_in_groups(
        members.withColumn("text", sanitize_text()),
        block=assign_block(F.col("blocks")),
        partners=F.col("blocks"),
        comparer=partial(_make_comparator, threshold, width),
    )
    return expand_duplicates(items, distinct_sets, linked).select(
        F.col("node").alias("doc_id"),
        F.col("root").alias("class_id"),
        "n_links",
        (F.col("node") == F.col("root")).alias("kept"),
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the original rows of the documents that `cluster_similar_documents` marks as kept.

    Rows that share a kept id are deduplicated by text. Rows with a null id are all retained.
    """
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1")
    affected = clusters.join(duplicate_ids, "doc_id", "left").where(
        "NOT kept OR count > 1"
    )
    affected_ids = prepare_join_side(affected.select("doc_id", "kept"))
    join_condition = docs["doc_id"] == affected_ids["doc_id"]
    deduped = docs.join(
        affected_ids.where("kept"), join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(affected_ids, join_condition, "left_anti").union(deduped)


def _compute_sketches(width: int, texts: pa.Array) -> pa.Array:
    """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    values, offsets = shingles.shingle_sets(texts, width)
    hash_halves = [
        reduce_segments(hashes, offsets).view(np.int64)
        for hashes in (values, splitmix64(values))
    ]
    fingerprints = pa.StructArray.from_arrays(hash_halves, ["high", "low"])
    signatures = pa.array(
        map(bytes, shingles.minhash_signatures(values, offsets)), pa.binary()
    )
    fields = np.diff(offsets), fingerprints, signatures
    return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "signature"])


def _make_comparator(threshold: float, width: int, batch: pa.RecordBatch) -> Comparator:
    texts = batch["text"]
    chunks = [
        shingles.shingle_sets(texts[rows], width) for rows in text_chunk_slices(texts)
    ]
    values = np.concatenate([values for values, _ in chunks])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    offsets = sizes_to_offsets(sizes)

    def compare(left: slice, right: slice) -> Pairs:
        overlap = shingles.intersection_sizes(values, offsets, left, right)
        yield np.nonzero(
            overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
        )

    return compare
