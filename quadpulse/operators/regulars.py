"""Top-k event similarity over regulars (frequent attendees), without materializing all pairs.

Each regular's events are hash-partitioned into blocks. A task multiplies the incidence matrices
of two blocks and returns only each event's top matches, so very active students don't cause skew.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.operators.ranking import top_n_per_group
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EVENTS = 2000
_REGULARS_BATCH_SIZE = 2000


def best_through_regulars(
    events: DataFrame, partners: int, min_shared: int
) -> DataFrame:
    """Return candidate pairs that include each event's top `partners` matches at or above `bar`.

    `events` has `target_id`, `size`, a sorted `regulars` array and the Jaccard threshold, `bar`.
    Only regulars count towards the overlap. A pair is found at its first shared regular, which
    allows prefix filtering: an event probes a regular's events only while enough of its regulars
    remain to reach the threshold.
    """

    def explode_regulars(df: DataFrame, is_probe: bool) -> DataFrame:
        exploded_df = df.select(
            "*", F.posexplode("regulars").alias("position", "regular")
        )
        remaining_count = F.size("regulars") - F.col("position")
        can_reach_threshold = (
            remaining_count / F.col("size") >= F.col("bar") if is_probe else F.lit(True)
        )
        return exploded_df.where(
            (remaining_count >= min_shared) & can_reach_threshold
        ).withColumn("searches", F.lit(is_probe))

    eligible_events = events.where(F.size("regulars") >= min_shared)
    # With identical regulars, only the smallest events can rank. Keep one extra for the self-match.
    candidate_events = top_n_per_group(
        eligible_events, "regulars", ["size", "target_id"], partners + 1
    ).drop("place")
    combined_df = write_scratch_table(
        explode_regulars(eligible_events, True).unionByName(
            explode_regulars(candidate_events, False)
        )
    )

    is_probe = F.col("searches")
    block_count_exprs = [
        F.ceil(F.count_if(side) / BLOCK_EVENTS) for side in (~is_probe, is_probe)
    ]
    block_counts = combined_df.groupBy("regular").agg(
        F.array(*block_count_exprs).alias("blocks")
    )
    own_block_count, other_block_count = (
        F.get("blocks", side.cast("int")) for side in (is_probe, ~is_probe)
    )
    block_id = F.pmod(F.xxhash64("target_id"), own_block_count)
    tile = F.when(is_probe, F.array(block_id, "other")).otherwise(
        F.array("other", block_id)
    )
    return (
        join_totals(
            combined_df, block_counts.where(F.array_min("blocks") > 0), "regular"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), other_block_count - 1)))
        .withColumn("tile", tile)
        .select("regular", "tile", "searches", "target_id", "size", "regulars", "bar")
        .groupBy("regular", "tile")
        .applyInArrow(
            lambda table: _find_top_matches_in_tile(table, partners, min_shared),
            "target_id string, other_id string, shared long, jaccard double",
        )
    )


def _find_top_matches_in_tile(
    tile: pa.Table, partners: int, min_shared: int
) -> pa.Table:
    probes = tile.filter(tile["searches"]).combine_chunks()
    candidates = (
        tile.filter(pc.invert(tile["searches"])).sort_by("target_id").combine_chunks()
    )
    shared_counts = _count_shared_regulars(probes["regulars"], candidates["regulars"])
    self_indices = (
        pc.index_in(probes["target_id"], candidates["target_id"])
        .fill_null(-1)
        .to_numpy()
    )
    shared_counts[self_indices >= 0, self_indices[self_indices >= 0]] = 0
    union_sizes = (
        probes["size"].to_numpy()[:, None]
        + candidates["size"].to_numpy()
        - shared_counts
    )
    jaccard = np.where(shared_counts >= min_shared, shared_counts / union_sizes, -1)

    thresholds = probes["bar"].to_numpy()
    if len(candidates) > partners:
        thresholds = np.maximum(
            thresholds, np.partition(jaccard, -partners, axis=1)[:, -partners]
        )
    rows, columns = np.nonzero(jaccard >= thresholds[:, None])
    order = np.lexsort(
        (columns, -shared_counts[rows, columns], -jaccard[rows, columns], rows)
    )
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < partners]
    rows = rows[top_indices]
    columns = columns[top_indices]
    return pa.table(
        {
            "target_id": probes["target_id"].take(rows),
            "other_id": candidates["target_id"].take(columns),
            "shared": shared_counts[rows, columns],
            "jaccard": jaccard[rows, columns],
        }
    )


def _count_shared_regulars(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    def build_incidence_matrix(
        attendee_lists: pa.ChunkedArray, regulars: np.ndarray
    ) -> np.ndarray:
        columns = (
            pc.index_in(pc.list_flatten(attendee_lists), pa.array(regulars))
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.repeat(
            np.arange(len(attendee_lists)),
            pc.list_value_length(attendee_lists).to_numpy(),
        )
        matrix = np.zeros((len(attendee_lists), len(regulars)), np.float32)
        matrix[rows[columns >= 0], columns[columns >= 0]] = 1
        return matrix

    common_regulars = np.intersect1d(
        pc.list_flatten(left).to_numpy(), pc.list_flatten(right).to_numpy()
    )
    shared_counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_regulars), _REGULARS_BATCH_SIZE):
        batch = common_regulars[start : start + _REGULARS_BATCH_SIZE]
        shared_counts += (
            build_incidence_matrix(left, batch) @ build_incidence_matrix(right, batch).T
        ).astype(np.int64)
    return shared_counts
