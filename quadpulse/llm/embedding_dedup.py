"""Near-duplicate embedding detection using spherical k-means cells and blocked cosine similarity.

Each vector is assigned to the cell of its nearest centroid, its home cell. To catch similar pairs
that straddle a boundary, a vector also probes every cell whose boundary is nearby. The number of
probes grows with the number of cells, so cells are grouped into shards: a vector is shuffled to a
shard only once, and the individual cells to probe are computed within that shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.llm.arrays import sizes_to_offsets, to_list_array, iter_row_blocks
from quadpulse.llm.linking import (
    Comparator,
    Pairs,
    assign_block,
    collapse_duplicates,
    link_in_groups,
    expand_duplicates,
)
from quadpulse.llm.sides import materialize_with_metrics, uniform
from quadpulse.llm.tasks import sum_over_batches, make_arrow_udf
from quadpulse.llm.vectors import (
    as_matrix,
    inner_products,
    deduplicate_vectors,
    l2_normalize,
)
from quadpulse.sources.scratch import write_scratch_table

# Centroids are broadcast, so cap the total number of values in the centroid matrix.
MAX_CENTROID_VALUES = 1 << 24
# Default target number of vectors per cell, and the sample size per cell for fitting centroids.
CELL_ROWS, SAMPLE_PER_CELL = 512, 64
# Values per tile, clamped to between 2 and `_MAX_SHARD_CELLS` times `block_rows` vectors.
_TILE_VALUES, _MAX_SHARD_CELLS = 1 << 22, 64
# A tile's query vectors are upcast to float64 in chunks of about this many values.
_VALUES_PER_CHUNK = 1 << 18
# A matrix product is too imprecise to decide a cosine this close to the threshold.
_COSINE_TOLERANCE = 1e-12
# Similarities to two centroids are treated as tied if they differ by less than this.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _CellPartitioner:
    """Cells grouped into shards of `per_shard`, probed by vectors within `margin` of a boundary."""

    centroids: np.ndarray
    margin: float
    per_shard: int

    def points(self, embeddings: pa.Array) -> np.ndarray:
        return l2_normalize(as_matrix(embeddings, self.centroids.shape[1]))

    def visits(
        self,
        home_cells: np.ndarray,
        other_centroids: np.ndarray,
        cosine_gaps: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of which of `other_centroids` each vector probes.

        `cosine_gaps` is the similarity to the home centroid minus that to each other centroid.
        """
        centroid_distances = np.sqrt(
            2 + _COSINE_TOLERANCE - 2 * self.centroids[home_cells] @ other_centroids.T
        )
        return cosine_gaps <= self.margin * centroid_distances + _TIE_TOLERANCE

    def claims(
        self,
        cell: int,
        queries: np.ndarray,
        home_cells: np.ndarray,
        members: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the cross-cell pairs that `cell` is responsible for counting.

        `members` belong to `cell`, and `queries` come from other `home_cells`. A pair is assigned
        to whichever of its two home cells is nearer its midpoint, with ties going to the lower
        index. The other vector is then the one nearer the boundary, so it always probes that cell.
        """
        normals = (
            self.centroids[np.maximum(home_cells, cell)]
            - self.centroids[np.minimum(home_cells, cell)]
        )
        projections = normals @ members.T + (normals * queries).sum(
            axis=1, keepdims=True
        )
        query_idx, member_idx = np.nonzero(
            np.abs(projections - _TIE_TOLERANCE) < _COSINE_TOLERANCE
        )
        projections[query_idx, member_idx] = inner_products(
            normals, members, query_idx, member_idx
        )
        projections[query_idx, member_idx] += inner_products(
            normals, queries, query_idx, query_idx
        )
        return (projections > _TIE_TOLERANCE) == (cell > home_cells[:, None])


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    cells: int | None = None,
    reach: float = 1.0,
    iterations: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold`, and keep one per component.

    Returns one row per vector with `vec_id`, `n_links`, `component_id` (the lowest id in its
    connected component) and `kept`. In any linked pair, one vector is within half the pair's
    distance of the boundary between their cells. Vectors probe cells within `reach` times that
    bound, so a reach of 1 finds every link. A smaller value shuffles less data, but can miss a pair
    that crosses a boundary within `acos(reach)` of its normal (60 degrees at 0.5). Such pairs are
    more common in low dimensions.

    Null or zero vectors, and those with null or non-finite values, are never linked. Duplicate ids
    produce one row, and rows with a null id are dropped. Shorter vectors are zero-padded. Other
    columns are ignored, and empty input produces empty output.
    """
    hash_columns = (F.xxhash64(F.lit(seed), "embedding") for seed in range(2))
    unique_by_id = deduplicate_vectors(vectors).toDF("node", "embedding")
    items = write_scratch_table(
        unique_by_id.withColumn("fingerprint", F.struct(*hash_columns))
    )
    distinct_vectors, (count, width) = materialize_with_metrics(
        collapse_duplicates(items.where(F.col("embedding").isNotNull())),
        F.count("*"),
        F.max(F.size("embedding")),
    )
    width = width or 1
    cells = min(cells or math.ceil(count / CELL_ROWS), MAX_CENTROID_VALUES // width)
    sample = distinct_vectors.where(uniform("node") * count < SAMPLE_PER_CELL * cells)
    centroids = spherical_k_means(sample, cells, width, iterations)

    margin = reach * math.sqrt(2 - 2 * threshold) / 2
    tile_rows = min(
        max(_TILE_VALUES // width, 2 * block_rows), _MAX_SHARD_CELLS * block_rows
    )
    # Size shards so their home vectors fill about a third of a tile, or less to avoid idle cores.
    cells_per_tile = cells * tile_rows // (3 * count or 1)
    cells_per_core = math.ceil(
        cells / vectors.sparkSession.sparkContext.defaultParallelism
    )
    partitioner = _CellPartitioner(
        centroids, margin, max(1, min(cells_per_tile, cells_per_core, _MAX_SHARD_CELLS))
    )
    assigned = write_scratch_table(
        _assign_cells(distinct_vectors.drop("fingerprint"), partitioner)
    )
    linked = _link_in_cells(assigned, partitioner, threshold, block_rows, tile_rows)
    return expand_duplicates(items, distinct_vectors, linked).select(
        F.col("node").alias("vec_id"),
        "n_links",
        F.col("root").alias("component_id"),
        (F.col("node") == F.col("root")).alias("kept"),
    )


def spherical_k_means(
    sample: DataFrame, cells: int, width: int, iterations: int
) -> np.ndarray:
    """Fit unit centroids to valid embeddings with Lloyd's algorithm, choosing seeds by hash."""
    sample = write_scratch_table(sample.select("node", "embedding"))
    seeds = (
        sample.orderBy(F.xxhash64("node"), "node").limit(cells).toArrow()["embedding"]
    )
    centroids = l2_normalize(as_matrix(seeds.combine_chunks(), width))
    for _ in range(iterations):
        sums = sum_over_batches(
            sample, partial(_sums_by_cell, centroids), centroids.shape
        )
        # Round so that task completion order does not affect the cell assignments.
        sums = sums.round(9)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = l2_normalize(sums[non_empty])
    return centroids


def _sums_by_cell(centroids: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    points = l2_normalize(as_matrix(batch["embedding"], centroids.shape[1]))
    sums = np.zeros_like(centroids)
    for rows in iter_row_blocks(len(points), len(centroids)):
        np.add.at(sums, (points[rows] @ centroids.T).argmax(axis=1), points[rows])
    return sums


def _assign_cells(vectors: DataFrame, cells: _CellPartitioner) -> DataFrame:
    """Add each vector's `home` cell and the `shards` containing that cell or any cell it probes."""

    def assign_points(points: np.ndarray) -> pa.Array:
        cosines = points @ cells.centroids.T
        home_cells = cosines.argmax(axis=1).astype(np.int32)
        probe_mask = cells.visits(
            home_cells, cells.centroids, cosines.max(axis=1, keepdims=True) - cosines
        )
        probe_mask = np.logical_or.reduceat(
            probe_mask, np.arange(0, probe_mask.shape[1], cells.per_shard), axis=1
        )
        shards = to_list_array(
            np.nonzero(probe_mask)[1].astype(np.int32),
            sizes_to_offsets(probe_mask.sum(axis=1)),
        )
        return pa.StructArray.from_arrays([home_cells, shards], ["home", "shards"])

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        # Four matrices with one column per centroid are in memory at once.
        blocks = iter_row_blocks(len(embeddings), 4 * len(cells.centroids))
        return pa.concat_arrays(
            [assign_points(cells.points(embeddings[rows])) for rows in blocks]
        )

    assign_udf = make_arrow_udf(
        vectors.sparkSession, assign_batch, "struct<home:int, shards:array<int>>"
    )
    return vectors.withColumn("place", assign_udf("embedding")).select(
        *vectors.columns, "place.*"
    )


def _link_in_cells(
    assigned: DataFrame,
    cells: _CellPartitioner,
    threshold: float,
    block_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Link similar vectors within each shard, block by block.

    A shard's first blocks hold its home vectors. Replicas from other shards are compared only with
    those, not with each other. A home block takes up to half of a tile, and a replica block takes
    the rest. A shard that fits into one tile along with all its replicas is a single block.
    """
    members = assigned.withColumn("group", F.explode("shards")).drop("shards")
    in_home_shard = F.col("group") == F.floor(F.col("home") / cells.per_shard)
    home_count = F.count_if(in_home_shard)
    half_tile = F.lit(tile_rows // 2)
    fits_in_tile = F.count("*") <= tile_rows
    replica_capacity = tile_rows - F.least(home_count, half_tile)
    block_counts = members.groupBy("group").agg(
        F.when(fits_in_tile, 1).otherwise(F.ceil(home_count / half_tile)).alias("own"),
        F.when(fits_in_tile, 0)
        .otherwise(F.ceil(F.count_if(~in_home_shard) / replica_capacity))
        .alias("visiting"),
    )
    home_blocks = F.col("own")
    replica_blocks = F.col("visiting")
    in_home_block = in_home_shard | (replica_blocks == 0)
    return link_in_groups(
        # Safe to broadcast: there is at most one row per centroid.
        members.join(F.broadcast(block_counts.where(home_blocks > 0)), "group"),
        block=F.when(in_home_block, assign_block(home_blocks)).otherwise(
            home_blocks + assign_block(replica_blocks)
        ),
        partners=F.when(in_home_shard, home_blocks + replica_blocks).otherwise(
            home_blocks
        ),
        comparer=partial(_make_comparator, cells, threshold, block_rows),
    )


def _make_comparator(
    cells: _CellPartitioner, threshold: float, block_rows: int, batch: pa.RecordBatch
) -> Comparator:
    nodes, home_cells, shards = (
        batch[name].to_numpy() for name in ("node", "home", "group")
    )
    in_home_shard = home_cells // cells.per_shard == shards

    def iter_point_chunks(
        rows: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (chunk, cells.points(batch["embedding"].take(chunk)))
            for chunk in _iter_chunks(rows, size)
        )

    def iter_block_pairs(
        home_rows: np.ndarray, other_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the rows and points of each pair of a cell's member blocks and query blocks."""
        cell_ids = np.unique(home_cells[home_rows])
        blocks = [
            list(
                iter_point_chunks(home_rows[home_cells[home_rows] == cell], block_rows)
            )
            for cell in cell_ids
        ]
        centroids = cells.centroids[cell_ids]
        for rows, points in iter_point_chunks(
            other_rows, math.ceil(_VALUES_PER_CHUNK / centroids.shape[1])
        ):
            home_cosines = (points * cells.centroids[home_cells[rows]]).sum(
                axis=1, keepdims=True
            )
            probe_mask = cells.visits(
                home_cells[rows], centroids, home_cosines - points @ centroids.T
            )
            for cell_blocks, probes_cell in zip(blocks, probe_mask.T):
                for query_idx in _iter_chunks(np.flatnonzero(probes_cell), block_rows):
                    yield from (
                        (*block, rows[query_idx], points[query_idx])
                        for block in cell_blocks
                    )

    def find_matches(home_rows: np.ndarray, other_rows: np.ndarray) -> Pairs:
        for member_rows, members, query_rows, queries in iter_block_pairs(
            home_rows, other_rows
        ):
            is_candidate = _candidate_mask(queries, members, threshold)
            # A cell's members also probe it, which produces self-pairs and each member pair twice.
            _, self_query_idx, self_member_idx = np.intersect1d(
                query_rows, member_rows, return_indices=True
            )
            is_candidate[self_query_idx, self_member_idx] = False
            candidate_idx = np.flatnonzero(is_candidate.any(axis=1))
            if not len(candidate_idx):
                continue
            query_rows = query_rows[candidate_idx]
            queries = queries[candidate_idx]
            cell = home_cells[member_rows[0]]
            is_match = _match_mask(queries, members, threshold)
            cross_cell = home_cells[query_rows] != cell
            is_match[~cross_cell] &= (
                nodes[query_rows[~cross_cell], None] < nodes[member_rows]
            )
            is_match[cross_cell] &= cells.claims(
                cell, queries[cross_cell], home_cells[query_rows[cross_cell]], members
            )
            query_idx, member_idx = np.nonzero(is_match)
            yield member_rows[member_idx], query_rows[query_idx]

    def compare(left: slice, right: slice) -> Pairs:
        for home_side, query_side in (
            [(left, right)] if left == right else [(left, right), (right, left)]
        ):
            if in_home_shard[home_side].any():
                home_rows = home_side.start + np.flatnonzero(in_home_shard[home_side])
                for pair_rows in find_matches(
                    home_rows, np.arange(query_side.start, query_side.stop)
                ):
                    yield np.minimum(*pair_rows) - left.start, np.maximum(
                        *pair_rows
                    ) - right.start

    return compare


def _candidate_mask(
    queries: np.ndarray, members: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs that may match, allowing for worst-case float32 rounding error."""
    max_error = (queries.shape[1] + 2) * float(np.finfo(np.float32).eps)
    return (
        queries.astype(np.float32) @ members.astype(np.float32).T
        >= threshold - max_error
    )


def _match_mask(
    queries: np.ndarray, members: np.ndarray, threshold: float
) -> np.ndarray:
    cosines = queries @ members.T
    near_threshold = np.nonzero(np.abs(cosines - threshold) < _COSINE_TOLERANCE)
    cosines[near_threshold] = inner_products(queries, members, *near_threshold)
    return cosines >= threshold


def _iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))
