"""Cluster groups of candidates into near-duplicate components without materializing the pairs.

Exact duplicates are first collapsed into one weighted node. Each group is partitioned into blocks
of bounded size and compared one tile (a pair of blocks) at a time, so even a skewed group with a
third of all rows is distributed across the cluster. Each tile emits one row per linked node: its
link count and the minimum node id reachable from it within that tile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.llm.arrays import union_components
from quadpulse.llm.tasks import Batches, map_groups
from quadpulse.operators.graphs import connected_components
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table

# Pairs as (left indices, right indices), in chunks of bounded size.
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
# Takes the row slices of two blocks and yields the linked pairs as block-relative indices.
Comparator = Callable[[slice, slice], Pairs]


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate by `fingerprint`, keeping the lowest `node` and adding a `copies` count."""
    value_cols = [name for name in df.columns if name != "fingerprint"]
    min_node_row = F.min_by(F.struct(*value_cols), "node").alias("lowest")
    deduped = df.groupBy("fingerprint").agg(min_node_row, F.count("*").alias("copies"))
    return deduped.select("fingerprint", "lowest.*", "copies")


def assign_block(num_blocks: Column) -> Column:
    """Hash-partition nodes evenly into `num_blocks` blocks."""
    return F.pmod(F.xxhash64("node"), num_blocks)


def link_in_groups(
    members: DataFrame,
    block: Column,
    partners: Column,
    comparer: Callable[[pa.RecordBatch], Comparator],
) -> DataFrame:
    """Compare the members of each `group` and return `links` and `root` for each linked `node`.

    `members` must have `node`, `copies` and any columns that `comparer` reads. Each member belongs
    to one `block` of its group, which is compared with the first `partners` blocks. Each link is
    weighted by the `copies` of the node at its other end.
    """
    partner = F.explode(F.sequence(F.lit(0).cast("long"), partners - 1))
    paired = members.select("*", block.alias("block"), partner.alias("partner"))
    tiles = paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )

    def link_tiles(batch: pa.RecordBatch, tile_slices: list[slice]) -> Batches:
        compare = comparer(batch)
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        block, low, high = (batch[name].to_numpy() for name in ("block", "low", "high"))
        links = np.zeros(len(batch), np.int64)
        min_nodes = nodes.copy()
        for tile in tile_slices:
            left = slice(
                tile.start, tile.start + np.count_nonzero(block[tile] == low[tile])
            )
            right = slice(
                tile.stop - np.count_nonzero(block[tile] == high[tile]), tile.stop
            )
            roots = np.arange(tile.stop - tile.start)
            for src, dst in compare(left, right):
                dst = dst + (right.start - tile.start)
                src, dst = src[src < dst], dst[src < dst]
                np.add.at(links[tile], src, copies[tile][dst])
                np.add.at(links[tile], dst, copies[tile][src])
                union_components(roots, src, dst)
            np.minimum.at(min_nodes[tile], roots, nodes[tile])
            min_nodes[tile] = min_nodes[tile][roots]
        yield pa.record_batch(
            {"node": nodes, "root": min_nodes, "links": links}
        ).filter(links > 0)

    schema = "node long, root long, links long"
    tile_links = map_groups(
        tiles, ["group", "low", "high"], ["block", "node"], link_tiles, schema
    )
    return merge_components(
        write_scratch_table(tile_links), F.sum("links").alias("links")
    )


def merge_components(components: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping components and return the minimum `root` and any aggregates per `node`.

    Each input component has one row per member, with its minimum node id as `root`. Only the edges
    between the roots of overlapping components go into the iterative connected components step.
    """
    nodes = components.groupBy("node").agg(F.min("root").alias("lowest"), *aggregates)
    edges = join_totals(components, nodes.select("node", "lowest"), "node").select(
        "root", "lowest"
    )
    roots = connected_components(edges).toDF("lowest", "root")
    merged = join_totals(nodes, roots, "lowest", how="left")
    return merged.withColumn("root", F.coalesce("root", "lowest")).drop("lowest")


def expand_duplicates(
    df: DataFrame, deduped: DataFrame, linked: DataFrame
) -> DataFrame:
    """Return each row's `node`, `n_links` (including exact duplicates) and component `root`."""
    components = deduped.join(linked, "node", "left").select(
        "fingerprint",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    expanded = join_totals(
        df.select("node", "fingerprint"), components, "fingerprint", how="left"
    )
    return expanded.select(
        "node",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
