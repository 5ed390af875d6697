"""Iterative algorithms on the attendance and like graphs.

Adjacency lists are never collected. Each iteration uses aggregations with map-side combines and
joins whose skewed keys adaptive query execution can split.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.operators.ranking import with_places
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import IterationState, write_scratch_table

# PageRank runs this many iterations as one job, which shuffles the edges once for all of them.
CHECKPOINT_INTERVAL = 5


def find_communities(attendances: DataFrame) -> DataFrame:
    """Find connected components of students who share events, labelled by minimum user id.

    Each event is represented by its minimum attendee id, the anchor. Iteration runs on the edges
    that students form between anchors, which is much smaller than the full attendance graph.
    """
    edges = write_scratch_table(attendances)
    anchors = edges.groupBy("target_id").agg(F.min("user_id").alias("anchor"))
    user_anchors = write_scratch_table(
        join_totals(edges, anchors, "target_id").drop("target_id")
    )
    students = user_anchors.groupBy("user_id").agg(
        F.min("anchor").alias("home"),
        F.count_if(F.col("anchor") == F.col("user_id")).alias("events"),
    )
    anchor_edges = join_totals(user_anchors, students, "user_id").select(
        "anchor", "home"
    )
    roots = connected_components(anchor_edges).toDF("home", "root")
    members = write_scratch_table(
        students.join(roots, "home", "left").select(
            "user_id", F.coalesce("root", "home").alias("community_id"), "events"
        )
    )
    community_sizes = members.groupBy("community_id").agg(
        F.count("*").alias("community_users"), F.sum("events").alias("community_events")
    )
    return join_totals(members.drop("events"), community_sizes, "community_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), so a path graph converges in a logarithmic number of iterations.
    """
    source, target = map(F.col, edges.columns)
    oriented_edges = edges.select(
        F.greatest(source, target).alias("node"), F.least(source, target).alias("root")
    )
    checksum = F.bit_xor(F.xxhash64("node", "root"))
    return _iterate_until_converged(
        _clean_edges(oriented_edges), lambda df: _small_star(_large_star(df)), checksum
    )


def bipartite_core(
    attendances: DataFrame, min_events: int = 3, min_users: int = 5
) -> DataFrame:
    """Find the largest subgraph in which every student and event meets its minimum degree.

    Nodes below their threshold are pruned iteratively until all remaining nodes qualify.
    """

    def prune_low_degree_nodes(edges: DataFrame) -> DataFrame:
        for id_column, min_degree in (
            ("user_id", min_events),
            ("target_id", min_users),
        ):
            low_degree_nodes = (
                edges.groupBy(id_column).count().where(F.col("count") < min_degree)
            )
            edges = join_totals(edges, low_degree_nodes, id_column, how="left_anti")
        return edges

    all_edges = write_scratch_table(attendances)
    core_edges = _iterate_until_converged(
        prune_low_degree_nodes(all_edges), prune_low_degree_nodes, F.count("*")
    )
    flagged_edges = all_edges.withColumn("in_core", F.lit(False)).unionByName(
        core_edges.withColumn("in_core", F.lit(True))
    )
    return (
        flagged_edges.withColumnsRenamed({"user_id": "user", "target_id": "event"})
        .unpivot("in_core", ["user", "event"], "kind", "member_id")
        .groupBy("kind", "member_id")
        .agg(
            F.count_if("in_core").alias("core_degree"),
            F.count_if(~F.col("in_core")).alias("full_degree"),
        )
        .where(F.col("core_degree") > 0)
    )


def pagerank(
    graph: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over edges of `source`, `target` and `weight`, scaled to a mean of 1.

    Users are indexed first so that the iterations shuffle integers instead of user ids.
    """
    edges = write_scratch_table(graph)
    is_source = F.col("end") == "source"
    users = (
        edges.unpivot("weight", ["source", "target"], "end", "user_id")
        .groupBy("user_id")
        .agg(
            F.count_if(~is_source).alias("likers"),
            F.sum(F.when(is_source, F.col("weight"))).alias("given"),
        )
        .transform(with_places, ["user_id"])
        .withColumnRenamed("place", "node")
    )
    transitions = write_scratch_table(_transition_weights(edges, users))
    contribution_sum = F.sum(F.col("share") * F.col("influence"))

    def propagate_ranks(contributions: DataFrame) -> DataFrame:
        by_receiver = contributions.groupBy(F.col("receiver").alias("node"))
        return by_receiver.agg(
            (1 - damping + damping * contribution_sum).alias("influence")
        )

    ranks = propagate_ranks(transitions.withColumn("influence", F.lit(1.0)))
    state = IterationState()
    for iteration in range(1, iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            ranks = state.advance(ranks)
        ranks = propagate_ranks(join_totals(transitions, ranks, "node"))
    return users.join(ranks, "node").select("user_id", "likers", "influence")


def _transition_weights(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the `share` of each `node`'s rank that goes to each `receiver`.

    Dangling nodes (no outgoing edges) distribute their rank evenly across all users. Virtual
    node 0 holds their mean rank and redistributes it, avoiding a global sum in each iteration.
    """
    user_count, source_count = users.agg(F.count("*"), F.count("given")).first()
    virtual_node = F.lit(0)
    sources = users.select(F.col("user_id").alias("source"), "node", "given")
    targets = users.select("user_id", "node", F.isnull("given"))
    transitions = (
        edges.join(sources, "source")
        .join(targets.toDF("target", "receiver", "spreads"), "target")
        .select(
            "node",
            "receiver",
            (F.col("weight") / F.col("given")).alias("share"),
            "spreads",
        )
    )
    virtual_in_edges = (
        transitions.where("spreads")
        .groupBy("node")
        .agg((F.sum("share") / max(user_count - source_count, 1)).alias("share"))
        .select("node", virtual_node, "share")
    )
    all_nodes = users.sparkSession.range(user_count + 1)
    virtual_out_edges = all_nodes.select(
        virtual_node, "id", F.lit(1 - source_count / max(user_count, 1))
    )
    return transitions.drop("spreads").union(virtual_in_edges).union(virtual_out_edges)


def _iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], convergence_metric: Column
) -> DataFrame:
    state = IterationState(convergence_metric)
    df, previous_metric = state.advance(df), None
    while state.figure != previous_metric:
        previous_metric = state.figure
        df = state.advance(step(df))
    return df


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("root")).distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined_df = join_totals(edges, min_roots, "root", how="left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_totals(edges, _get_min_roots(edges), "node")
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
