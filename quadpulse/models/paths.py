"""Model visits as a Markov chain over action types, using observed transition frequencies.

Clients can send any string as a type, so the state space is unbounded and transitions are kept in
a DataFrame. Each iteration self-joins the transitions, doubling the number of steps they cover.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import total
from quadpulse.operators.sequences import build_action_pairs
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import IterationState, write_scratch_table
from quadpulse.vocabulary import RSVP

TOLERANCE = 1e-13


def goal_probability(actions: DataFrame, goal: str = RSVP) -> DataFrame:
    """Return each action type's `actions` count and `probability` of the visit reaching `goal`."""
    src = F.col("from_type")
    dst = F.col("to_type")
    count = F.col("count")
    pair_counts = write_scratch_table(
        build_action_pairs(actions).groupBy(src, dst).count()
    )
    type_stats = pair_counts.groupBy(src).agg(
        F.sum(count).alias("actions"),
        total(F.when(src == dst, count)).alias("repeats"),
        F.count_if(src != dst).alias("ways_on"),
    )
    # Self-loops only delay leaving a state, so exclude them from the transition probabilities.
    transition_prob = (count / (F.col("actions") - F.col("repeats"))).alias("chance")
    outgoing = join_totals(pair_counts, type_stats, "from_type").where(
        (src != dst) & (src != goal)
    )
    out_degrees = type_stats.select(src.alias("to_type"), "ways_on")
    transitions = join_totals(
        outgoing.select(src, dst, transition_prob), out_degrees, "to_type"
    )

    # Bypass states with out-degree <= 1 first. This adds no transitions and keeps the graph sparse.
    transitions = _propagate_transitions(
        transitions, (dst != goal) & (F.col("ways_on") <= 1)
    )
    goal_transitions = _propagate_transitions(transitions, dst != goal).where(
        dst == goal
    )
    probability = F.when(src == goal, 1.0).otherwise(
        F.least(F.zeroifnull("chance"), F.lit(1.0))
    )
    return type_stats.join(goal_transitions, "from_type", "left").select(
        src.alias("event_type"), "actions", probability.alias("probability")
    )


def _propagate_transitions(transitions: DataFrame, should_extend: Column) -> DataFrame:
    """Extend transitions matching `should_extend` until their total probability is negligible.

    This converges because every visit eventually ends.
    """
    state = IterationState(total(F.when(should_extend, F.col("chance"))))
    transitions = state.advance(transitions)
    while state.figure > TOLERANCE:
        first_hops = transitions.where(should_extend).selectExpr(
            "from_type", "to_type AS via", "chance AS so_far"
        )
        two_hop_paths = first_hops.join(
            transitions.withColumnRenamed("from_type", "via"), "via"
        )
        transitions = state.advance(
            two_hop_paths.withColumn("chance", F.col("so_far") * F.col("chance"))
            .select(transitions.columns)
            .union(transitions.where(~should_extend))
            .groupBy("from_type", "to_type", "ways_on")
            .agg(F.sum("chance").alias("chance"))
        )
    return transitions
