"""Similarity joins for events and posts, using the Jaccard index of their sets of students.

Both joins are exact. They compare only targets that share a student, and each has its own
strategy to keep a highly active student from causing an all-pairs comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.operators import skew
from quadpulse.operators.ranking import top_n_per_group
from quadpulse.operators.regulars import best_through_regulars
from quadpulse.sources.scratch import write_scratch_table

# Students with more events than this are "regulars". Affects performance only, not results.
REGULAR_EVENTS = 128


def find_similar_audiences(
    pairs: DataFrame, partners: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each target's top `partners` matches from distinct (`target_id`, `user_id`) pairs.

    Candidate pairs are generated from non-regular students, and the top candidates set a
    similarity lower bound per event. Regulars are excluded from that self-join. They are searched
    only for events that could reach the bound through regulars alone, keeping only the top matches.
    """
    staged_pairs = write_scratch_table(pairs)
    regulars = (
        staged_pairs.groupBy("user_id").count().where(F.col("count") > REGULAR_EVENTS)
    )
    indexed_regulars = regulars.orderBy("count").withColumn(
        "regular", F.monotonically_increasing_id()
    )
    tagged_pairs = staged_pairs.join(
        write_scratch_table(indexed_regulars.drop("count")), "user_id", "left"
    )
    events = write_scratch_table(
        tagged_pairs.groupBy("target_id").agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list("regular")).alias("regulars"),
        )
    )

    def select_top_matches(scored_pairs: DataFrame) -> DataFrame:
        order = [F.desc("jaccard"), F.desc("shared"), "other_id"]
        ranked = top_n_per_group(scored_pairs, "target_id", order, partners)
        return ranked.select("target_id", "place", "other_id", "shared", "jaccard")

    total_shared = F.col("shared") + F.size(
        F.array_intersect("regulars", "other_regulars")
    )
    initial_matches = write_scratch_table(
        _count_shared_students(
            tagged_pairs.where(F.col("regular").isNull()).drop("regular")
        )
        .join(events.toDF("other_id", "other_size", "other_regulars"), "other_id")
        .join(events, "target_id")
        .withColumn("shared", total_shared)
        .where(F.col("shared") >= min_shared)
        .withColumn("jaccard", _jaccard())
        .transform(select_top_matches)
    )
    lower_bounds = initial_matches.where(F.col("place") == partners).selectExpr(
        "target_id", "jaccard AS bar"
    )
    events_with_bounds = events.join(lower_bounds, "target_id", "left").fillna(
        {"bar": 0.0}
    )
    # The search undercounts pairs that also share non-regular students. Such a pair is either in
    # `initial_matches` with its full count, or outranked by enough pairs that are.
    return select_top_matches(
        best_through_regulars(events_with_bounds, partners, min_shared)
        .unionByName(initial_matches.drop("place"))
        .groupBy("target_id", "other_id")
        .agg(F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard"))
    )


def find_similar_posts(
    likes: DataFrame, threshold: Fraction = Fraction(2, 5), min_likers: int = 3
) -> DataFrame:
    """Find all pairs of posts whose likers have a Jaccard index of at least `threshold`.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008): with each post's likers sorted by ascending like count, similar posts
    must share a liker in their prefixes. Only prefixes generate candidates, which are then
    verified against all likers. A user who likes everything sorts last and generates none.
    """
    likers = write_scratch_table(_rank_likers(write_scratch_table(likes), min_likers))
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.col("size")
    other_size = F.col("other_size")
    remaining = F.col("likers_left")

    def meets_threshold(overlap: Column, size_sum: Column) -> Column:
        return overlap * (numerator + denominator) >= size_sum * numerator

    index_prefixes = likers.where(meets_threshold(remaining, 2 * size))
    probe_prefixes = likers.where(remaining * denominator >= size * numerator).toDF(
        "user_id", "other_id", "other_size", "other_left"
    )
    has_lower_id = F.col("target_id") < F.col("other_id")
    candidates = (
        index_prefixes.join(probe_prefixes, "user_id")
        .where((size < other_size) | ((size == other_size) & has_lower_id))
        .where(meets_threshold(F.least(remaining, "other_left"), size + other_size))
        .select("target_id", "other_id", "other_size")
        .distinct()
    )
    other_likers = likers.select("user_id", F.col("target_id").alias("other_id"))
    return (
        candidates.join(likers, "target_id")
        .join(other_likers, ["other_id", "user_id"], "left_semi")
        .groupBy("target_id", "other_id", "size", "other_size")
        .agg(F.count("*").alias("shared"))
        .where(meets_threshold(F.col("shared"), size + other_size))
        .select(
            F.least("target_id", "other_id").alias("post_a"),
            F.greatest("target_id", "other_id").alias("post_b"),
            "shared",
            _jaccard().alias("jaccard"),
        )
    )


def _jaccard() -> Column:
    return F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))


def _count_shared_students(pairs: DataFrame) -> DataFrame:
    """Count `shared` students once per (`target_id`, `other_id`) pair and emit both directions."""
    reversed_pair = F.struct(
        F.col("other_id").alias("target_id"), F.col("target_id").alias("other_id")
    )
    return (
        pairs.join(pairs.withColumnRenamed("target_id", "other_id"), "user_id")
        .where(F.col("target_id") < F.col("other_id"))
        .groupBy("target_id", "other_id")
        .agg(F.count("*").alias("shared"))
        .select(
            F.inline(F.array(F.struct("target_id", "other_id"), reversed_pair)),
            "shared",
        )
    )


def _rank_likers(likes: DataFrame, min_likers: int) -> DataFrame:
    """Rank each post's likers, returning `user_id`, `target_id`, `size` and `likers_left`.

    `likers_left` counts the current liker and all later ones. Users with a single like count
    towards a post's `size`, but are then dropped because no other post can share them.
    """
    user_like_counts = likes.groupBy("user_id").agg(F.count("*").alias("liked"))
    likes_with_counts = skew.join_totals(likes, user_like_counts, "user_id").withColumn(
        "tie", F.xxhash64("user_id")
    )
    likers_left = (F.col("size") - F.col("position") + 1).alias("likers_left")
    return (
        skew.split_hot_groups(
            write_scratch_table(likes_with_counts), ["target_id"], ["liked", "tie"]
        )
        .measure(position=skew.position(), size=skew.group_size())
        .rows.where((F.col("size") >= min_likers) & (F.col("liked") > 1))
        .select("user_id", "target_id", "size", likers_left)
    )
