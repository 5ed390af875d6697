"""Recommend events by audience overlap (item-based nearest neighbours)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import is_event_type, all_not_null
from quadpulse.operators.ranking import top_n_per_group, with_places
from quadpulse.operators.similarity import find_similar_audiences
from quadpulse.operators.skew import join_totals
from quadpulse.sources.scratch import write_scratch_table
from quadpulse.vocabulary import CHECK_IN

# Number of nearest neighbours kept per event.
NUM_NEIGHBOURS = 30
# Score multiplier for events that took place before the student's latest attendance.
PAST_EVENT_WEIGHT = 0.1

_RANKS_PER_CHUNK = 1000


def first_check_ins(actions: DataFrame) -> DataFrame:
    """Deduplicate check-ins by `user_id` and `target_id`, keeping the earliest `arrival_no`."""
    return (
        actions.where(is_event_type(CHECK_IN) & all_not_null("user_id", "target_id"))
        .groupBy("user_id", "target_id")
        .agg(F.min("arrival_no").alias("arrival_no"))
    )


def hold_out_latest(attendances: DataFrame, min_attendances: int = 3) -> DataFrame:
    """Drop the latest attendance of students with at least `min_attendances`, for evaluation."""
    is_latest = F.col("arrival_no") == F.col("latest")
    is_held_out = is_latest & (F.col("attended") >= min_attendances)
    joined = join_totals(attendances, _student_attendance_stats(attendances), "user_id")
    return joined.where(~is_held_out).select(*attendances.columns)


def recommend_events(attendances: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` events each student hasn't attended, with `place` and `score`.

    The score sums an event's similarity to the events the student attended. If those have too
    few neighbours, the list is padded with popular events scored 0.
    """
    history = write_scratch_table(attendances)
    students = _student_attendance_stats(history)
    popularity = history.groupBy("target_id").agg(
        F.count("*").alias("attendees"), F.avg("arrival_no").alias("held_at")
    )
    ranked = with_places(popularity, [F.desc("attendees"), "target_id"])
    events = ranked.select("target_id", "held_at", F.col("place").alias("popular_rank"))

    neighbours = find_similar_audiences(
        history.drop("arrival_no"), NUM_NEIGHBOURS, min_shared=1
    ).join(events.withColumnRenamed("target_id", "other_id"), "other_id")
    recency_weight = F.when(F.col("held_at") > F.col("latest"), 1.0).otherwise(
        PAST_EVENT_WEIGHT
    )
    similar_events = (
        join_totals(history, students, "user_id")
        .join(neighbours, "target_id")
        .withColumns(
            {"target_id": F.col("other_id"), "score": F.col("jaccard") * recency_weight}
        )
    )
    columns = ["user_id", "target_id", "score", "popular_rank"]
    candidates = (
        similar_events.select(columns)
        .union(_popular_event_candidates(students, events, count).select(columns))
        .unionByName(history, allowMissingColumns=True)
        .groupBy("user_id", "target_id")
        .agg(
            # Round so that equal scores tie regardless of floating-point summation order.
            F.round(F.sum("score"), 12).alias("score"),
            F.min("popular_rank").alias("popular_rank"),
            F.count("arrival_no").alias("own"),
        )
        .where(F.col("own") == 0)
    )
    top_events = top_n_per_group(
        candidates, "user_id", [F.desc("score"), "popular_rank"], count
    )
    return top_events.select("user_id", "place", "target_id", "score")


def _student_attendance_stats(attendances: DataFrame) -> DataFrame:
    return attendances.groupBy("user_id").agg(
        F.count("*").alias("attended"), F.max("arrival_no").alias("latest")
    )


def _popular_event_candidates(
    students: DataFrame, events: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular events per student to include `count` unattended ones.

    Ranks are generated in chunks to bound the array size per row.
    """
    max_rank = F.col("attended") + count
    start = F.col("start")
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK))
    chunk = F.sequence(start, F.least(start + (_RANKS_PER_CHUNK - 1), max_rank))
    return (
        students.withColumn("start", F.explode(chunk_starts))
        .select(
            "user_id", F.explode(chunk).alias("popular_rank"), F.lit(0.0).alias("score")
        )
        .join(events, "popular_rank")
    )
