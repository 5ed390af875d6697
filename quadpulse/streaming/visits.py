"""Streaming sessionization: group each student's actions into visits, split by inactivity gaps.

Spark's session windows need a watermark to close, which would drop late actions. The stored
table serves as the state instead: each micro-batch is merged with the stored visits it may
affect, and superseded visits are deleted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadpulse.functions.actions import count_event_type, all_not_null
from quadpulse.functions.calendar import period_number
from quadpulse.schemas import LONG, STRING, build_schema
from quadpulse.sources.scratch import clear_scratch, write_scratch_table
from quadpulse.sources.upsert_table import DELETED
from quadpulse.streaming.live_table import UpdateModeTable
from quadpulse.vocabulary import VIEW_POST, VISIT_GAP_SECONDS


def aggregate_partial_visits(actions: DataFrame) -> DataFrame:
    """Pre-aggregate actions into one partial visit per student and 30-minute bucket.

    Actions in the same bucket always belong to the same visit, so they are combined before the
    shuffle, and even a very active account has at most 48 partial visits per day.
    """
    return (
        actions.groupBy("user_id", period_number(VISIT_GAP_SECONDS).alias("slot"))
        .agg(
            F.min("server_timestamp").alias("started_at"),
            F.max("server_timestamp").alias("ended_at"),
            F.count("*").alias("actions"),
            count_event_type(VIEW_POST).alias("post_views"),
        )
        .drop("slot")
    )


def merge_visits(stored_visits: DataFrame, partial_visits: DataFrame) -> DataFrame:
    """Return visits created or updated by `partial_visits`, and tombstones for superseded ones."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.try_subtract("started_at", previous_end) <= VISIT_GAP_SECONDS
    visit_start = F.max(F.when(F.col("opens"), F.col("started_at"))).over(user_window)
    visit_window = Window.partitionBy("user_id", "visit_start")
    merged_columns = {
        "ended_at": F.max("ended_at").over(visit_window),
        "actions": F.sum("actions").over(visit_window),
        "post_views": F.sum("post_views").over(visit_window),
        "changed": F.max("is_new").over(visit_window),
        DELETED: ~F.col("is_new") & (F.col("started_at") != F.col("visit_start")),
    }
    return (
        stored_visits.withColumn("is_new", F.lit(False))
        .unionByName(partial_visits.withColumn("is_new", F.lit(True)))
        .withColumn("opens", ~F.coalesce(is_within_gap, F.lit(False)))
        .withColumn("visit_start", visit_start)
        .withColumns(merged_columns)
        .where(F.col("changed") & (F.col("opens") | F.col(DELETED)))
    )


class Visits(UpdateModeTable):
    """Visits per student. A late action may extend a visit or merge two into one."""

    schema = build_schema(
        user_id=STRING, started_at=LONG, ended_at=LONG, actions=LONG, post_views=LONG
    )
    keys = ("user_id", "started_at")

    def updates(self, actions: DataFrame) -> DataFrame:
        valid_actions = actions.where(all_not_null("user_id", "server_timestamp"))
        return valid_actions.select("user_id", "server_timestamp", "event_type")

    def changes(self, batch: DataFrame) -> DataFrame:
        """Merge with stored visits. Prefiltering is safe as a key's `ended_at` never decreases."""
        cutoff = F.min(F.col("started_at").cast("double")) - VISIT_GAP_SECONDS
        user_cutoffs = batch.groupBy(F.col("user_id").alias("student")).agg(
            cutoff.alias("reach")
        )
        join_condition = (F.col("user_id") == F.col("student")) & (
            F.col("ended_at") >= F.col("reach")
        )
        candidates = self.table.read(
            lambda visits: visits.join(user_cutoffs, join_condition, "left_semi")
        )
        return merge_visits(candidates, batch)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with clear_scratch(self.spark):
            super()._store(
                write_scratch_table(aggregate_partial_visits(batch)), batch_id
            )
