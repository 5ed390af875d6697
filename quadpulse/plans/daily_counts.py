"""Incrementally maintained action counts by date, target and event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from quadpulse.functions.actions import all_not_null
from quadpulse.functions.calendar import day_to_date, day_number
from quadpulse.schemas import LONG, STRING, build_schema
from quadpulse.sources.scratch import clear_scratch, write_scratch_table
from quadpulse.sources.upsert_table import UpsertTable

KEYS = ["activity_date", "target_id", "event_type"]
SCHEMA = build_schema(
    activity_date=DateType(),
    target_id=STRING,
    event_type=STRING,
    actions=LONG,
    first_arrival=LONG,
    last_arrival=LONG,
)


class DailyCounts:
    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, f"{folder}/table", SCHEMA, KEYS)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, batch_df: DataFrame) -> None:
        """Merge new actions into the counts. Late-arriving actions update their activity date.

        The maximum `arrival_no` is committed with the counts as a high watermark. Rows at or
        below it are filtered out at the scan, so overlapping or redelivered batches are safe.
        """
        watermark = self._table.progress()
        if watermark is not None:
            batch_df = batch_df.where(F.col("arrival_no") > watermark)
        with clear_scratch(batch_df.sparkSession):
            new_counts = write_scratch_table(
                _aggregate_counts(_to_count_rows(batch_df))
            )
            bounds = new_counts.agg(
                F.max("last_arrival"), F.unix_date(F.min("activity_date"))
            )
            new_watermark, first_day = bounds.first()
            if new_watermark is None:
                return

            def filter_affected_rows(existing_df: DataFrame) -> DataFrame:
                recent = existing_df.where(
                    F.col("activity_date") >= day_to_date(F.lit(first_day))
                )
                return recent.join(new_counts, KEYS, "left_semi")

            self._table.apply(
                _aggregate_counts(
                    self._table.read(filter_affected_rows).unionByName(new_counts)
                ),
                new_watermark,
            )


def _to_count_rows(actions: DataFrame) -> DataFrame:
    with_date = actions.withColumn("activity_date", day_to_date(day_number()))
    return with_date.where(all_not_null("activity_date", "target_id")).select(
        "activity_date",
        "target_id",
        "event_type",
        F.lit(1).alias("actions"),
        F.col("arrival_no").alias("first_arrival"),
        F.col("arrival_no").alias("last_arrival"),
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEYS).agg(
        F.sum("actions").alias("actions"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
