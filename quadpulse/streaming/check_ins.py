"""Live tables of check-ins."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import is_event_type, all_not_null
from quadpulse.functions.calendar import DAY, period_number
from quadpulse.schemas import LONG, STRING, build_schema
from quadpulse.streaming.live_table import AppendModeTable
from quadpulse.vocabulary import CHECK_IN, RSVP

# A check-in matches RSVPs made up to this many seconds before it.
MAX_RSVP_LEAD_SECONDS = 14 * DAY
# Salt buckets for the scans of each student and event. RSVPs are replicated to every bucket.
SCAN_SALT_BUCKETS = 4


def deduplicate_scans(
    actions: DataFrame, *extra_keys: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate check-in scans by event, student and `extra_keys`, keeping the `carry` columns.

    Streaming `dropDuplicates` has no map-side combine, so duplicates from a stuck scanner would
    all be shuffled to one task. Each Arrow batch is deduplicated first to limit that skew.
    """
    keys = [*extra_keys, "target_id", "user_id"]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("row", [np.arange(batch.num_rows)])
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    scans = actions.where(
        is_event_type(CHECK_IN) & all_not_null("target_id", "user_id")
    )
    projected = scans.select(*keys, *carry)
    return projected.mapInArrow(deduplicate_batches, projected.schema).dropDuplicates(
        keys
    )


class FirstCheckIns(AppendModeTable):
    """Check-ins deduplicated to one row per student and event."""

    schema = build_schema(
        target_id=STRING, user_id=STRING, arrival_no=LONG, server_timestamp=LONG
    )
    event_types = (CHECK_IN,)

    def new_rows(self, actions: DataFrame) -> DataFrame:
        return deduplicate_scans(actions, carry=["arrival_no", "server_timestamp"])


class RsvpMatches(AppendModeTable):
    """RSVPs joined to every check-in for the same student and event within the next 14 days."""

    schema = build_schema(
        rsvp_arrival=LONG,
        scan_arrival=LONG,
        target_id=STRING,
        user_id=STRING,
        lead_seconds=LONG,
    )
    event_types = (RSVP, CHECK_IN)

    def new_rows(self, actions: DataFrame) -> DataFrame:
        """Join on time buckets of MAX_RSVP_LEAD_SECONDS, replicating each RSVP to the next bucket."""

        def build_join_side(event_type: str, prefix: str) -> DataFrame:
            has_required_fields = all_not_null(
                "target_id", "user_id", "server_timestamp"
            )
            return actions.where(
                is_event_type(event_type) & has_required_fields
            ).select(
                "target_id",
                "user_id",
                period_number(MAX_RSVP_LEAD_SECONDS).alias("period"),
                F.col("arrival_no").alias(f"{prefix}_arrival"),
                F.col("server_timestamp").alias(f"{prefix}_time"),
            )

        salt = F.pmod(F.hash("scan_arrival"), F.lit(SCAN_SALT_BUCKETS))
        scans = build_join_side(CHECK_IN, "scan").withColumn("salt", salt)
        return (
            build_join_side(RSVP, "rsvp")
            .withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
            .withColumn("salt", F.explode(F.lit(list(range(SCAN_SALT_BUCKETS)))))
            .join(scans, ["target_id", "user_id", "period", "salt"])
            .withColumn("lead_seconds", F.try_subtract("scan_time", "rsvp_time"))
            .where(F.col("lead_seconds").between(0, MAX_RSVP_LEAD_SECONDS))
        )
