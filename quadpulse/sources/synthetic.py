"""Synthetic logs of any size, for smoke-testing a deployment or load-testing a cluster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadpulse import vocabulary as words
from quadpulse.functions.calendar import DAY
from quadpulse.sources import folders
from quadpulse.sources.segments import NAME_PREFIX, NAME_SUFFIX

# Expected number of actions of each event type, per 20 generated actions.
EVENT_TYPE_WEIGHTS = {
    words.VIEW_POST: 8,
    words.LIKE: 3,
    words.VIEW_COMMENTS: 1,
    words.POST_START: 1,
    words.VIEW_EVENT: 4,
    words.RSVP: 2,
    words.CHECK_IN: 1,
}


def generate_log_lines(
    spark: SparkSession, num_lines: int, now: int, days: int = 7
) -> DataFrame:
    """Generate log lines (`line_no`, `line_text`) covering the `days` days before `now`.

    Every value is derived from a hash of the line number, so the output is deterministic across
    clusters and retries.
    """

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(max(num_buckets, 1)))

    def value_at(values: list[str], index: Column) -> Column:
        return F.get(F.lit(values), F.pmod(index, F.lit(len(values))).cast("int"))

    def synthetic_id(entity: str, index: Column) -> Column:
        return F.md5(F.concat(F.lit(entity), index.cast("string")))

    types = [name for name, weight in EVENT_TYPE_WEIGHTS.items() for _ in range(weight)]
    event_type = value_at(types, hash_bucket("type", len(types)))
    user = hash_bucket("user", num_lines // 50)
    target_id = F.when(
        event_type.isin(*words.ACTION_FAMILIES["events"]),
        synthetic_id("event", hash_bucket("event", num_lines // 500)),
    ).otherwise(synthetic_id("post", hash_bucket("post", num_lines // 100)))
    payload = F.struct(
        event_type.alias("e"),
        target_id.alias("id"),
        synthetic_id("user", user).alias("u"),
        value_at(list(words.CLASS_YEARS), user).alias("yr"),
    )
    timestamp = now - 1 - hash_bucket("age", days * DAY)
    line = F.struct(timestamp.alias("timestamp"), F.to_json(payload).alias("payload"))
    return spark.range(1, num_lines + 1).select(
        F.col("id").alias("line_no"), F.to_json(line).alias("line_text")
    )


def write_segments(lines: DataFrame, folder: str, epoch: int) -> None:
    """Write lines to a new folder as gzip segments named with `epoch`, one per partition."""
    spark = lines.sparkSession
    lines.select("line_text").write.text(folder, compression="gzip")
    part_files = [
        name for name in folders.list_names(spark, folder) if name.startswith("part-")
    ]
    for index, part_file in enumerate(part_files):
        segment_name = f"{NAME_PREFIX}{epoch}_{index:05d}.log{NAME_SUFFIX}"
        folders.rename(spark, f"{folder}/{part_file}", f"{folder}/{segment_name}")
