"""Preserve the extra top-level fields that some log writers emit as columns of a single table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadpulse.functions.actions import total
from quadpulse.functions.json_values import (
    deduplicate_map_entries,
    parse_object_map,
    evaluate_once,
)
from quadpulse.schemas import ACTION_SCHEMA, LOG_LINE_SCHEMA, STRING, build_schema
from quadpulse.sources.tables import create_local_df

EXTRA_FIELDS_COLUMN = "extra_fields"

# Spark can't write a table this wide, so fail the job if a writer emits an unbounded set of keys.
COLUMN_COUNT_LIMIT = 100_000


def with_extra_fields(parsed_df: DataFrame) -> DataFrame:
    """Add a string map of each line's top-level fields that are not in the decoding schemas."""
    known_keys = [*LOG_LINE_SCHEMA.names, *ACTION_SCHEMA.names]
    extra_entries = F.filter(
        deduplicate_map_entries(F.col(EXTRA_FIELDS_COLUMN)),
        lambda entry: ~entry["key"].isin(known_keys),
    )
    fields_df = parsed_df.withColumn(
        EXTRA_FIELDS_COLUMN,
        evaluate_once(parse_object_map(F.col("line_text"), "string")),
    )
    return fields_df.withColumn(EXTRA_FIELDS_COLUMN, F.map_from_entries(extra_entries))


def expand_extra_fields(df: DataFrame) -> DataFrame:
    """Flatten the extra fields map into one string column per key."""
    keys_df = df.select(
        F.explode(F.map_keys(EXTRA_FIELDS_COLUMN)).alias("key")
    ).distinct()
    keys = sorted(row.key for row in keys_df.take(COLUMN_COUNT_LIMIT))
    if len(keys) == COLUMN_COUNT_LIMIT:
        raise ValueError(
            f"the lines have {COLUMN_COUNT_LIMIT} or more different top-level keys"
        )
    column_names = _unique_column_names(keys, taken=df.columns)
    extra_columns = [
        F.col(EXTRA_FIELDS_COLUMN)[key].alias(column_names[key], metadata={"key": key})
        for key in keys
    ]
    return df.select(
        *(name for name in df.columns if name != EXTRA_FIELDS_COLUMN), *extra_columns
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Profile the completeness of each standard column and each key in the extra fields map."""
    standard_entries = F.array(
        *(
            F.struct(
                F.lit(name).alias("key"), F.col(name).cast("string").alias("value")
            )
            for name in ACTION_SCHEMA.names
        )
    )
    unpivoted_df = df.select(
        "object_name",
        F.inline(F.concat(standard_entries, F.map_entries(EXTRA_FIELDS_COLUMN))),
    )
    standard_keys_df = create_local_df(
        df.sparkSession, zip(ACTION_SCHEMA.names), build_schema(key=STRING)
    )
    value_stats = (
        unpivoted_df.unionByName(standard_keys_df, allowMissingColumns=True)
        .groupBy("key", "value")
        .agg(F.count("value").alias("rows"))
        .groupBy("key")
        .agg(
            total("rows").alias("filled_rows"),
            F.count("value").alias("distinct_values"),
        )
    )
    segment_counts = (
        unpivoted_df.where(F.col("value").isNotNull())
        .groupBy("key")
        .agg(F.count_distinct("object_name").alias("segments"))
    )
    return value_stats.join(segment_counts, "key", "left").select(
        F.col("key").alias("column_name"),
        (~F.col("key").isin(ACTION_SCHEMA.names)).alias("extra"),
        "filled_rows",
        (df.count() - F.col("filled_rows")).alias("null_rows"),
        F.coalesce("segments", F.lit(0)).alias("segments"),
        "distinct_values",
    )


def _unique_column_names(keys: list[str], taken: list[str]) -> dict[str, str]:
    """Resolve column name collisions with a numeric suffix, ignoring case as Spark does."""
    used_names = {name.lower() for name in taken} | {""}
    column_names = {}
    for key in keys:
        name, suffix = key, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{key}_{suffix}"
        used_names.add(name.lower())
        column_names[key] = name
    return column_names
