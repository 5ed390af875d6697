"""Parse log lines into typed actions and record a rejection reason for invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from quadpulse.functions.json_values import (
    deduplicate_map_entries,
    parse_object_fields,
    parse_object_map,
    evaluate_once,
    with_parsed_json,
)
from quadpulse.schemas import (
    ACTION_SCHEMA,
    LOG_LINE_SCHEMA,
    LONG,
    PAYLOAD_SCHEMA,
    STRING,
    build_schema,
)

# Maps each payload key to its output column.
PAYLOAD_COLUMNS = {
    "e": "event_type",
    "id": "target_id",
    "t": "metric_value",
    "u": "user_id",
    "yr": "college_year",
}

_POSITION_COLUMNS = ("object_name", "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding the action columns, the `payload` string and a `reason`.

    `reason` explains why a line was rejected and is null for valid lines. The payload may be
    an object or a JSON-encoded string containing one. Line and payload are each parsed once.
    """
    text = F.col("line_text")
    line = F.col("line")
    fields = F.col("fields")
    payload = line["payload"]
    parsed = with_parsed_json(
        with_parsed_json(lines, "line", text, LOG_LINE_SCHEMA),
        "fields",
        payload,
        PAYLOAD_SCHEMA,
    )
    reason = (
        F.when(fields["e"].isNotNull(), F.lit(None))
        .when(text.isNull(), "corrupt")
        .when(text.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(line.isNull(), "bad_line")
        .when(payload.isNull(), "no_payload")
        .when(fields.isNull(), "bad_payload")
        .otherwise("no_event_type")
    )
    return parsed.select(
        *lines.columns,
        line["timestamp"].alias("server_timestamp"),
        *(fields[key].alias(column) for key, column in PAYLOAD_COLUMNS.items()),
        payload.alias("payload"),
        reason.alias("reason"),
    )


def select_decoded_actions(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the typed actions from valid lines, with their positions in the log."""
    valid = parsed.where(F.col("event_type").isNotNull())
    return valid.select(*_position(parsed), *ACTION_SCHEMA.names, *extra_columns)


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to decode, with their rejection reasons."""
    rejected = parsed.where(F.col("reason").isNotNull())
    return rejected.select(*_position(parsed), "reason", "line_text")


def profile_payloads(parsed: DataFrame) -> DataFrame:
    """Count lines by payload key and JSON type, flagging whether each pair matches the schema."""
    field = F.col("field")
    json_type = F.col("json_type")
    integer_fields = [f.name for f in PAYLOAD_SCHEMA if f.dataType == LONG]
    declared_type = F.when(field.isin(integer_fields), "integer").otherwise("string")
    is_expected = field.isin(PAYLOAD_SCHEMA.names) & (
        (json_type == declared_type) | (json_type == "null")
    )
    return (
        parsed.where(F.col("reason").isNull() | (F.col("reason") == "no_event_type"))
        .select("line_no", "payload", evaluate_once(_payload_values()).alias("fields"))
        .select(
            "line_no", "payload", F.inline(deduplicate_map_entries(F.col("fields")))
        )
        .groupBy(F.col("key").alias("field"), _json_type().alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .withColumn("expected", is_expected)
    )


def _payload_values() -> Column:
    """Parse the payload into a map of variant values.

    When an object is re-serialised, a number that overflows a double becomes the string
    "Infinity". Such payloads are parsed from the raw line instead.
    """
    parsed_line = parse_object_fields(
        F.col("line_text"), build_schema(payload=MapType(STRING, VariantType()))
    )
    overflow_payload = F.when(
        F.col("payload").contains('Infinity"'), parsed_line["payload"]
    )
    return F.coalesce(overflow_payload, parse_object_map(F.col("payload"), "variant"))


def _json_type() -> Column:
    """Infer the JSON type of `value`.

    A variant stores both 1.0 and 10**20 as decimals, so the raw text is used to distinguish them.
    """
    variant_type = F.schema_of_variant("value")
    raw_value = parse_object_map(F.col("payload"), "string")[F.col("key")]
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY") | raw_value.startswith("["), "array")
        .when(raw_value.startswith("{"), "object")
        .when(raw_value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("number")
    )


def _position(lines: DataFrame) -> list[str]:
    return [column for column in _POSITION_COLUMNS if column in lines.columns]
