"""Flatten the nested dashboard document to one row per value, to compare or query it by path."""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from quadpulse.functions.json_values import parse_object_fields, evaluate_once
from quadpulse.layout import FAMILIES, TOP_POST, entry_schema
from quadpulse.schemas import DOUBLE, STRING, build_schema
from quadpulse.sources.tables import create_local_df

VALUES_SCHEMA = build_schema(
    path=STRING, json_type=STRING, text_value=STRING, number_value=DOUBLE
)

_ENTRY_SCHEMA = build_schema(
    **{f.name: f.dataType for family in FAMILIES for f in entry_schema(family)}
)


def flatten(lines: DataFrame) -> DataFrame:
    """Return one row per string, number, null, empty array and empty object in a document.

    Paths consist of keys and zero-based array indices, e.g. /weekly/events/0/attendee_user_ids/3.
    """
    # The document skeleton is only a few lines, so parse it on the driver. Replacing each
    # section's entries with a `true` placeholder keeps it valid JSON.
    skeleton_lines = lines.where("place IS NULL OR place = 1").select(
        "line_no", F.when(F.col("place").isNull(), F.col("line_text")).otherwise("true")
    )
    skeleton = json.loads("".join(text for _, text in sorted(skeleton_lines.collect())))

    section = F.col("section")
    text = F.ltrim("line_text", F.lit(","))
    index = F.when(section != TOP_POST.name, F.col("place") - 1)
    entries = lines.where(section.isNotNull()).select(
        F.concat_ws("/", F.lit(""), F.translate(section, ".", "/"), index).alias(
            "entry_path"
        ),
        evaluate_once(F.json_object_keys(text)).alias("keys"),
        evaluate_once(parse_object_fields(text, _ENTRY_SCHEMA)).alias("entry"),
    )
    exploded = entries.select(
        "entry_path", F.inline(F.concat(*map(_flatten_entry_field, _ENTRY_SCHEMA)))
    )
    entry_values = exploded.withColumn(
        "path", F.concat_ws("/", "entry_path", "path")
    ).select(VALUES_SCHEMA.names)
    return entry_values.union(
        create_local_df(lines.sparkSession, _flatten_json(skeleton), VALUES_SCHEMA)
    )


def _flatten_json(value, path: str = "") -> Iterator[tuple]:
    if isinstance(value, dict) and value:
        for key, child in value.items():
            yield from _flatten_json(child, f"{path}/{key}")
    elif isinstance(value, str):
        yield path, "string", value, None
    elif not value:
        yield path, {dict: "object", list: "array"}.get(type(value), "null"), None, None


def _flatten_entry_field(field: StructField) -> Column:
    """Flatten an entry field to an array of value structs, which is empty if the field is absent."""
    name = F.lit(field.name)
    value = F.col("entry")[field.name]
    if isinstance(field.dataType, ArrayType):
        items = F.transform(
            value, lambda x, i: _value_struct(F.concat_ws("/", name, i), "string", x)
        )
        rows = F.when(F.size(value) > 0, items).otherwise(
            F.array(_value_struct(name, "array", value))
        )
    else:
        rows = F.array(
            _value_struct(
                name, "string" if field.dataType == STRING else "number", value
            )
        )
    return F.when(F.array_contains("keys", field.name), rows).otherwise(F.array())


def _value_struct(path: Column, json_type: str, value: Column) -> Column:
    return F.struct(
        path.alias("path"),
        F.when(value.isNull(), "null").otherwise(json_type).alias("json_type"),
        (value if json_type == "string" else F.lit(None))
        .cast(STRING)
        .alias("text_value"),
        (value if json_type == "number" else F.lit(None))
        .cast(DOUBLE)
        .alias("number_value"),
    )
