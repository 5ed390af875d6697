"""Strict JSON parsing on top of Spark's parsers.

Spark stops after the first value and ignores trailing content, so two concatenated lines would
parse as one record. To detect this, the text is parsed as the first element of an array whose
second element is a checksum of the text. The text is exactly one JSON value only if the parser
finds that checksum, and nothing else, after the first element.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from quadpulse.schemas import DOUBLE, LONG, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# The variant types accepted for each column type.
_VARIANT_TYPES = {STRING: "STRING", LONG: "BIGINT", DOUBLE: "BIGINT|DECIMAL|DOUBLE"}


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, in the projection that selects it.

    Predicate pushdown inlines a projected expression into each filter, which would repeat the
    parsing. Catalyst does not inline an expression that depends on the partition id.
    """
    return F.when(F.spark_partition_id() >= 0, expr)


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse the text into a struct column, which is null unless it is exactly one JSON object.

    A bigint field is null unless its value is a JSON integer. A string field holds non-string
    values as their JSON text.
    """
    wrapped_json = F.concat(
        F.lit('{"_values":['), text, F.lit(',{"_seal":'), _checksum(text), F.lit("}]}")
    )
    wrapper_schema = build_schema(
        _values=ArrayType(build_schema(schema, _seal=LONG)), _doubtful=STRING
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_doubtful"}
    parsed_df = df.withColumn(
        output_col, evaluate_once(F.from_json(wrapped_json, wrapper_schema, options))
    )

    values = F.col(output_col)["_values"]
    corrupt_record = F.col(output_col)["_doubtful"]
    is_single_value = (F.size(values) == 2) & (
        F.get(values, 1)["_seal"] == F.xxhash64(text)
    )
    # The parser flags both type mismatches and syntax errors as corrupt; reject only the latter.
    is_well_formed = (
        corrupt_record.isNull() | F.json_object_keys(corrupt_record).isNotNull()
    )
    return parsed_df.withColumn(
        output_col, F.when(is_single_value & is_well_formed, F.get(values, 0))
    )


def parse_object_fields(text: Column, schema: StructType) -> Column:
    """Parse the schema's fields from text known to be valid JSON. Non-objects yield no fields."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def has_key(text: Column, key: str) -> Column:
    """Check whether the text is a JSON object containing `key`, even if its value is null."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False))


def parse_object_map(text: Column, value_type: str) -> Column:
    """Parse a JSON object's top-level keys and values into a map."""
    return F.from_json(text, f"map<string, {value_type}>", _STRICT_JSON_OPTIONS)


def deduplicate_map_entries(map_col: Column) -> Column:
    """Return the entries of a `parse_object_map` result, keeping the last entry for each key."""
    keys = F.map_keys(map_col)
    entries = F.map_entries(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def get_typed_field(text: Column, key: str, data_type: DataType) -> Column:
    """Extract a JSON field, or null on a type mismatch: "12" and 1.5 are not valid integers."""
    if isinstance(data_type, ArrayType):
        items = parse_object_fields(
            text, build_schema(**{key: ArrayType(VariantType())})
        )[key]
        return F.transform(
            items, lambda item: _cast_if_type_matches(item, data_type.elementType)
        )
    return _cast_if_type_matches(
        parse_object_fields(text, build_schema(**{key: VariantType()}))[key], data_type
    )


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _cast_if_type_matches(variant: Column, data_type: DataType) -> Column:
    type_matches = F.schema_of_variant(variant).rlike(
        rf"\A({_VARIANT_TYPES[data_type]})"
    )
    return F.when(type_matches, variant.try_cast(data_type))
