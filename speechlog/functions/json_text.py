"""Strict parsing and validation of JSON from external producers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_faulty_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to parse nested objects with duplicate keys (valid JSON) as variants.

    By default Spark returns null for them, as if the value were missing. The config is read at
    query execution time, so it must remain enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one JSON object, ignoring outer whitespace. Never null.

    Spark's parsers ignore trailing content after the first value. To detect it, the string is
    wrapped in an array and followed by a sentinel, which is the second element only if the string
    is a single value. The sentinel is the input's own hash, so the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    items = from_json(wrapped, "array<struct<seal:string>>", _STRICT_JSON_OPTIONS)
    is_single_object = text.rlike(r"\A[ \t\r\n]*\{") & (
        get(items, 1)["seal"] == sentinel
    )
    return coalesce(is_single_object, lit(False))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a string known to be a single JSON object into a struct.

    A type mismatch in a numeric or boolean field, including a quoted number, nulls only that field.
    A non-string value in a string field is returned as its JSON text.
    """
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add a struct column parsed by `parse_json_object`, null unless ``text`` is one JSON object.

    Most rows take a single-parse fast path: if parsing succeeds and the first closing brace is the
    last byte, there can be no trailing content. Other rows fall back to `is_json_object`.
    """
    allow_duplicate_keys(df.sparkSession)
    parsed_col = col(col_name)
    is_flat = octet_length(substring_index(text, "}", 1)) + 1 == octet_length(text)
    is_valid_flat = (
        text.startswith("{") & is_flat & parsed_col[_CORRUPT_RECORD_COLUMN].isNull()
    )
    validated = when(
        is_valid_flat | is_json_object(text),
        parsed_col.dropFields(_CORRUPT_RECORD_COLUMN),
    )
    parsed = parse_json_object(
        text, StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    )
    return df.withColumn(col_name, evaluate_once(parsed)).withColumn(
        col_name, evaluate_once(validated)
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name. SQL null, which indicates a missing key, stays null."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "ARRAY", "array")
        .when(spark_type == "OBJECT", "object")
        .when(value.isNotNull(), "number")
    )


def key_types(text: Column) -> Column:
    """Return the distinct top-level ``(field, json_type)`` pairs of a JSON object."""
    entries = map_entries(from_json(text, "map<string,variant>", _STRICT_JSON_OPTIONS))
    pairs = transform(
        entries,
        lambda entry: struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        ),
    )
    return array_distinct(pairs)


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(json_type(value) == "string", try_variant_get(value, "$", "string"))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row. Must be used as a top-level column.

    The optimizer inlines a projected expression into every downstream filter that references it.
    Wrapping the value in a single-row generator acts as an optimization barrier.
    """
    return explode(array(expr))
