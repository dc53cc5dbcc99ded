"""Typed access to an event's JSON payload.

``with_payload`` parses the JSON once into a variant, and the other functions extract fields from
it. Unlike ``from_json``, a variant distinguishes a missing key from a null and a number from a
numeric string. Paths use dot notation, such as ``data.amount``.
"""

from collections.abc import Mapping
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    get_json_object,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    rint,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from shoptally.rules import NULL_LABEL

TEXT = "payload_json"
PARSED = "payload"

_JSON_WHITESPACE = " \t\r\n"
# Randomized per process so that a message cannot spoof the sentinel.
_END_SENTINEL = f"end{token_hex(8)}"


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` by passing them through a single-row generator.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    reparse the JSON for every field the filter references. Pushdown stops at a generator.
    """
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def with_payload(df: DataFrame) -> DataFrame:
    """Add the parsed payload column, which is null unless the text is a single valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array and accepted only if the sentinel comes next. The payload
    stays wrapped in the array because extracting it would add 50% to the parsing cost.
    """
    wrapped_json = concat(lit("["), TEXT, lit(f',{{"{_END_SENTINEL}":0}}]'))
    text = col(TEXT)
    trimmed = btrim(TEXT, lit(_JSON_WHITESPACE))
    is_object = text.startswith("{") | trimmed.startswith("{")
    has_sentinel = try_variant_get(
        PARSED, f"$[1].{_END_SENTINEL}", "variant"
    ).isNotNull()
    parsed_df = df.withColumn(PARSED, try_parse_json(wrapped_json))
    validated_df = parsed_df.withColumn(
        PARSED, when(is_object & has_sentinel, col(PARSED))
    )
    return with_pushdown_barrier(validated_df, PARSED)


def prune_payloads(df: DataFrame, *event_types: str) -> DataFrame:
    """Null out payloads for types not in ``event_types`` to avoid shuffling and parsing them.

    Deduplication still selects the same event version, since types are compared before payloads.
    """
    return df.withColumn(TEXT, when(col("event_type").isin(*event_types), col(TEXT)))


def to_bracket_path(path: str) -> str:
    """Convert a dotted path to the bracket notation used by Spark's JSON functions."""
    keys = path.split(".")
    if not all(keys) or any(char in path for char in "'?*"):
        raise ValueError(f"{path!r} is not a usable payload field")
    return "".join(f"['{key}']" for key in keys)


def field(path: str, data_type: str = "variant") -> Column:
    """Extract a field as ``data_type``. A variant is SQL null only if the field is missing."""
    return try_variant_get(PARSED, f"$[0]{to_bracket_path(path)}", data_type)


def get_fields(path: str | None = None) -> Column:
    """Return the payload, or the object at ``path``, as a map of keys to variants."""
    bracket_path = to_bracket_path(path) if path else ""
    return try_variant_get(PARSED, f"$[0]{bracket_path}", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    sql_type = schema_of_variant(value)
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "VOID", "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.isNotNull(), "number")
    )


def get_string(path: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field(path)) == "STRING", field(path, "string"))


def number(path: str) -> Column:
    """Return the field as a double if it is a JSON number, otherwise null."""
    type_name = substring_index(schema_of_variant(field(path)), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), field(path, "double"))


def get_long(path: str) -> Column:
    """Return the field if it is an integral JSON number (3, 3.0, 3e0) that fits in 64 bits."""
    sql_type = schema_of_variant(field(path))
    value = field(path, "double")
    is_integral_double = (
        (sql_type == "DOUBLE") & (value == rint(value)) & (value < 2.0**63)
    )
    is_integral = (
        (sql_type == "BIGINT") | sql_type.like("DECIMAL(%,0)") | is_integral_double
    )
    return when(is_integral, field(path, "bigint"))


def get_as_text(path: str) -> Column:
    """Return any JSON value as a string, so 100 and "100" match, or null if missing or null.

    Variants store integers longer than 38 digits as doubles, so those are read from the raw JSON.
    """
    is_double = schema_of_variant(field(path)) == "DOUBLE"
    raw_value = get_json_object(TEXT, f"${to_bracket_path(path)}")
    return when(is_double, raw_value).otherwise(field(path, "string"))


def label(path: str, absent: str) -> Column:
    """Return the field as a non-null string: 'None' for a JSON null, ``absent`` if missing."""
    placeholder = when(field(path).isNull(), absent).otherwise(NULL_LABEL)
    return coalesce(get_as_text(path), placeholder)


def to_json_with_updates(updates: Mapping[str, Column]) -> Column:
    """Serialize the payload to JSON, applying non-null ``updates`` to its top-level fields."""
    values = array(*(value.cast("variant") for value in updates.values()))
    update_map = map_from_arrays(lit(list(updates)), values)
    changed = map_filter(update_map, lambda _, value: value.isNotNull())
    unchanged = map_filter(get_fields(), lambda key, _: ~map_contains_key(changed, key))
    return to_json(map_concat(unchanged, changed))
