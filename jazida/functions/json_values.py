"""Strictly typed JSON accessors built on Spark's variant type.

``from_json`` is permissive: it coerces the number 7 to the string "7" and returns partial results
for truncated documents. These accessors return null unless a value has the requested type.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    explode,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from jazida.functions.money import MONEY
from jazida.functions.text import recode

# Maps a variant's base SQL type name to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _struct_type(fields: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: variant" for name in fields) + ">"


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields: Iterable[str]
) -> DataFrame:
    """Add the given JSON fields as a struct of variants; null unless the input is a single object.

    The parser ignores anything after the first value. Wrapping the input as the first element of
    an array forces it to continue, which exposes trailing garbage. The second element is a hash of
    the input, used as a sentinel that the trailing garbage cannot imitate.

    JSON allows duplicate keys, so this enables them in the session config. The last value wins.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(","), sentinel.cast("string"), lit("]")
    )
    parsed_df = df.withColumn(
        output_col, optimization_barrier(try_parse_json(wrapped_json))
    )
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    value = when(
        is_single_value, try_variant_get(output_col, "$[0]", _struct_type(fields))
    )
    return parsed_df.withColumn(output_col, optimization_barrier(value))


def optimization_barrier(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst cannot inline it into each filter."""
    return explode(array(expression))


def variant_to_struct(value: Column, fields: Iterable[str] = ()) -> Column:
    """Extract the given fields of a JSON object as a struct of variants."""
    return try_variant_get(value, "$", _struct_type(fields))


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map from field name to variant."""
    return try_variant_get(value, "$", "map<string, variant>")


def _cast_if_type_matches(value: Column, sql_type: str) -> Column:
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def as_text(value: Column) -> Column:
    """Extract a JSON string."""
    return _cast_if_type_matches(value, "STRING")


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in a bigint."""
    return _cast_if_type_matches(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return _cast_if_type_matches(value, "BOOLEAN")


def as_money(value: Column) -> Column:
    """Extract a JSON number, rounded half up to cents."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(MONEY)
    )


def as_text_list(value: Column) -> Column:
    """Extract the strings from a JSON array, dropping other elements."""
    return array_compact(
        transform(try_variant_get(value, "$", "array<variant>"), as_text)
    )


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    sql_type = schema_of_variant(value)
    return recode(
        substring_index(substring_index(sql_type, "<", 1), "(", 1), _JSON_TYPES
    )
