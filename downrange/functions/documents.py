"""Expressions for reading JSON documents stored as variants or nested structs."""

import math
from collections.abc import Iterable
from functools import reduce
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    transform_values,
    try_variant_get,
    when,
)

# Patterns for JSON strings, JSON numbers, and numbers that a variant always stores losslessly.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SHORT_NUMBER = r"-?\d{1,18}+(?:\.\d{1,18}+)?+(?![\d.eE])"

# Randomized to avoid collisions with keys in the source documents.
_NUMBER_WRAPPER_KEY = f"n{token_hex(16)}"


def text_schema(paths: Iterable[str]) -> str:
    """Build the minimal struct schema with a string field for each dotted path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).append(subpath)
    fields = (
        f"`{key}`: {text_schema(subpaths) if any(subpaths) else 'string'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{', '.join(fields)}>"


def nested_path(record: Column, *keys: str) -> Column:
    """Return the nested struct field at `keys`, or null if any level is null."""
    return reduce(lambda value, key: value[key], keys, record)


def cast_variant(document: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`. Missing or incompatible fields become null."""
    return try_variant_get(document, "$", data_type)


def json_subtree(document: Column, path: str) -> Column:
    """Return the field at a dotted path as a JSON string, or null if it is absent or JSON null."""
    field = try_variant_get(document, f"$.{path}", "variant")
    return when(~is_variant_null(field), to_json(field))


def escape_numbers(json_text: Column) -> Column:
    """Escape each number that parsing might round or retype as a string in a wrapper object."""
    long_number_pattern = rf'\G((?:{_STRING}|[^"\d-]++|{_SHORT_NUMBER})*+)({_NUMBER})'
    return regexp_replace(
        json_text, long_number_pattern, f'$1{{"{_NUMBER_WRAPPER_KEY}":"$2"}}'
    )


def unescape_numbers(json_text: Column) -> Column:
    """Reverse `escape_numbers` in JSON serialized from the parsed document."""
    return regexp_replace(json_text, rf'\{{"{_NUMBER_WRAPPER_KEY}":"([^"]++)"\}}', "$1")


def is_missing(document: Column, path: str) -> Column:
    """Return whether the field at a dotted path is absent, null or an empty object."""
    return coalesce(json_subtree(document, path) == "{}", lit(True))


def json_integer(value: Column) -> Column:
    """Extract a JSON integer from a variant; return null for `"5"`, `5.0` and anything else."""
    return json_scalar(value, "bigint")


def json_scalar(value: Column, data_type: str) -> Column:
    """Extract a string, boolean, bigint or finite double from a matching variant, else null."""
    variant_type = schema_of_variant(value)
    if data_type != "double":
        return when(variant_type == data_type.upper(), cast_variant(value, data_type))
    number = cast_variant(value, "double")
    return when(
        variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (F.abs(number) < math.inf),
        number,
    )


def member_nulls(document: Column) -> Column:
    """Map each top-level key of an object to whether its value is JSON null."""
    members = cast_variant(document, "map<string, variant>")
    return transform_values(members, lambda _, value: is_variant_null(value))


def member_types(document: Column) -> Column:
    """Map each top-level key of an object with escaped numbers to its value's variant type."""

    def infer_type(_: Column, value: Column) -> Column:
        is_integer = try_variant_get(value, f"$.{_NUMBER_WRAPPER_KEY}", "string").rlike(
            r"^-?\d+$"
        )
        escaped_number_type = when(is_integer, "BIGINT").when(~is_integer, "DOUBLE")
        return escaped_number_type.otherwise(
            substring_index(schema_of_variant(value), "<", 1)
        )

    return transform_values(cast_variant(document, "map<string, variant>"), infer_type)


def json_type(variant_type: Column) -> Column:
    """Map a variant type from `member_types` to its JSON type name."""
    return (
        when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "ARRAY", "array")
        .when(variant_type == "OBJECT", "object")
        .when(variant_type == "BIGINT", "integer")
        .otherwise("float")
    )
