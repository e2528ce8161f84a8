"""Helpers for semi-structured JSON using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.extended_json import STRING_BODY_PATTERN


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, parse
    ``[<line>,<hash of line>]`` and verify that the second element is the hash.
    """
    sentinel = F.xxhash64(line)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    )
    return line.rlike(r"\A\s*\{") & F.try_variant_get(
        parsed_array, "$[1]", "bigint"
    ).eqNullSafe(sentinel)


def mask_json_values(json_text: Column) -> Column:
    """Replace string values with "" and numbers with 0 in valid JSON, preserving its structure."""
    strings_masked = F.regexp_replace(
        json_text,
        rf'("{STRING_BODY_PATTERN}"\s*+:)|("){STRING_BODY_PATTERN}"',
        "$1$2$2",
    )
    next_number_pattern = (
        rf'\G(?<kept>(?:[^"0-9-]++|"{STRING_BODY_PATTERN}")*+)[0-9.eE+-]++'
    )
    return F.regexp_replace(strings_masked, next_number_pattern, "${kept}0")


def get_variant_field(value: Column, key: str) -> Column:
    """Return the variant at ``key``, or null if it is missing or ``value`` is not an object."""
    return F.try_variant_get(value, f'$["{key}"]', "variant")


def members(value: Column) -> Column:
    """Return an object's members as a map, or null if ``value`` is not an object."""
    return value.try_cast("map<string,variant>")


def get_variant_elements(value: Column) -> Column:
    """Return an array's elements, or null if ``value`` is not an array."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    variant_schema = F.schema_of_variant(value)
    return (
        F.when(members(value).isNotNull(), "object")
        .when(get_variant_elements(value).isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )
