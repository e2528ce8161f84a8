"""Strict parsing of Extended JSON exports against a declared schema.

Export tools wrap some values in a single-key object, such as ``{"$date": "2024-05-01"}`` or
``{"$numberLong": "3"}``, so a field is an object on some lines and a scalar on others.
``from_json`` cannot handle both, and it does not distinguish ``5`` from ``"5"`` in a string field.

A single pass over the line therefore removes the wrappers and tags every string with its source
type. All leaf values are then parsed as strings: ``~5`` was a string, ``numberLong~5`` a wrapped
number, and anything untagged is the raw JSON of a number or of an invalid value.
"""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Extended JSON wrapper keys for strings and numbers, without the leading $.
TEXT_WRAPPERS = ("date",)
NUMBER_WRAPPERS = ("numberInt", "numberLong", "numberDouble", "numberDecimal")

# The two accepted keys for a document id, in order of precedence.
ID_FIELD = StructField(
    "_id", StructType().add("$oid", StringType()).add("oid", StringType())
)

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'

_STRING_TAG = "~"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|Infinity|NaN)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def tag_strings(line: Column) -> Column:
    """Remove wrappers and tag every string, without changing whether the line is valid JSON."""
    key_pattern = f'"{_build_escape_aware_pattern("$")}(?:{_build_escape_aware_pattern(*TEXT_WRAPPERS)}|({_build_escape_aware_pattern(*NUMBER_WRAPPERS)}))"'
    wrapper_pattern = rf'\{{{_WHITESPACE_PATTERN}{key_pattern}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"({STRING_BODY_PATTERN}"){_WHITESPACE_PATTERN}\}}(?!{_WHITESPACE_PATTERN}:)'
    return F.regexp_replace(
        line, f'{wrapper_pattern}|"({STRING_BODY_PATTERN}"?)', f'"$1{_STRING_TAG}$2$3'
    )


def parse_tagged_line(tagged_line: Column, *fields: StructField) -> Column:
    """Parse the given fields from a tagged line; unwrap the result with :func:`get_parsed_object`.

    Spark stops after the first JSON value and ignores trailing content. To detect such content, the
    line is parsed as the first element of an array whose next element must be an untagged sentinel.
    """
    element_schema = _to_string_schema(StructType(list(fields))).add(
        "seal", BooleanType()
    )
    envelope_schema = (
        StructType().add("values", ArrayType(element_schema)).add("error", StringType())
    )
    envelope_json = F.concat(
        F.lit('{"values":['), tagged_line, F.lit(',{"seal":true}]}')
    )
    return F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def get_parsed_object(parsed: Column) -> Column:
    """Return the parsed object, or null unless the line is one object with the declared nesting."""
    is_well_formed = parsed["error"].isNull() & F.get(parsed["values"], 1)["seal"]
    return F.when(is_well_formed, F.get(parsed["values"], 0))


def extract_document_id(raw: Column) -> Column:
    """Extract the document id from an object parsed with ``ID_FIELD``."""
    id_struct = raw[_STRING_TAG + ID_FIELD.name]
    return F.coalesce(
        *(
            _parse_string(id_struct[_STRING_TAG + key])
            for key in ID_FIELD.dataType.names
        )
    )


def cast_to_schema(raw: Column, data_type: DataType) -> Column:
    """Recursively cast parsed values to ``data_type``. Incompatible values become null."""
    if isinstance(data_type, StructType):
        fields = (
            cast_to_schema(raw[_STRING_TAG + f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return F.when(raw.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            raw, lambda element: cast_to_schema(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return _parse_string(raw)
    if isinstance(data_type, DoubleType):
        return _parse_number(raw)
    if isinstance(data_type, IntegerType):
        number = _parse_number(raw)
        return F.when(number % 1 == 0, number.try_cast(data_type))
    raise TypeError(
        f"documents cannot declare a field of type {data_type.simpleString()}"
    )


def conforms_to_schema(raw: Column, converted: Column, data_type: DataType) -> Column:
    """Return whether every declared, non-null value in ``raw`` was cast successfully.

    ``converted`` is the result of :func:`cast_to_schema` on ``raw``.
    """
    if isinstance(data_type, StructType):
        field_checks = (
            conforms_to_schema(raw[_STRING_TAG + f.name], converted[f.name], f.dataType)
            for f in data_type
        )
        is_valid = reduce(and_, field_checks)
    elif isinstance(data_type, ArrayType):
        element_checks = F.zip_with(
            raw, converted, lambda r, c: conforms_to_schema(r, c, data_type.elementType)
        )
        is_valid = ~F.array_contains(element_checks, False)
    else:
        is_valid = converted.isNotNull()
    return raw.isNull() | is_valid


def _build_escape_aware_pattern(*words: str) -> str:
    """Build a regex matching any of the words, with each character literal or Unicode-escaped."""
    word_patterns = (
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in word)
        for word in words
    )
    return f"(?:{'|'.join(word_patterns)})"


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = (
            StructField(_STRING_TAG + f.name, _to_string_schema(f.dataType))
            for f in data_type
        )
        return StructType(list(fields))
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    return StringType()


def _parse_string(raw: Column) -> Column:
    return F.when(raw.startswith(_STRING_TAG), F.substr(raw, F.lit(2)))


def _parse_number(raw: Column) -> Column:
    number_text = F.regexp_extract(
        raw, rf"\Anumber\w+{_STRING_TAG}({_NUMBER_PATTERN})\z", 1
    )
    return (
        F.when(raw.startswith("number"), number_text).otherwise(raw).try_cast("double")
    )
