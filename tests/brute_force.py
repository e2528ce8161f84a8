"""Pure Python reference implementations for verifying Spark export parsing and profiling."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from orderlake.schemas import get_body_schema

_NUMBER_KEYS = ("$numberInt", "$numberLong", "$numberDouble", "$numberDecimal")
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_object(line: str) -> dict | None:
    try:
        # int() raises on NaN and Infinity, which are not valid JSON.
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def classify(line: str, schema: StructType) -> dict:
    """Parse one export line and return its outcome, document ID and fields."""
    body_schema = get_body_schema(schema)
    null_fields = dict.fromkeys(["oid", *body_schema.names])
    parsed = parse_object(line)
    if not isinstance(_unwrap(parsed), dict):
        return {"outcome": "malformed", **null_fields}
    id_object = parsed["_id"] if isinstance(parsed.get("_id"), dict) else {}
    ids = [
        oid
        for key in ("$oid", "oid")
        if isinstance(oid := _unwrap(id_object.get(key)), str)
    ]
    if not ids:
        return {"outcome": "no_id", **null_fields}
    try:
        return {"outcome": "ok", "oid": ids[0], **_convert(parsed, body_schema)}
    except TypeError:
        return {"outcome": "wrong_type", **null_fields}


def classify_export(folder: str, table: str, schema: StructType) -> list[dict]:
    lines = read_table_rows(folder, table)
    return [
        {"line_id": row["line_id"], **classify(row["raw_line"], schema)}
        for row in lines
    ]


def profile_export_fields(folder: str, table: str) -> Iterator[tuple]:
    """Return (field path, JSON type, value count, line count, first line ID) tuples."""
    value_counts, line_counts, first_line_ids = Counter(), Counter(), {}
    for row in sorted(read_table_rows(folder, table), key=lambda row: row["line_id"]):
        members = (parse_object(row["raw_line"]) or {}).items()
        line_fields = [field for key, value in members for field in _fields(key, value)]
        value_counts.update(line_fields)
        line_counts.update(set(line_fields))
        first_line_ids = dict.fromkeys(line_fields, row["line_id"]) | first_line_ids
    return (
        (*field, value_counts[field], line_counts[field], first_line_ids[field])
        for field in value_counts
    )


def _fields(path: str, value) -> Iterator[tuple[str, str]]:
    yield path, _JSON_TYPES.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _fields(f"{path}.{key}", member)
    elif isinstance(value, list):
        for element in value:
            yield from _fields(f"{path}[]", element)


def _unwrap(value):
    if isinstance(value, dict) and len(value) == 1:
        ((key, text),) = value.items()
        if isinstance(text, str) and key == "$date":
            return text
        if isinstance(text, str) and key in _NUMBER_KEYS:
            try:
                return float(text) if text == text.strip() else NotImplemented
            except ValueError:
                return NotImplemented
    return value


def _convert(value, data_type: DataType):
    value = _unwrap(value)
    is_number = type(value) in (int, float)
    if value is None or (isinstance(data_type, StringType) and isinstance(value, str)):
        return value
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _convert(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_convert(element, data_type.elementType) for element in value]
    if isinstance(data_type, DoubleType) and is_number:
        return float(value)
    if (
        isinstance(data_type, IntegerType)
        and is_number
        and value % 1 == 0
        and abs(value) < 2**31
    ):
        return int(value)
    raise TypeError(value)
