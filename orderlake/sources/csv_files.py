"""Lossless CSV export and a matching reader for round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from orderlake.sources.tables import check_replaceable

# RFC 4180 quoting. Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with a header, overwriting the previous export.

    Nested columns are serialized as JSON. Nulls are written as empty fields and empty strings
    as ``""``.
    """
    check_replaceable(df, folder)
    json_cols = {
        field.name: F.to_json(field.name, {"ignoreNullFields": "false"})
        for field in df.schema
        if _is_nested(field)
    }
    writer = df.withColumns(json_cols).write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    )
    writer.csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_csv`, restoring the original data types."""
    flat_schema = StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in schema]
    )
    # Spark reads an empty field as nullValue, and nullValue as null. A unique sentinel prevents
    # quoted empty strings from also being read as null.
    reader = spark.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    nested_cols = {
        field.name: F.from_json(field.name, field.dataType, {"mode": "FAILFAST"})
        for field in schema
        if _is_nested(field)
    }
    return reader.csv(folder, schema=flat_schema, mode="FAILFAST").withColumns(
        nested_cols
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (StructType, ArrayType, MapType))
