"""Read the order and customer collections from any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.schemas import CUSTOMER_DOCUMENT, ORDER_DOCUMENT, get_body_schema
from orderlake.scratch import materialize
from orderlake.sources import exports, inference


@dataclass(frozen=True)
class Source:
    """The Spark data source format, path and reader options for a collection.

    Database connectors need no path. Options may contain credentials, so ``repr`` omits them.
    """

    path: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def scan_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Read all order documents, including the ``items`` array."""
    return scan_documents(spark, source, ORDER_DOCUMENT)


def scan_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Read all customer documents, including the ``address`` struct."""
    return scan_documents(spark, source, CUSTOMER_DOCUMENT)


def scan_documents(
    spark: SparkSession, source: Source, schema: StructType
) -> DataFrame:
    """Read a collection with its declared schema, avoiding a schema inference pass."""
    if source.fmt == "json":
        return _scan_json(spark, source.path, schema)
    reader = spark.read.format(source.fmt).options(**source.options)
    if source.fmt == "mongodb":
        # The MongoDB connector returns ObjectIds as hex strings.
        read_schema = StructType(
            [StructField("_id", StringType()), *get_body_schema(schema)]
        )
        return (
            reader.schema(read_schema)
            .load(source.path)
            .withColumn("_id", _wrapped_id())
        )
    return reader.schema(schema).load(source.path)


def scan_with_own_schema(
    spark: SparkSession, source: Source, schema: StructType
) -> DataFrame:
    """Read a collection using schema inference, including fields not declared in ``schema``."""
    if source.fmt == "json":
        parsed_df = materialize(
            _fail_on_invalid_lines(
                inference.parse_unwrapped(_read_non_blank_lines(spark, source.path))
            )
        )
        return inference.to_columns(parsed_df.select("document"), schema)
    options = {"mergeSchema": "true", **source.options}
    documents = spark.read.format(source.fmt).options(**options).load(source.path)
    if ("_id", "string") in documents.dtypes:
        return documents.withColumn("_id", _wrapped_id())
    return documents


def _wrapped_id() -> Column:
    return F.struct(F.col("_id").alias("oid"))


def _scan_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    classified_df = exports.classify_lines(_read_non_blank_lines(spark, folder), schema)
    return exports.get_accepted_documents(_fail_on_invalid_lines(classified_df), schema)


def _read_non_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_lines(spark, folder).filter(F.col("raw_line").rlike(r"\S"))


def _fail_on_invalid_lines(lines: DataFrame) -> DataFrame:
    """Fail on invalid lines to avoid silent data loss, since a scan has no quarantine table."""
    error_message = F.concat_ws(" ", "outcome", F.lit("line in"), "file_name")
    outcome = F.when(F.col("outcome") == exports.OK, exports.OK).otherwise(
        F.raise_error(error_message)
    )
    return lines.withColumn("outcome", outcome)


def with_oid(documents: DataFrame) -> DataFrame:
    """Replace the ``_id`` struct with a leading ``oid`` string column."""
    return documents.select("_id.oid", "*").drop("_id")
