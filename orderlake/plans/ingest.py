"""Ingest JSON Lines exports into bronze, using a declared or inferred schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.layers import silver
from orderlake.plans.lake import Lake
from orderlake.schemas import CUSTOMER_DOCUMENT, ORDER_DOCUMENT
from orderlake.scratch import materialize
from orderlake.sources import exports, inference


@dataclass(frozen=True)
class Collection:
    """A source collection's declared schema, target tables and silver transformation."""

    document: StructType
    bronze: str
    quarantine: str
    silver: str
    to_silver: Callable[[DataFrame], DataFrame]


ORDERS = Collection(
    ORDER_DOCUMENT,
    "bronze_orders",
    "rejected_order_lines",
    "silver_orders",
    silver.silver_orders,
)
CUSTOMERS = Collection(
    CUSTOMER_DOCUMENT,
    "bronze_customers",
    "rejected_customer_lines",
    "silver_customers",
    silver.silver_customers,
)


@dataclass(frozen=True)
class IngestResult:
    """The tables written by an ingestion run, and every input line with its parse outcome."""

    tables: dict[str, DataFrame]
    lines: DataFrame


def ingest_export(
    lake: Lake, collection: Collection, folder: str, numbered: bool = False
) -> IngestResult:
    """Overwrite bronze with the lines that match the declared schema, and quarantine the rest."""
    lines = exports.read_lines(lake.spark, folder, numbered)
    classified = exports.classify_lines(lines, collection.document)
    # Parsing dominates the cost, so materialize it once. Only rejected lines need their raw text.
    rejected_text = F.when(F.col("outcome") != exports.OK, F.col("raw_line"))
    classified = materialize(classified.withColumn("raw_line", rejected_text))
    tables = {
        collection.bronze: exports.get_accepted_documents(
            classified, collection.document
        ),
        collection.quarantine: exports.get_rejected_lines(classified),
    }
    return IngestResult(lake.write_all(**tables), classified)


def land_inferred(lake: Lake, collection: Collection, folder: str) -> IngestResult:
    """Overwrite bronze with every JSON object, inferring the schema to keep all fields.

    New fields become new bronze columns, and a field whose type drifts is stored as a variant.
    Only lines that are not JSON objects are quarantined.
    """
    parsed = materialize(
        inference.parse_unwrapped(exports.read_lines(lake.spark, folder))
    )
    documents = parsed.filter(F.col("outcome") == exports.OK).select("document")
    tables = {
        collection.bronze: inference.to_columns(documents, collection.document),
        collection.quarantine: exports.get_rejected_lines(parsed),
    }
    return IngestResult(lake.write_all(**tables), parsed)


def ingest_inferred(
    lake: Lake, collection: Collection, folder: str
) -> dict[str, DataFrame]:
    """Run :func:`land_inferred`, then build silver from the declared fields."""
    tables = land_inferred(lake, collection, folder).tables
    conformed = inference.conform_to_schema(
        tables[collection.bronze], collection.document
    )
    return tables | lake.write_all(
        **{collection.silver: collection.to_silver(conformed)}
    )
