"""Builders for test documents, CDC events and shop datasets. All data is synthetic."""

import itertools
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.operators.skew import HOT_ROWS_SETTING

# Force small inputs through the large-table code paths: hot-key splitting and shuffle joins.
LARGE_DATA_SETTINGS = {
    HOT_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

FEED_START = datetime(2025, 1, 1)

SCHEMAS = {
    "order_docs": schemas.ORDER_DOCUMENT,
    "customer_docs": schemas.CUSTOMER_DOCUMENT,
    "order_changes": schemas.build_change_schema(schemas.ORDER_DOCUMENT),
    "customer_changes": schemas.build_change_schema(schemas.CUSTOMER_DOCUMENT),
    "order_export": schemas.EXPORT_LINE,
    "customer_export": schemas.EXPORT_LINE,
    "state_regions": schemas.STATE_REGION,
}


def order(
    order_id="O1",
    customer_id="C1",
    items=(("P1", 1, 10.0),),
    order_date="2024-01-10",
    shipping_date=None,
    status="Pending",
    total_amount=10.0,
) -> dict:
    """Build an order document without ``_id``. Items are (product_id, quantity, unit_price)."""
    if items is not None:
        field_names = ("product_id", "quantity", "unit_price")
        items = [item and dict(zip(field_names, item)) for item in items]
    return {
        "customer_id": customer_id,
        "items": items,
        "order_date": order_date,
        "order_id": order_id,
        "shipping_date": shipping_date,
        "status": status,
        "total_amount": total_amount,
    }


def customer(
    customer_id="C1",
    first_name="Ana",
    last_name="Ruiz",
    email=None,
    phone=None,
    address=("1 Oak St", "Boston", "MA", "02134"),
    registration_date="2020-01-01",
) -> dict:
    """Build a customer document without ``_id``. The address is (street, city, state, zip)."""
    return {
        "address": address and dict(zip(schemas.ADDRESS_FIELDS, address)),
        "customer_id": customer_id,
        "email": email,
        "first_name": first_name,
        "last_name": last_name,
        "phone": phone,
        "registration_date": registration_date,
    }


def oid(number: int) -> str:
    return f"{number:024x}"


def stored(*documents: dict) -> list[dict]:
    """Return the documents with sequential ``_id`` values: ``oid(0)``, ``oid(1)`` and so on."""
    return [{"_id": {"oid": oid(index)}, **doc} for index, doc in enumerate(documents)]


def make_change(
    change_id, operation, document_number, hour, document=None, delay_hours=0
) -> dict:
    """Build a CDC event for a change made ``hour`` hours after ``FEED_START``."""
    changed_at = FEED_START + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "operation_type": operation,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay_hours),
        "doc_oid": oid(document_number),
        "full_document": document,
    }


def export(lines: list[str], files: int = 3) -> list[dict]:
    """Build archived export rows with non-contiguous line IDs, assigned to files round-robin."""
    file_names = itertools.cycle(f"part {index}.jsonl" for index in range(files))
    return [
        {"line_id": 7 * index + 2**33, "file_name": next(file_names), "raw_line": line}
        for index, line in enumerate(lines)
    ]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_shop(data_dir: Path, **tables: list[dict]) -> str:
    """Write a shop dataset as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. A string ``schema`` is a shop table name or DDL."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
