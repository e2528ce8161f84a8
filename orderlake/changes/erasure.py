"""Erase deleted customers' personal data (PII) from every layer while retaining their sales."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.changes import feed
from orderlake.operators.skew import salted_join
from orderlake.parallel import run_concurrently
from orderlake.plans.lake import TABLES, Lake
from orderlake.sources import files
from orderlake.sources.tables import (
    PLAIN_FORMATS,
    overwrite_table,
    read_partitioned,
    read_table,
)

# Erasure deletes a customer's rows from CUSTOMER_TABLES and only nulls out PII_COLUMNS elsewhere.
CUSTOMER_TABLES = (
    "bronze_customers",
    "silver_customers",
    "valid_customers",
    "invalid_customers",
)
PII_COLUMNS = {
    "customer_orders": (
        *("first_name", "last_name", "Customer_name"),
        *("email", "phone", "street", "city", "zip"),
    ),
    "gold_order_details": ("customer_name", "customer_email"),
}

_AFFECTED_TABLES = (*CUSTOMER_TABLES, *PII_COLUMNS)

_RECEIPT_COUNT_COLUMNS = {
    "bronze_customers": "documents_removed",
    "silver_customers": "records_removed",
    "customer_orders": "rows_blanked",
}


def find_deleted_customer_ids(
    customer_docs: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Return the customer ids in the snapshot that no longer exist after applying all changes."""
    snapshot = customer_docs.select("_id", "customer_id")
    remaining_ids = (
        feed.apply_changes_to_snapshot(snapshot, customer_changes)
        .select("customer_id")
        .distinct()
    )
    snapshot_ids = snapshot.select("customer_id").dropna().distinct()
    return snapshot_ids.join(remaining_ids, "customer_id", "left_anti")


def erase_customers(lake: Lake, customer_ids: DataFrame, request: str) -> DataFrame:
    """Erase the distinct ``customer_ids`` and return a receipt of affected row counts per id.

    The receipt is written first, keyed by ``request``. Retrying with the same ``request`` resumes
    an interrupted erasure from the receipt, even if the ids can no longer be derived.
    Quarantined export lines and tables that feed jobs maintain outside the lake are not scanned.
    """
    if lake.fmt not in PLAIN_FORMATS:
        raise ValueError(
            f"{lake.fmt} tables keep old files; erase with that format's own tools"
        )
    folder = f"{lake.root}/erasures/{request}"
    if not files.is_complete(lake.spark, f"{folder}/receipt"):
        _check_no_pending_erasure(lake)
        overwrite_table(
            _build_receipt(lake, customer_ids), f"{folder}/receipt", lake.fmt
        )
    receipt = read_table(lake.spark, f"{folder}/receipt", lake.fmt)
    if not receipt.isEmpty():
        rewrite = partial(_rewrite_table, lake, folder, receipt.select("customer_id"))
        targets = (
            (name, path)
            for name in _AFFECTED_TABLES
            for path in _list_table_paths(lake, name)
        )
        run_concurrently(lake.spark, *(partial(rewrite, *target) for target in targets))
    files.mark(lake.spark, f"{folder}/done")
    return receipt


def _check_no_pending_erasure(lake: Lake) -> None:
    """Raise if an earlier optimize or erasure job is unfinished.

    Resuming that job after a newer request would restore the customers the request erased.
    """
    for name in _AFFECTED_TABLES:
        if files.list_names(lake.spark, lake.staging(name)):
            raise RuntimeError(f"finish optimizing {name} first")
    for request in files.list_names(lake.spark, f"{lake.root}/erasures"):
        folder = f"{lake.root}/erasures/{request}"
        has_started = files.is_complete(lake.spark, f"{folder}/receipt")
        if has_started and not files.exists(lake.spark, f"{folder}/done"):
            raise RuntimeError(f"finish the stopped erasure {request} first")


def _build_receipt(lake: Lake, customer_ids: DataFrame) -> DataFrame:
    receipt = customer_ids
    for name, column in _RECEIPT_COUNT_COLUMNS.items():
        counts = lake.read(name).groupBy("customer_id").agg(F.count("*").alias(column))
        receipt = receipt.join(counts, "customer_id", "left")
    return receipt.fillna(0)


def _list_table_paths(lake: Lake, name: str) -> list[str]:
    """Return the table's current path and any of its folders archived by optimize jobs."""
    archive_dir = lake.attic(name)
    return [
        lake.path(name),
        *(
            f"{archive_dir}/{entry}"
            for entry in files.list_names(lake.spark, archive_dir)
        ),
    ]


def _rewrite_table(
    lake: Lake, folder: str, erased: DataFrame, name: str, path: str
) -> None:
    """Replace a table with a scrubbed staging copy, keeping one of the two complete at all times.

    The staging copy is moved into place, so no matter where a run is interrupted, it cannot be
    left behind holding the PII of customers who are erased later.
    """
    spark = lake.spark
    staging_path = f"{folder}/{posixpath.basename(path)}"
    if files.exists(spark, f"{staging_path}.done"):
        return
    if not files.is_complete(spark, staging_path):
        if not files.exists(spark, path):
            return
        table, partition_by = read_partitioned(spark, path, lake.fmt)
        scrubbed = TABLES[name].arrange(_scrub_table(name, table, erased))
        overwrite_table(scrubbed, staging_path, lake.fmt, partitionBy=partition_by)
    overwrite_table(spark.range(0), path, lake.fmt)
    files.swap_folder(spark, staging_path, path, f"{folder}/emptied")
    files.mark(spark, f"{staging_path}.done")


def _scrub_table(name: str, table: DataFrame, erased: DataFrame) -> DataFrame:
    if name in CUSTOMER_TABLES:
        return salted_join(table, erased, ["customer_id"], "left_anti").select(
            *table.columns
        )
    flagged = salted_join(
        table, erased.withColumn("_erased", F.lit(True)), ["customer_id"], "left"
    )
    keep_pii = F.col("_erased").isNull()
    masked_columns = {
        column: F.when(keep_pii, F.col(column)) for column in PII_COLUMNS[name]
    }
    return flagged.withColumns(masked_columns).select(*table.columns)
