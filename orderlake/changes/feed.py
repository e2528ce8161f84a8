"""Change data capture (CDC) semantics for the change feed.

A document's changes are applied in ``changed_at``, then ``change_id`` order, regardless of arrival
order. A delete removes the document. Any other operation upserts ``full_document``, or is ignored
if that is null.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.versions import first_per_key, last_per_key
from orderlake.sources.documents import with_oid

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return F.col("operation_type") == "delete"


def is_insert() -> Column:
    """Return whether a change is an insert with a non-null ``full_document``."""
    return (F.col("operation_type") == "insert") & F.col("full_document").isNotNull()


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return deletes and upserts as ``oid``, ordering columns, ``deleted`` and document fields."""
    return changes.filter(is_delete() | F.col("full_document").isNotNull()).select(
        F.col("doc_oid").alias("oid"),
        *CHANGE_ORDER,
        is_delete().alias("deleted"),
        "full_document.*",
    )


def snapshot_to_changes(documents: DataFrame) -> DataFrame:
    """Convert an initial snapshot to the schema of :func:`get_effective_changes`."""
    return documents.select(
        "_id.oid",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
        *(name for name in documents.columns if name != "_id"),
    )


def apply_changes_to_snapshot(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes and return the remaining documents with the input columns and ``oid``."""
    snapshot = with_oid(documents)
    effective_changes = get_effective_changes(changes).select(
        *snapshot.columns, *CHANGE_ORDER, "deleted"
    )
    latest_changes = last_per_key(effective_changes, "oid", CHANGE_ORDER)
    unchanged_docs = snapshot.join(latest_changes, "oid", "left_anti")
    return unchanged_docs.unionByName(
        latest_changes.filter(~F.col("deleted")).select(*snapshot.columns)
    )


def get_inserted_documents(changes: DataFrame) -> DataFrame:
    """Return the document of every insert, including duplicate deliveries."""
    return changes.filter(is_insert()).select("full_document.*")


def placed_orders(order_changes: DataFrame) -> DataFrame:
    """Return the earliest insert of each order document, with its timestamp as ``placed_at``."""
    inserts = order_changes.filter(is_insert()).select(
        "doc_oid", "full_document.order_id", "full_document.customer_id", *CHANGE_ORDER
    )
    first_inserts = first_per_key(inserts, "doc_oid", CHANGE_ORDER)
    return first_inserts.withColumnRenamed("changed_at", "placed_at").drop("change_id")


def split_by_arrival(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed into consecutive batches of roughly equal size by ``received_at``."""
    if num_batches == 1:
        return [changes]
    received_at = F.col("received_at")
    quantiles = F.percentile_approx(
        received_at, [i / num_batches for i in range(1, num_batches)]
    )
    cutoffs = changes.agg(quantiles.cast("array<string>")).first()[0] or []
    bounds = [None, *(F.lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs), None]
    return [
        changes.filter(F.lit(True) if lower is None else received_at > lower).filter(
            F.lit(True) if upper is None else received_at <= upper
        )
        for lower, upper in pairwise(bounds)
    ]
