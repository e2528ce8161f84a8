"""A bronze table that replicates a source collection from its change feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.changes.feed import (
    CHANGE_ORDER,
    snapshot_to_changes,
    get_effective_changes,
)
from orderlake.operators.skew import KeySet
from orderlake.operators.versions import last_per_key
from orderlake.parallel import run_concurrently
from orderlake.scratch import materialize
from orderlake.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class MergeDelta:
    """The before images (``outgoing``) and after images (``incoming``) of one batch of changes."""

    version: int
    outgoing: DataFrame
    incoming: DataFrame
    table: KeyedTable

    def stored(self, ids: DataFrame) -> DataFrame:
        """Look up documents by ``oid`` as of before the batch. ``ids`` must be materialized."""
        return self.table.read(only=KeySet(ids, "oid")).filter(~F.col("deleted"))


class DerivedTable(Protocol):
    """A table that is derived from a mirror and updated with it."""

    def start(self, documents: DataFrame) -> None:
        """Write version 0 from the collection snapshot, unless it already exists."""

    def follow(self, delta: MergeDelta) -> None:
        """Write ``delta.version``, reading only earlier versions."""


class DocumentMirror:
    """A table with one row per document and the last change applied to it.

    A delete leaves a tombstone, so that a late-arriving older change cannot restore the document.
    Only changes newer than the stored row are merged, so merges are idempotent and independent of
    arrival order. The mirror commits each version after its derived tables: a failure in between
    leaves the version number unused, and the next batch overwrites what the derived tables wrote.
    """

    def __init__(
        self,
        path: str,
        documents: DataFrame,
        derived_tables: Sequence[DerivedTable] = (),
    ):
        """Open the mirror with the columns of ``documents``, loading them first if it is new."""
        spark = documents.sparkSession
        snapshot = snapshot_to_changes(documents)
        self._table = KeyedTable(
            spark, path, snapshot.schema, key="oid", cluster_by="oid"
        )
        self._followers = derived_tables
        init_tasks = (partial(table.start, documents) for table in derived_tables)
        run_concurrently(spark, partial(self._table.create, snapshot), *init_tasks)

    def apply(self, changes: DataFrame) -> None:
        """Merge one batch of changes."""
        version = self._table.version() + 1
        effective_changes = get_effective_changes(changes).select(
            *self._table.schema.names
        )
        latest_changes = materialize(
            last_per_key(effective_changes, "oid", CHANGE_ORDER)
        )
        stored_rows = self._table.read(only=KeySet(latest_changes, "oid"))
        if self._followers:
            stored_rows = materialize(stored_rows)
        newer_changes = _filter_newer_changes(latest_changes, stored_rows)
        if self._followers:
            newer_changes = materialize(newer_changes)
            not_deleted = ~F.col("deleted")
            outgoing = stored_rows.filter(not_deleted).join(
                newer_changes, "oid", "left_semi"
            )
            delta = MergeDelta(
                version, outgoing, newer_changes.filter(not_deleted), self._table
            )
            for derived_table in self._followers:
                derived_table.follow(delta)
        self._table.upsert(version, newer_changes)

    def documents(self) -> DataFrame:
        """Return non-deleted documents; ``last_change_id`` is null for those that never changed."""
        active_docs = self._table.read().filter(~F.col("deleted"))
        with_last_change = active_docs.withColumn("last_change_id", F.col("change_id"))
        return with_last_change.drop("deleted", *CHANGE_ORDER)


def _filter_newer_changes(changes: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Drop changes that are no newer than the stored row of their document."""
    applied = stored_rows.filter(F.col("change_id").isNotNull())
    applied_order = applied.select(
        F.col("oid").alias("_oid"), F.struct(*CHANGE_ORDER).alias("_order")
    )
    is_stale = (F.col("oid") == F.col("_oid")) & (
        F.struct(*CHANGE_ORDER) <= F.col("_order")
    )
    return changes.join(applied_order, is_stale, "left_anti")
