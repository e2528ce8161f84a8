"""Derived tables, maintained incrementally from a document mirror to match a full rebuild."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlake import schemas
from orderlake.changes.mirror import MergeDelta
from orderlake.functions.aggregates import money_sum
from orderlake.functions.cleaning import read_money
from orderlake.layers import silver
from orderlake.operators.skew import KeySet
from orderlake.parallel import run_concurrently
from orderlake.scratch import materialize
from orderlake.sources.documents import with_oid
from orderlake.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class SilverTableSpec:
    """The schema, transformations and grouping key of an incremental silver table.

    Documents belong to the same group if their ``group_by`` values match after ``clean``. A group's
    output rows depend only on its own documents, and contain the same ``group_by`` columns.
    """

    schema: StructType
    build: Callable[[DataFrame], DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    group_by: Sequence[str]


ORDER_LINES_SPEC = SilverTableSpec(
    schemas.SILVER_ORDER_LINE,
    silver.silver_orders,
    silver.clean_order_fields,
    schemas.ORDER_FIELDS,
)
CUSTOMER_RECORDS_SPEC = SilverTableSpec(
    schemas.SILVER_CUSTOMER,
    silver.silver_customers,
    lambda documents: documents,
    ("customer_id", "email", "first_name", "last_name", "phone"),
)


class IncrementalSilverTable:
    """A silver table that rebuilds only the groups affected by each batch.

    A group is rebuilt from all its remaining documents, so a row is retained while any duplicate
    still produces it. Groups are keyed by a hash; colliding groups are simply rebuilt together. A
    separate membership table indexes each group's documents to avoid scanning bronze.
    """

    def __init__(self, spark: SparkSession, path: str, spec: SilverTableSpec):
        schema = StructType([*spec.schema, StructField("_group", LongType())])
        self._table = KeyedTable(spark, path, schema, key="_group")
        member_schema = StructType.fromDDL("_group bigint, oid string")
        self._members = KeyedTable(
            spark, f"{path}-members", member_schema, "_group", cluster_by="_group"
        )
        self._recipe = spec

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.version() is not None

    def read(self) -> DataFrame:
        """Read the current silver table."""
        return self._table.read().drop("_group")

    def start(self, documents: DataFrame) -> None:
        """Initialize the table with a full build, unless it already exists."""
        self._members.create(self._membership(with_oid(documents)))
        if not self.exists():
            self._table.create(self._rows(documents))

    def follow(self, delta: MergeDelta) -> None:
        """Rebuild every group that has an outgoing or incoming document."""
        changed_members = self._membership(delta.outgoing.unionByName(delta.incoming))
        affected_groups = materialize(changed_members.select("_group").distinct())
        members = self._members.read(
            delta.version - 1, only=KeySet(affected_groups, "_group")
        )
        unchanged_members = materialize(
            members.join(delta.outgoing, "oid", "left_anti")
        )
        documents = materialize(
            delta.stored(unchanged_members).unionByName(delta.incoming)
        )
        run_concurrently(
            affected_groups.sparkSession,
            lambda: self._members.replace_keys(
                delta.version, affected_groups, self._membership(documents)
            ),
            lambda: self._table.replace_keys(
                delta.version, affected_groups, self._rows(documents)
            ),
        )

    def _rows(self, documents: DataFrame) -> DataFrame:
        return self._grouped(self._recipe.build(documents))

    def _membership(self, documents: DataFrame) -> DataFrame:
        return self._grouped(self._recipe.clean(documents)).select("_group", "oid")

    def _grouped(self, cleaned: DataFrame) -> DataFrame:
        return cleaned.withColumn("_group", F.xxhash64(*self._recipe.group_by))


class StatusTotals:
    """Document count and sales per status. A changed document is retracted from its old status."""

    _SCHEMA = "status string, documents bigint, total_sales decimal(38,2)"

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, StructType.fromDDL(self._SCHEMA))

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._table.read()

    def start(self, documents: DataFrame) -> None:
        """Initialize the totals from the collection snapshot."""
        self._table.create(_add_up(_contributions(documents, 1)))

    def follow(self, delta: MergeDelta) -> None:
        """Retract the replaced documents and add the new ones."""
        adjustments = _contributions(delta.outgoing, -1).union(
            _contributions(delta.incoming, 1)
        )
        previous_totals = self._table.read(as_of=delta.version - 1)
        self._table.replace_all(
            delta.version, _add_up(previous_totals.unionByName(adjustments))
        )


def _add_up(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy("status").agg(
        F.sum("documents").alias("documents"),
        money_sum("total_sales").alias("total_sales"),
    )
    return totals.filter(F.col("documents") > 0)


def _contributions(documents: DataFrame, sign: int) -> DataFrame:
    amount = sign * read_money("total_amount")
    return documents.select(
        "status", F.lit(sign).alias("documents"), amount.alias("total_sales")
    )
