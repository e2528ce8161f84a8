"""Orders and their sales stored by month, with a backfill that rewrites only affected months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlake.changes import feed
from orderlake.functions.cleaning import read_date
from orderlake.layers import gold, views
from orderlake.operators.skew import KeySet
from orderlake.schemas import ORDER_FIELDS, SILVER_ORDER_LINE
from orderlake.scratch import materialize
from orderlake.sources.keyed_table import KeyedTable

UNDATED_PERIOD = "undated"

_SALES_SCHEMA = (
    "year int, month int, total_sales decimal(38,2), total_orders bigint, period string"
)


class MonthlyLedger:
    """Versioned ``orders`` and ``sales`` tables keyed by ``period``, such as 2024-05.

    Revision 0 is the initial snapshot. Each later revision replaces whole months atomically.
    Rerunning a committed revision is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str):
        order_schema = StructType([SILVER_ORDER_LINE[name] for name in ORDER_FIELDS])
        order_schema.add("period", StringType())
        self.orders = KeyedTable(
            spark, f"{folder}/orders", order_schema, "period", folder_per_key=True
        )
        self.sales = KeyedTable(
            spark, f"{folder}/sales", StructType.fromDDL(_SALES_SCHEMA), "period"
        )

    def publish(self, order_docs: DataFrame) -> None:
        """Write revision 0, unless it already exists."""
        if self.sales.version() is None:
            self.orders.replace_all(
                0, views.distinct_orders(_with_period(order_docs), ["period"])
            )
            self.sales.replace_all(0, _monthly_sales(self.orders.read()))

    def restate(
        self, revision: int, order_docs: DataFrame, order_changes: DataFrame
    ) -> None:
        """Rebuild the months affected by the feed, removing any left without orders.

        ``order_changes`` must be the entire feed since ``order_docs`` was published.
        """
        current_revision = self.sales.version()
        if current_revision is None or revision > current_revision + 1:
            raise ValueError(f"revision {revision - 1} has not been stored")
        if revision <= current_revision:
            return
        headers = order_docs.select("_id", *ORDER_FIELDS)
        affected_periods = materialize(_find_affected_periods(headers, order_changes))
        current_docs = _with_period(
            feed.apply_changes_to_snapshot(headers, order_changes)
        )
        affected_docs = KeySet(affected_periods, "period").keep(current_docs)
        orders = materialize(views.distinct_orders(affected_docs, ["period"]))
        self.orders.replace_keys(revision, affected_periods, orders)
        self.sales.replace_keys(revision, affected_periods, _monthly_sales(orders))

    def restatements(self, revision: int) -> DataFrame:
        """Return the months whose sales or order count changed in the given revision."""
        before = self.sales.read(as_of=revision - 1).alias("before")
        after = self.sales.read(as_of=revision).alias("after")
        comparison = before.join(after, "period", "full").select(
            F.coalesce("before.year", "after.year").alias("year"),
            F.coalesce("before.month", "after.month").alias("month"),
            F.col("before.total_sales").alias("sales_before"),
            F.col("after.total_sales").alias("sales_after"),
            F.col("before.total_orders").alias("orders_before"),
            F.col("after.total_orders").alias("orders_after"),
        )
        return comparison.fillna(0, comparison.columns[2:]).filter(
            "sales_before != sales_after OR orders_before != orders_after"
        )


def _to_period(date_col: Column) -> Column:
    return F.coalesce(F.substring(date_col.cast("string"), 1, 7), F.lit(UNDATED_PERIOD))


def _with_period(documents: DataFrame) -> DataFrame:
    return documents.withColumn("period", _to_period(read_date("order_date")))


def _monthly_sales(orders: DataFrame) -> DataFrame:
    month_start = F.make_date("year", "month", F.lit(1))
    return gold.sales_trend_monthly(orders).withColumn(
        "period", _to_period(month_start)
    )


def _find_affected_periods(
    order_docs: DataFrame, order_changes: DataFrame
) -> DataFrame:
    """Return every period a changed document belonged to, originally or after any change."""
    versions = feed.get_effective_changes(order_changes).select("oid", "order_date")
    changed_ids = versions.select("oid").distinct()
    originals = order_docs.select("_id.oid", "order_date").join(
        changed_ids, "oid", "left_semi"
    )
    return _with_period(originals.union(versions)).select("period").distinct()
