"""Streaming jobs that maintain small tables of running aggregates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlake.changes import feed
from orderlake.changes.followers import StatusTotals
from orderlake.changes.mirror import DocumentMirror
from orderlake.functions.aggregates import money_sum, safe_divide
from orderlake.functions.cleaning import read_money
from orderlake.layers import views
from orderlake.operators.skew import KeySet
from orderlake.parallel import run_concurrently
from orderlake.schemas import ORDER_DOCUMENT, build_change_schema
from orderlake.scratch import materialize
from orderlake.sources.documents import Source, scan_customers
from orderlake.streaming.job import StreamJob, VersionedStreamJob


class RegionalSales(VersionedStreamJob):
    """Aggregates sales from new orders by the customer's sales region.

    Each micro-batch looks up its customers as of processing time. If the collection is
    clustered by ``customer_id``, the lookup skips most other data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: Source,
        state_regions: DataFrame,
    ):
        super().__init__(spark, folder)
        self._customers = customers
        self._state_regions = state_regions
        self._totals = self.table(
            "regional_sales",
            "region string, order_count bigint, total_sales decimal(38,2),"
            " average_order_value double, first_order_date date, last_order_date date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return views.distinct_orders(feed.get_inserted_documents(stream)).select(
            "customer_id",
            F.lit(1).alias("order_count"),
            F.col("total_amount").alias("total_sales"),
            F.col("order_date").alias("first_order_date"),
            F.col("order_date").alias("last_order_date"),
        )

    def store(self, batch: DataFrame, version: int) -> None:
        # Pre-aggregate to one row per customer so that high-volume customers cannot skew the join.
        customer_totals = materialize(self._add_up(batch, "customer_id"))
        customer_docs = KeySet(customer_totals, "customer_id").keep(
            scan_customers(self.spark, self._customers)
        )
        regions = views.customer_regions(customer_docs, self._state_regions)
        incoming = customer_totals.join(regions, "customer_id", "left")
        combined = self._totals.read(as_of=version - 1).unionByName(
            incoming, allowMissingColumns=True
        )
        self._totals.replace_all(version, self._add_up(combined, "region"))

    def result(self) -> DataFrame:
        return self._totals.read()

    @staticmethod
    def _add_up(totals: DataFrame, key: str) -> DataFrame:
        return totals.groupBy(key).agg(
            F.sum("order_count").alias("order_count"),
            money_sum("total_sales").alias("total_sales"),
            safe_divide(F.sum("total_sales"), F.sum("order_count")).alias(
                "average_order_value"
            ),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )


class HourlyOrders(VersionedStreamJob):
    """Aggregates new orders by event-time hour. Late arrivals are counted and stored separately."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_threshold: timedelta = timedelta(days=1),
    ):
        super().__init__(spark, folder)
        self._is_late = F.col("received_at") - F.col("changed_at") > late_threshold
        self._hours = self.table(
            "hourly_orders",
            "hour_start timestamp_ntz, order_count bigint, total_sales decimal(38,2),"
            " late_orders bigint, late_sales decimal(38,2)",
        )
        self.late_changes = self.table(
            "late_changes", build_change_schema(ORDER_DOCUMENT)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(feed.is_insert()).dropDuplicates(["change_id"])

    def store(self, batch: DataFrame, version: int) -> None:
        inserts = materialize(batch)
        combined = self._hours.read(as_of=version - 1).unionByName(
            self._contributions(inserts)
        )
        sums = (
            F.sum(name).alias(name) for name in combined.columns if name != "hour_start"
        )
        hourly_totals = combined.groupBy("hour_start").agg(*sums)
        run_concurrently(
            self.spark,
            lambda: self._hours.replace_all(version, hourly_totals),
            lambda: self.late_changes.append(version, inserts.filter(self._is_late)),
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    def _contributions(self, inserts: DataFrame) -> DataFrame:
        # Avoid date_trunc, which converts via the session time zone and is affected by DST gaps.
        midnight = F.col("changed_at").cast("date").cast("timestamp_ntz")
        hour_start = midnight + F.make_dt_interval(hours=F.hour("changed_at"))
        late_flag = self._is_late.cast("int")
        amount = read_money("full_document.total_amount")
        return inserts.select(
            hour_start.alias("hour_start"),
            (1 - late_flag).alias("order_count"),
            ((1 - late_flag) * amount).alias("total_sales"),
            late_flag.alias("late_orders"),
            (late_flag * amount).alias("late_sales"),
        )


class LiveStatusTotals(StreamJob):
    """Maintains document counts and sales per status from a snapshot and its change feed."""

    def __init__(self, spark: SparkSession, folder: str, order_docs: DataFrame):
        super().__init__(spark, folder)
        self._totals = StatusTotals(spark, f"{folder}/status_totals")
        statuses = order_docs.select("_id", "status", "total_amount")
        self._mirror = DocumentMirror(
            f"{folder}/order_statuses", statuses, [self._totals]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch, _: self._mirror.apply(batch)
        )

    def result(self) -> DataFrame:
        return self._totals.read()
