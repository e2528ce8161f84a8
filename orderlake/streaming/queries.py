"""Built-in queries that run the streaming jobs on a shop folder.

Each query replays the stored change feed or export as a file stream, processes all available data
and returns the job's output table, which is stored in the cluster's shared scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.scratch import new_scratch_path
from orderlake.sources.shop import Shop
from orderlake.streaming import feeds
from orderlake.streaming.deadlines import ShippingDeadlines
from orderlake.streaming.job import StreamJob
from orderlake.streaming.tables import ExportToBronze, NewOrderLines
from orderlake.streaming.totals import HourlyOrders, LiveStatusTotals, RegionalSales

NUM_BATCHES = 3


def stream_export_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest row per document into bronze as export files arrive."""
    job = ExportToBronze(spark, new_scratch_path(spark, "export-to-bronze"))
    archive = Shop(spark, folder).order_export
    return job.catch_up(
        feeds.replay_export(archive, f"{job.folder}/inbox", NUM_BATCHES)
    )


def stream_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append the cleaned, deduplicated lines of new orders to silver as they arrive."""
    return _backfill_order_changes(
        NewOrderLines(spark, new_scratch_path(spark, "new-order-lines")), folder
    )


def stream_regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Update sales totals per region as new orders arrive."""
    shop = Shop(spark, folder)
    job_folder = new_scratch_path(spark, "regional-sales")
    job = RegionalSales(spark, job_folder, shop.customer_source, shop.state_regions)
    return _backfill_order_changes(job, folder)


def stream_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts and amounts per order status."""
    order_docs = Shop(spark, folder).order_docs
    job = LiveStatusTotals(spark, new_scratch_path(spark, "status-totals"), order_docs)
    return _backfill_order_changes(job, folder)


def stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate new orders by event-time hour, counting those over a day late separately."""
    return _backfill_order_changes(
        HourlyOrders(spark, new_scratch_path(spark, "hourly-orders")), folder
    )


def stream_shipping_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert for each new order not fulfilled, cancelled or deleted within seven days."""
    return _backfill_order_changes(
        ShippingDeadlines(spark, new_scratch_path(spark, "deadlines")), folder
    )


def _backfill_order_changes(job: StreamJob, folder: str) -> DataFrame:
    changes = Shop(job.spark, folder).order_changes
    return job.catch_up(
        feeds.replay_order_changes(changes, f"{job.folder}/inbox", NUM_BATCHES)
    )
