"""Predefined queries that run the change feed jobs on a shop folder.

Queries that maintain tables create them in the cluster's shared scratch directory and replay the
stored feed in batches, in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.changes import erasure, feed, followers, history
from orderlake.changes.mirror import DocumentMirror
from orderlake.changes.restatement import MonthlyLedger
from orderlake.layers import silver
from orderlake.plans.lake import Lake
from orderlake.plans.refresh import load_customers
from orderlake.scratch import new_scratch_path
from orderlake.sources.shop import Shop

NUM_BATCHES = 3


def merge_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order feed into bronze instead of reloading the collection."""
    shop = Shop(spark, folder)
    mirror = DocumentMirror(new_scratch_path(spark, "bronze-orders"), shop.order_docs)
    for batch in feed.split_by_arrival(shop.order_changes, NUM_BATCHES):
        mirror.apply(batch)
    return mirror.documents()


def incremental_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the silver order lines, rebuilding only changed orders."""
    shop = Shop(spark, folder)
    return _maintain_silver(
        shop.order_docs, shop.order_changes, followers.ORDER_LINES_SPEC
    )


def upsert_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the silver customers, rebuilding only changed records."""
    shop = Shop(spark, folder)
    return _maintain_silver(
        shop.customer_docs, shop.customer_changes, followers.CUSTOMER_RECORDS_SPEC
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an SCD Type 2 history of customer addresses."""
    shop = Shop(spark, folder)
    addresses = history.AddressHistory(
        new_scratch_path(spark, "addresses"), shop.customer_docs
    )
    for batch in feed.split_by_arrival(shop.customer_changes, NUM_BATCHES):
        addresses.apply(batch)
    return addresses.read()


def restate_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the months affected by the feed and report how their sales changed."""
    shop = Shop(spark, folder)
    ledger = MonthlyLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.publish(shop.order_docs)
    ledger.restate(1, shop.order_docs, shop.order_changes)
    return ledger.restatements(1)


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the customers deleted at the source from every layer, and count the rows affected."""
    shop = Shop(spark, folder)
    lake = Lake.scratch(spark)
    customers = load_customers(lake, shop.customer_source)
    order_lines = lake.write("silver_orders", silver.silver_orders(shop.order_docs))
    lake.write("customer_orders", silver.customer_orders(order_lines, customers))
    deleted_ids = erasure.find_deleted_customer_ids(
        shop.customer_docs, shop.customer_changes
    )
    return erasure.erase_customers(lake, deleted_ids, request="deleted-at-source")


def orders_with_state_as_placed(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each new order with its customer's state at order time and current state."""
    shop = Shop(spark, folder)
    orders = feed.placed_orders(shop.order_changes)
    return history.with_state_at_order_time(
        orders, shop.customer_docs, shop.customer_changes
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and duration of order status transitions."""
    return history.status_transitions(Shop(spark, folder).order_changes)


def _maintain_silver(
    documents: DataFrame, changes: DataFrame, spec: followers.SilverTableSpec
) -> DataFrame:
    root = new_scratch_path(documents.sparkSession, "incremental")
    table = followers.IncrementalSilverTable(
        documents.sparkSession, f"{root}/silver", spec
    )
    mirror = DocumentMirror(f"{root}/bronze", documents, [table])
    for batch in feed.split_by_arrival(changes, NUM_BATCHES):
        mirror.apply(batch)
    return table.read()
