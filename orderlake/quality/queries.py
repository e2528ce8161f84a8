"""Predefined data quality reports for a shop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.layers import silver, views
from orderlake.operators.layout import repartition_if_needed
from orderlake.plans.lake import Lake
from orderlake.quality import (
    duplicates,
    identities,
    profiling,
    reconciliation,
    validation,
)
from orderlake.sources.shop import SNAPSHOT_DATE, Shop


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine order documents that cleaning would alter and return their rule violations."""
    checked_df = validation.check_orders(
        repartition_if_needed(Shop(spark, folder).order_docs, "_id")
    )
    invalid_df = validation.quarantine(
        Lake.scratch(spark), checked_df, "valid_orders", "invalid_orders"
    )
    return validation.explode_violations(invalid_df, "order_id")


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine customer documents that fail validation and return their rule violations."""
    shop = Shop(spark, folder)
    lake = Lake.scratch(spark)
    checked_df = validation.check_customers(
        shop.customer_docs, shop.state_regions, SNAPSHOT_DATE
    )
    invalid_df = validation.quarantine(
        lake, checked_df, "valid_customers", "invalid_customers"
    )
    return validation.explode_violations(invalid_df, "customer_id")


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """List orders whose charged total does not match the sum of their line items."""
    return reconciliation.find_mismatched_totals(Shop(spark, folder).order_docs)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly row counts and amounts from bronze to gold to show drops and fan-out."""
    shop = Shop(spark, folder)
    customers = silver.silver_customers(shop.customer_docs)
    return reconciliation.reconcile_layer_totals(shop.order_docs, customers)


def reconcile_export(spark: SparkSession, folder: str) -> DataFrame:
    """List exported orders that are missing from the collection or differ from it."""
    shop = Shop(spark, folder)
    return reconciliation.find_export_differences(
        repartition_if_needed(shop.order_export, "line_id"), shop.order_docs
    )


def unmatched_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List customer ids that have orders but no customer record, or a record but no orders."""
    shop = Shop(spark, folder)
    orders = views.distinct_orders(shop.order_docs)
    return reconciliation.find_unmatched_customers(orders, shop.customer_docs)


def conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """List order and customer ids that still have multiple versions after deduplication."""
    shop = Shop(spark, folder)
    return _union_collections(
        duplicates.find_conflicting_versions(
            views.distinct_orders(shop.order_docs), "order_id"
        ),
        duplicates.find_conflicting_versions(
            silver.silver_customers(shop.customer_docs), "customer_id"
        ),
    )


def suspected_double_orders(spark: SparkSession, folder: str) -> DataFrame:
    """List suspected duplicate orders that were resubmitted under a different order id."""
    orders = views.current_orders(Shop(spark, folder).order_docs, keep=["items"])
    return duplicates.find_duplicate_orders(orders)


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids that are transitively linked by shared emails or phone numbers."""
    return identities.resolve_identities(Shop(spark, folder).customer_docs)


def profile_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the silver order lines."""
    lines = silver.order_lines(Shop(spark, folder).order_docs)
    return profiling.profile_columns(
        lines.withColumnRenamed("Product_id", "product_id")
    )


def export_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """List every field path in the order and customer exports with its observed JSON types."""
    shop = Shop(spark, folder)
    exports = (
        repartition_if_needed(lines, "line_id")
        for lines in (shop.order_export, shop.customer_export)
    )
    return _union_collections(*map(profiling.field_census, exports))


def _union_collections(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.select(F.lit("orders").alias("collection"), "*").unionByName(
        customers.select(F.lit("customers").alias("collection"), "*")
    )
