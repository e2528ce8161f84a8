"""Queries for inspecting individual silver and gold transformations on a shop folder.

No tables are published. See :mod:`orderlake.plans.queries` for the complete tables.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.aggregates import money_sum
from orderlake.layers import gold, kpis, silver, views
from orderlake.layers.mode import Mode
from orderlake.operators import totals
from orderlake.scratch import materialize
from orderlake.sources.documents import with_oid
from orderlake.sources.shop import SNAPSHOT_DATE, Shop


def scan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw order documents."""
    return with_oid(Shop(spark, folder).order_docs)


def scan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw customer documents."""
    return with_oid(Shop(spark, folder).customer_docs)


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode raw items into rows, keeping one row for each order without items."""
    return silver.explode_items(scan_orders(spark, folder))


def explode_items_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Explode raw items into rows, dropping orders without items."""
    return silver.explode_items(scan_orders(spark, folder), Mode.LITERAL)


def project_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened order lines before cleaning."""
    return silver.project_order_lines(explode_items(spark, folder))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened order lines with parsed order and shipping dates."""
    return silver.normalize_dates(
        project_order_lines(spark, folder), silver.ORDER_DATES
    )


def fill_numeric_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with dates parsed and numeric nulls and NaNs replaced with 0."""
    return silver.fill_numeric_nulls(normalize_dates(spark, folder))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned, deduplicated order lines."""
    return silver.order_lines(Shop(spark, folder).order_docs)


def with_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated lines with the total quantity of their order."""
    return silver.with_item_count(materialize(dedupe_rows(spark, folder)))


def with_item_count_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines, before deduplication, with the table-wide quantity."""
    lines = silver.to_lines(
        silver.clean_order_fields(scan_orders(spark, folder)), Mode.LITERAL
    )
    return silver.with_item_count(lines, Mode.LITERAL)


def with_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return literal-mode lines with the table-wide sum of ``total_amount``."""
    lines = _load_order_lines(spark, folder, Mode.LITERAL)
    return totals.with_grand_total(lines, money_sum(), "total_sales")


def order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its item count."""
    return kpis.order_rollup(_load_order_lines(spark, folder))


def order_rollup_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the totals, quantities and item counts of literal-mode lines by order ID."""
    return kpis.order_rollup(
        _load_order_lines(spark, folder, Mode.LITERAL), Mode.LITERAL
    )


def with_fulfillment_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its days to ship."""
    return kpis.with_fulfillment_time(views.distinct_orders(scan_orders(spark, folder)))


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return only shipped orders."""
    return kpis.filter_status(views.distinct_orders(scan_orders(spark, folder)))


def flag_fulfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders, flagging those that are shipped or completed."""
    return kpis.flag_fulfilled(views.distinct_orders(scan_orders(spark, folder)))


def order_fulfillment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its item count, days to ship and fulfillment flags."""
    return gold.order_fulfillment(order_rollup(spark, folder))


def flatten_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened customer records before cleaning."""
    return silver.flatten_address(scan_customers(spark, folder))


def with_customer_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record with its full name."""
    return silver.with_customer_name(_load_customer_records(spark, folder))


def with_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record with its days since registration."""
    return kpis.with_tenure(_load_customer_records(spark, folder), SNAPSHOT_DATE)


def with_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record with its sales region."""
    return silver.with_region(
        _load_customer_records(spark, folder), Shop(spark, folder).state_regions
    )


def customers_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer directory with full name, sales region and tenure."""
    regions = Shop(spark, folder).state_regions
    return gold.customer_directory(
        _load_customer_records(spark, folder), regions, SNAPSHOT_DATE
    )


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to every matching customer record."""
    lines = materialize(_load_order_lines(spark, folder))
    return silver.join_customers(lines, _load_customer_records(spark, folder))


def _load_order_lines(
    spark: SparkSession, folder: str, mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    return silver.silver_orders(Shop(spark, folder).order_docs, mode)


def _load_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_customers(Shop(spark, folder).customer_docs)
