"""Ad hoc queries that compute individual KPIs from a shop folder without publishing a table.

They use the same definitions as the gold tables. See :class:`Mode` for the literal variants.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.layers import gold, kpis, silver, views
from orderlake.layers.mode import Mode
from orderlake.operators import totals
from orderlake.sources.shop import SNAPSHOT_DATE, Shop

_UNIT_KPIS = (
    "total_quantity_sold",
    "average_quantity_per_order",
    "total_items_all_orders",
    "average_items_per_order",
)


def order_kpi_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all order totals."""
    return _compute_order_kpi(spark, folder, "total_revenue")


def order_kpi_total_revenue_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Sum order totals, counting each once per order line."""
    return _compute_order_kpi(spark, folder, "total_revenue", Mode.LITERAL)


def order_kpi_total_quantity_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total units sold."""
    return _compute_order_kpi(spark, folder, "total_quantity_sold")


def order_kpi_average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order total."""
    return _compute_order_kpi(spark, folder, "average_order_value")


def order_kpi_average_order_value_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Divide line-weighted revenue by the number of distinct order IDs."""
    return _compute_order_kpi(spark, folder, "average_order_value", Mode.LITERAL)


def order_kpi_average_quantity_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average units per order, including orders without items."""
    return _compute_order_kpi(spark, folder, "average_quantity_per_order")


def order_kpi_average_quantity_per_order_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the average units per order ID, excluding orders without items."""
    return _compute_order_kpi(spark, folder, "average_quantity_per_order", Mode.LITERAL)


def order_kpi_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct order IDs."""
    return _compute_order_kpi(spark, folder, "total_orders")


def order_kpi_total_orders_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct order IDs that have items, treating null as one ID."""
    return _compute_order_kpi(spark, folder, "total_orders", Mode.LITERAL)


def order_kpi_total_items_all_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the item counts of all orders."""
    return _compute_order_kpi(spark, folder, "total_items_all_orders")


def order_kpi_total_items_all_orders_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the table-wide item count multiplied by the number of lines."""
    return _compute_order_kpi(spark, folder, "total_items_all_orders", Mode.LITERAL)


def order_kpi_average_fulfillment_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average days to ship across orders of any status."""
    return _compute_order_kpi(spark, folder, "average_fulfillment_time")


def order_kpi_average_fulfillment_time_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the average days to ship across order lines of any status."""
    return _compute_order_kpi(spark, folder, "average_fulfillment_time", Mode.LITERAL)


def order_kpi_shipment_status_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status."""
    return kpis.status_counts(views.distinct_orders(Shop(spark, folder).order_docs))


def order_kpi_shipment_status_count_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Count order lines by status."""
    return kpis.status_counts(_load_order_lines(spark, folder, Mode.LITERAL))


def sales_kpi_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all order totals."""
    return _compute_sales_kpi(spark, folder, "total_sales")


def sales_kpi_total_sales_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Return line-weighted revenue multiplied by the number of lines."""
    return _compute_sales_kpi(spark, folder, "total_sales", Mode.LITERAL)


def sales_kpi_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct order IDs."""
    return _compute_sales_kpi(spark, folder, "total_orders")


def sales_kpi_total_orders_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct order IDs that have items."""
    return _compute_sales_kpi(spark, folder, "total_orders", Mode.LITERAL)


def sales_kpi_average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order total."""
    return _compute_sales_kpi(spark, folder, "average_order_value")


def sales_kpi_average_order_value_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Divide literal-mode total sales by the number of distinct order IDs."""
    return _compute_sales_kpi(spark, folder, "average_order_value", Mode.LITERAL)


def sales_kpi_total_quantity_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total units sold."""
    return _compute_sales_kpi(spark, folder, "total_quantity_sold")


def sales_kpi_average_items_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average item count per order."""
    return _compute_sales_kpi(spark, folder, "average_items_per_order")


def sales_kpi_average_items_per_order_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Sum the table-wide item count over all lines and divide by the distinct order ID count."""
    return _compute_sales_kpi(spark, folder, "average_items_per_order", Mode.LITERAL)


def sales_kpi_order_fulfillment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of orders that are shipped or completed."""
    return _compute_sales_kpi(spark, folder, "order_fulfillment_rate")


def sales_kpi_order_fulfillment_rate_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the percentage of order lines that are shipped or completed."""
    return _compute_sales_kpi(spark, folder, "order_fulfillment_rate", Mode.LITERAL)


def sales_kpi_average_shipping_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average days to ship across shipped orders."""
    return _compute_sales_kpi(spark, folder, "average_shipping_time")


def sales_kpi_average_shipping_time_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return the average days to ship across shipped order lines."""
    return _compute_sales_kpi(spark, folder, "average_shipping_time", Mode.LITERAL)


def sales_kpi_total_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sum quantity times unit price for each product."""
    return kpis.product_revenue(silver.order_lines(Shop(spark, folder).order_docs))


def sales_kpi_total_revenue_by_product_literal(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Multiply each product's line count by the total line-weighted revenue."""
    return kpis.product_revenue(
        _load_order_lines(spark, folder, Mode.LITERAL), Mode.LITERAL
    )


def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customer IDs."""
    return _compute_customer_kpis(spark, folder, "total_customers")


def average_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average days since registration."""
    return _compute_customer_kpis(spark, folder, "average_tenure")


def registration_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest registration dates."""
    return _compute_customer_kpis(
        spark, folder, "first_registration_date", "latest_registration_date"
    )


def combine_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the order and customer KPIs into a single-row scorecard."""
    order_kpis = kpis.compute_kpis(
        kpis.order_rollup(_load_order_lines(spark, folder)), kpis.order_kpis()
    )
    return totals.combine_kpis(order_kpis, _compute_customer_kpis(spark, folder))


def attach_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the order analytics table, with the order KPIs repeated for each status."""
    return gold.orders_analytics(kpis.order_rollup(_load_order_lines(spark, folder)))


def attach_kpis_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the sales metrics table, with the sales KPIs repeated for each product."""
    lines = _load_order_lines(spark, folder)
    return gold.sales_metrics(kpis.order_rollup(lines), lines)


def _load_order_lines(
    spark: SparkSession, folder: str, mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    return silver.silver_orders(Shop(spark, folder).order_docs, mode)


def _load_kpi_rows(
    spark: SparkSession, folder: str, kpi_name: str, mode: Mode
) -> DataFrame:
    """Load a KPI's input rows, reading ``items`` only for quantity or line-weighted KPIs."""
    if mode is Mode.LITERAL or kpi_name in _UNIT_KPIS:
        return kpis.to_kpi_grain(_load_order_lines(spark, folder, mode), mode)
    return views.distinct_orders(Shop(spark, folder).order_docs)


def _compute_order_kpi(
    spark: SparkSession, folder: str, kpi_name: str, mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    return kpis.compute_kpis(
        _load_kpi_rows(spark, folder, kpi_name, mode), kpis.order_kpis(mode), kpi_name
    )


def _compute_sales_kpi(
    spark: SparkSession, folder: str, kpi_name: str, mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    return kpis.compute_kpis(
        _load_kpi_rows(spark, folder, kpi_name, mode), kpis.sales_kpis(mode), kpi_name
    )


def _compute_customer_kpis(
    spark: SparkSession, folder: str, *kpi_names: str
) -> DataFrame:
    customers = silver.silver_customers(Shop(spark, folder).customer_docs)
    return kpis.compute_kpis(customers, kpis.customer_kpis(SNAPSHOT_DATE), *kpi_names)
