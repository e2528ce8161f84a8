"""Gold layer: the published reporting tables.

``orders`` is always the result of :func:`orderlake.layers.kpis.to_kpi_grain` on the silver lines.
It is a separate argument so that a refresh can compute it once for all tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_mean, money_sum
from orderlake.functions.derived import SHIPPED, full_name, has_status, order_year
from orderlake.layers import kpis, silver
from orderlake.layers.mode import Mode
from orderlake.operators.skew import HotKeys
from orderlake.operators.totals import attach_kpis, attach_kpis_outer
from orderlake.scratch import materialize


def orders_analytics(orders: DataFrame, mode: Mode = Mode.DOCUMENTED) -> DataFrame:
    """Return counts per status with the overall order KPIs. Empty input yields no rows."""
    return attach_kpis(
        kpis.compute_kpis(orders, kpis.order_kpis(mode)), kpis.status_counts(orders)
    )


def sales_metrics(
    orders: DataFrame, lines: DataFrame, mode: Mode = Mode.DOCUMENTED
) -> DataFrame:
    """Return revenue per product with the overall sales KPIs, or one row if there are no products."""
    overall_kpis = kpis.compute_kpis(orders, kpis.sales_kpis(mode))
    return attach_kpis_outer(overall_kpis, kpis.product_revenue(lines, mode))


def kpi_tables(
    orders: DataFrame, lines: DataFrame, mode: Mode = Mode.DOCUMENTED
) -> tuple[DataFrame, DataFrame]:
    """Build :func:`orders_analytics` and :func:`sales_metrics`, computing all KPIs in one pass."""
    kpi_structs = (
        F.struct(*(expr.alias(name) for name, expr in kpi_exprs.items()))
        for kpi_exprs in (
            kpis.order_kpis(mode, orders.columns),
            kpis.sales_kpis(mode, orders.columns),
        )
    )
    overall_kpis = materialize(orders.agg(*kpi_structs).toDF("orders", "sales"))
    revenue_by_product = kpis.product_revenue(
        lines, mode, overall_kpis.select("orders.total_revenue")
    )
    return (
        attach_kpis(overall_kpis.select("orders.*"), kpis.status_counts(orders)),
        attach_kpis_outer(
            overall_kpis.select("sales.*"), materialize(revenue_by_product)
        ),
    )


def customer_kpis(customers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row with the customer count, average tenure and registration date range."""
    return kpis.compute_kpis(customers, kpis.customer_kpis(as_of))


def order_details(
    orders: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each order to every matching customer record, adding name, email and region (state)."""
    contacts = silver.with_region(customers).select(
        "customer_id",
        full_name().alias("customer_name"),
        F.col("email").alias("customer_email"),
        "region",
    )
    joined = silver.join_customers(orders, contacts, hot_keys)
    return joined.select(*orders.columns, *contacts.columns[1:])


def regional_sales(details: DataFrame) -> DataFrame:
    """Aggregate :func:`order_details` into sales, order count and order date range per region."""
    return details.groupBy("region").agg(
        *_sales_and_order_aggs(details),
        money_mean().alias("average_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def sales_by_customer(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by ``customer_id``, including unknown and null IDs."""
    return orders.groupBy("customer_id").agg(*_sales_and_order_aggs(orders))


def sales_trend_monthly(orders: DataFrame) -> DataFrame:
    """Aggregate sales for each calendar month with orders. Null dates form a separate group."""
    month = F.month("order_date").alias("month")
    return orders.groupBy(order_year(), month).agg(*_sales_and_order_aggs(orders))


def sales_trend_yearly(orders: DataFrame) -> DataFrame:
    """Aggregate sales for each calendar year with orders. Null dates form a separate group."""
    return orders.groupBy(order_year()).agg(*_sales_and_order_aggs(orders))


def order_fulfillment(orders: DataFrame) -> DataFrame:
    """Add ``fulfillment_time``, ``is_shipped`` and ``is_fulfilled`` to each order."""
    enriched = kpis.with_fulfillment_time(orders)
    return kpis.flag_fulfilled(enriched.withColumn("is_shipped", has_status([SHIPPED])))


def customer_directory(
    customers: DataFrame, state_regions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each customer record with its full name, sales region and tenure."""
    enriched = kpis.with_tenure(silver.with_region(customers, state_regions), as_of)
    name = full_name().alias("customer_name")
    return enriched.select(
        "customer_id", name, "state", "region", "registration_date", "tenure"
    )


def _sales_and_order_aggs(df: DataFrame) -> list[Column]:
    return [
        money_sum().alias("total_sales"),
        kpis.order_count(df.columns).alias("total_orders"),
    ]
