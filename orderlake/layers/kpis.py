"""KPI definitions as named aggregate expressions, so any subset can be computed in one pass."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_mean, money_sum, safe_divide
from orderlake.functions.derived import (
    FULFILLED_STATUSES,
    SHIPPED,
    days_to_ship,
    days_until,
    has_status,
    line_revenue,
)
from orderlake.layers.mode import Mode
from orderlake.operators.key_filter import KeyFilter
from orderlake.operators.skew import is_broadcastable
from orderlake.operators.totals import attach_kpis
from orderlake.schemas import MONEY_TOTAL, ORDER_FIELDS

_SHARED_ORDER_ID_COL = "_shares_number"


def with_fulfillment_time(orders: DataFrame) -> DataFrame:
    """Add ``fulfillment_time``, the days from order date to shipping date."""
    return orders.withColumn("fulfillment_time", days_to_ship())


def with_tenure(customers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``tenure``, the days from registration to ``as_of`` (default: today)."""
    return customers.withColumn("tenure", days_until(as_of, "registration_date"))


def filter_status(orders: DataFrame, status: str = SHIPPED) -> DataFrame:
    """Filter to rows that match ``status`` exactly."""
    return orders.filter(F.col("status") == status)


def flag_fulfilled(
    orders: DataFrame, statuses: Sequence[str] = FULFILLED_STATUSES
) -> DataFrame:
    """Add ``is_fulfilled``, which is false for a null status."""
    return orders.withColumn("is_fulfilled", has_status(statuses))


def order_rollup(lines: DataFrame, mode: Mode = Mode.DOCUMENTED) -> DataFrame:
    """Roll up silver lines to one row per order. Literal mode sums them by ``order_id``."""
    if Mode(mode) is Mode.LITERAL:
        return lines.groupBy("order_id").agg(
            money_sum().alias("order_total"),
            F.sum("quantity").alias("order_quantity"),
            _decimal_item_sum().alias("total_items"),
        )
    return lines.select(*ORDER_FIELDS, "item_count").distinct()


def to_kpi_grain(lines: DataFrame, mode: Mode = Mode.DOCUMENTED) -> DataFrame:
    """Return rows at the KPI grain: one per order, or one per line in literal mode."""
    return lines if Mode(mode) is Mode.LITERAL else order_rollup(lines)


def flag_shared_order_ids(materialized_orders: DataFrame) -> DataFrame:
    """Flag rows whose ``order_id`` may be duplicated. Small tables are returned unchanged."""
    if is_broadcastable(materialized_orders):
        return materialized_orders
    return KeyFilter.of(materialized_orders, ["order_id"], min_rows=2).mark(
        materialized_orders, _SHARED_ORDER_ID_COL
    )


def order_count(columns: Sequence[str] = ()) -> Column:
    """Build an exact distinct count of order IDs for an input with the given columns.

    After :func:`flag_shared_order_ids`, only flagged IDs are shuffled, since the rest are unique.
    """
    if _SHARED_ORDER_ID_COL not in columns:
        return F.count_distinct("order_id")
    is_shared = F.col(_SHARED_ORDER_ID_COL)
    order_id = F.col("order_id")
    return F.count(F.when(~is_shared, order_id)) + F.count_distinct(
        F.when(is_shared, order_id)
    )


def order_kpis(
    mode: Mode = Mode.DOCUMENTED, columns: Sequence[str] = ()
) -> dict[str, Column]:
    """Define revenue, quantity and fulfillment KPIs over :func:`to_kpi_grain` rows with ``columns``."""
    order_id_count = order_count(columns)
    if Mode(mode) is Mode.LITERAL:
        total_quantity = F.sum("quantity")
        total_items = _decimal_item_sum()
        # Lines with a null order_id together count as one additional order.
        total_orders = order_id_count + (F.count("*") > F.count("order_id")).cast(
            "bigint"
        )
        divisor = total_orders
    else:
        total_quantity = total_items = F.sum("item_count")
        total_orders = order_id_count
        divisor = F.count("*")
    return {
        "total_revenue": money_sum(),
        "total_quantity_sold": total_quantity,
        "average_order_value": safe_divide(money_sum(), divisor),
        "average_quantity_per_order": safe_divide(total_quantity, divisor),
        "total_orders": total_orders,
        "total_items_all_orders": total_items,
        "average_fulfillment_time": F.avg(days_to_ship()),
    }


def sales_kpis(
    mode: Mode = Mode.DOCUMENTED, columns: Sequence[str] = ()
) -> dict[str, Column]:
    """Define sales, fulfillment and shipping KPIs over :func:`to_kpi_grain` rows with ``columns``."""
    row_count = F.count("*")
    total_orders = order_count(columns)
    if Mode(mode) is Mode.LITERAL:
        total_sales = (F.sum("total_amount") * row_count).cast(MONEY_TOTAL)
        total_quantity = F.sum("quantity")
        avg_order_value = safe_divide(total_sales, total_orders)
        items_per_order = safe_divide(_decimal_item_sum(), total_orders)
    else:
        total_sales = money_sum()
        total_quantity = F.sum("item_count")
        avg_order_value = money_mean()
        items_per_order = safe_divide(total_quantity, row_count)
    return {
        "total_sales": total_sales,
        "total_orders": total_orders,
        "average_order_value": avg_order_value,
        "total_quantity_sold": total_quantity,
        "average_items_per_order": items_per_order,
        "order_fulfillment_rate": safe_divide(
            100 * F.count_if(has_status(FULFILLED_STATUSES)), row_count
        ),
        "average_shipping_time": F.avg(F.when(has_status([SHIPPED]), days_to_ship())),
    }


def customer_kpis(as_of: date | None = None) -> dict[str, Column]:
    """Define customer count, tenure and registration KPIs over silver customer records."""
    return {
        "total_customers": F.count_distinct("customer_id"),
        "average_tenure": F.avg(days_until(as_of, "registration_date")),
        "first_registration_date": F.min("registration_date"),
        "latest_registration_date": F.max("registration_date"),
    }


def compute_kpis(
    df: DataFrame, kpi_exprs: Mapping[str, Column], *kpi_names: str
) -> DataFrame:
    """Compute the named KPIs (default: all) as a single row."""
    return df.agg(*(kpi_exprs[name].alias(name) for name in kpi_names or kpi_exprs))


def status_counts(df: DataFrame) -> DataFrame:
    """Count :func:`to_kpi_grain` rows by status, including null."""
    return (
        df.groupBy("status").count().withColumnRenamed("count", "shipment_status_count")
    )


def product_revenue(
    lines: DataFrame,
    mode: Mode = Mode.DOCUMENTED,
    total_revenue: DataFrame | None = None,
) -> DataFrame:
    """Compute revenue per product.

    Literal mode attributes the table-wide revenue to every line. If it is already computed, pass
    it as ``total_revenue``, a DataFrame with one row and one column.
    """
    product_id = F.col("Product_id").alias("product_id")
    if Mode(mode) is Mode.LITERAL:
        total_revenue = (
            lines.agg(money_sum()) if total_revenue is None else total_revenue
        )
        # Limit the decimal precision so the multiplication below keeps two decimal places.
        grand_total = total_revenue.toDF("sales").select(
            F.col("sales").cast("decimal(28,2)")
        )
        attributed_revenue = (F.col("sales") * F.col("count")).cast(MONEY_TOTAL)
        per_product = attach_kpis(grand_total, lines.groupBy(product_id).count())
        return per_product.select(
            "product_id", attributed_revenue.alias("total_revenue_by_product")
        )
    # Exclude placeholder lines from orders without items, which would appear as a null product.
    sales_lines = lines.filter(
        F.col("Product_id").isNotNull() | (F.col("quantity") != 0)
    )
    return sales_lines.groupBy(product_id).agg(
        money_sum(line_revenue()).alias("total_revenue_by_product")
    )


def _decimal_item_sum() -> Column:
    """Sum ``item_count`` as a decimal; in literal mode it grows quadratically and can overflow bigint."""
    return F.sum(F.col("item_count").cast("decimal(28,0)"))
