"""Shipping time and order backlog metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, zero_if_null, safe_divide
from orderlake.functions.derived import (
    BACKLOG_STATUSES,
    days_to_ship,
    has_status,
    order_year,
)
from orderlake.layers import kpis
from orderlake.operators.calendar import (
    build_daily_series,
    build_date_spine,
    explode_events,
)
from orderlake.scratch import materialize


def shipping_percentiles(
    orders: DataFrame, by: str = "state", late_after_days: int = 7
) -> DataFrame:
    """Compute exact days-to-ship percentiles for shipped orders, per group and year.

    Orders are pre-aggregated by days to ship, so the window runs on a histogram, not raw orders.
    """
    shipped_orders = kpis.filter_status(orders).filter(days_to_ship().isNotNull())
    histogram = shipped_orders.groupBy(
        by, order_year(), days_to_ship().alias("days")
    ).count()
    window = Window.partitionBy(by, "year")
    days = F.col("days")
    count = F.col("count")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(count).over(window.orderBy(days)),
            "all": F.sum(count).over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_percentile = 100 * F.col("reached") >= percent * F.col("all")
        return F.min(F.when(meets_percentile, days)).alias(f"p{percent}_days")

    return cumulative.groupBy(by, "year").agg(
        F.sum(count).alias("shipped_orders"),
        safe_divide(F.sum(days * count), F.sum(count)).alias("mean_days"),
        *map(compute_percentile, (50, 90, 99)),
        zero_if_null(F.sum(F.when(days > late_after_days, count))).alias("late_orders"),
    )


def backlog(orders: DataFrame) -> DataFrame:
    """Compute the count and value of orders awaiting shipment for each calendar day.

    An order enters the backlog on its order date and leaves on its shipping date. Running sums
    over these two events avoid a range join of each order to every day it was open.
    """
    order_date = F.col("order_date")
    shipping_date = F.col("shipping_date")
    is_open = (
        order_date.isNotNull() & shipping_date.isNull() & has_status(BACKLOG_STATUSES)
    )
    intervals = (
        orders.filter((shipping_date >= order_date) | is_open)
        .groupBy(order_date, shipping_date)
        .agg(F.count("*").alias("orders"), money_sum().alias("amount"))
    )
    order_count = F.col("orders")
    deltas = {
        "open_orders": order_count,
        "open_amount": F.col("amount"),
        "summed_order_days": order_count * F.unix_date(order_date),
    }
    events = explode_events(
        materialize(intervals),
        (order_date, {"placed": order_count, **deltas}),
        (
            shipping_date,
            {
                "shipped": order_count,
                **{name: -value for name, value in deltas.items()},
            },
        ),
    )
    total_age_days = F.col("open_orders") * F.unix_date("day") - F.col(
        "summed_order_days"
    )
    return build_daily_series(build_date_spine(events), events, list(deltas)).select(
        F.col("day").alias("backlog_date"),
        "placed",
        "shipped",
        "open_orders",
        "open_amount",
        safe_divide(total_age_days, "open_orders").alias("mean_age_days"),
    )
