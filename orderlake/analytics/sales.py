"""Sales aggregations by time period and geography."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, safe_divide
from orderlake.functions.derived import order_month, order_year
from orderlake.operators.calendar import (
    build_daily_series,
    build_date_spine,
    explode_events,
)
from orderlake.scratch import materialize


def sales_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of sales and exact distinct buyer counts over ``region``, year and status.

    ``rollup_level`` is a bitmask of rolled-up dimensions: 4 for region, 2 for year, 1 for status.
    Each customer has one region, so buyer counts are additive across regions and only four of the
    eight grouping sets need a distinct count.
    """
    per_customer = orders.groupBy("region", order_year(), "status", "customer_id").agg(
        F.count("*").alias("order_count"), money_sum().alias("total_sales")
    )
    sums = [F.sum(name).alias(name) for name in ("order_count", "total_sales")]
    grouping_sets = (["year", "status"], ["year"], ["status"], [])
    per_region = per_customer.groupingSets(
        [["region", *columns] for columns in grouping_sets], "region", "year", "status"
    ).agg(
        F.grouping_id().alias("level"),
        *sums,
        F.count_distinct("customer_id").alias("customers"),
    )
    group_keys = ["level", "year", "status"]
    cube = per_region.groupingSets(
        [["region", *group_keys], group_keys], "region", *group_keys
    ).agg(
        F.grouping("region").alias("all_regions"),
        *sums,
        F.sum("customers").alias("customers"),
    )
    return cube.select(
        (4 * F.col("all_regions") + F.col("level")).cast("int").alias("rollup_level"),
        "region",
        "year",
        "status",
        "order_count",
        "total_sales",
        safe_divide("total_sales", "order_count").alias("average_order_value"),
        "customers",
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Compute sales per calendar day, with rolling 7-day, 28-day and year-to-date metrics.

    Rolling metrics are running sums of deltas, which avoids replicating orders into every window.
    Each order is added on its order date and subtracted when it leaves the window. A customer is
    counted only for days not already covered by their previous purchase.
    """
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    customer_days = materialize(
        dated_orders.groupBy("customer_id", F.col("order_date").alias("day")).agg(
            F.count("*").alias("orders"), money_sum().alias("sales")
        )
    )
    day, sales = F.col("day"), F.col("sales")
    # Each customer has at most one row per day, so the date range bounds the window partition size.
    previous_order_date = F.lag(day).over(
        Window.partitionBy("customer_id").orderBy(day)
    )
    buyers = customer_days.filter(F.col("customer_id").isNotNull()).withColumn(
        "previous", previous_order_date
    )
    customer_events = explode_events(
        buyers,
        (F.greatest(day, F.col("previous") + 28), {"customers_28d": F.lit(1)}),
        (day + 28, {"customers_28d": F.lit(-1)}),
    )
    daily_totals = customer_days.groupBy(day).agg(
        F.sum("orders").alias("orders"), F.sum(sales).alias("sales")
    )
    sales_deltas = dict.fromkeys(["total_sales", "sales_7d", "sales_28d"], sales)
    sales_events = explode_events(
        daily_totals,
        (day, {"order_count": F.col("orders"), **sales_deltas}),
        (day + 7, {"sales_7d": -sales}),
        (day + 28, {"sales_28d": -sales}),
    )
    events = sales_events.unionByName(customer_events, allowMissingColumns=True)
    series = build_daily_series(
        build_date_spine(customer_days),
        events,
        ["sales_7d", "sales_28d", "customers_28d"],
    )
    year_to_date = F.sum("total_sales").over(
        Window.partitionBy(F.year(day)).orderBy(day)
    )
    return series.select(
        day.alias("sales_date"),
        "order_count",
        *sales_deltas,
        year_to_date.alias("sales_ytd"),
        "customers_28d",
    )


def monthly_growth(orders: DataFrame, by: str = "state") -> DataFrame:
    """Compute monthly sales per group with month-over-month and year-over-year growth."""
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    monthly_sales = dated_orders.groupBy(by, order_month()).agg(
        money_sum().alias("total_sales")
    )
    month_window = Window.partitionBy(by).orderBy(
        12 * F.year("order_month") + F.month("order_month")
    )

    def lag_sales(months: int) -> Column:
        return F.max("total_sales").over(month_window.rangeBetween(-months, -months))

    def compute_growth(baseline: str) -> Column:
        return F.when(
            F.col(baseline) > 0,
            safe_divide(F.col("total_sales") - F.col(baseline), baseline),
        )

    with_baselines = monthly_sales.select(
        "*",
        lag_sales(1).alias("previous_month_sales"),
        lag_sales(12).alias("previous_year_sales"),
    )
    return with_baselines.select(
        "*",
        compute_growth("previous_month_sales").alias("month_growth"),
        compute_growth("previous_year_sales").alias("year_growth"),
    )
