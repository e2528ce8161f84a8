"""Customer analytics: lifetime metrics, order sequences, RFM scores, retention and outliers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.analytics.products import filter_lines_with_product
from orderlake.functions.aggregates import money_sum, safe_divide
from orderlake.functions.cleaning import read_date
from orderlake.functions.derived import days_until, line_revenue, order_month
from orderlake.operators.ordered import (
    group_sum,
    previous_non_null,
    row_number,
    running_sum,
    with_window_measures,
)
from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.operators.totals import attach_kpis
from orderlake.schemas import MONEY_TOTAL
from orderlake.scratch import materialize

MAX_RFM_SCORE = 5


def lifetime_summary(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add spend, first and last order dates and top product to ``customers`` (one row per id)."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        money_sum().alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    product_stats = (
        filter_lines_with_product(lines)
        .groupBy("customer_id", "product_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("distinct_products"),
            F.min(F.struct(-F.col("revenue"), "product_id"))["product_id"].alias(
                "top_product"
            ),
        )
    )
    metric_columns = ["order_count", "total_sales", "distinct_products"]
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(product_stats, "customer_id", "left")
        .fillna(0, metric_columns)
        .select(
            *customers.columns,
            *metric_columns,
            "first_order_date",
            "last_order_date",
            "top_product",
        )
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and running spend."""
    order_columns = ["order_id", "customer_id", "order_date", "total_amount"]
    sequenced = with_window_measures(
        orders.select(*order_columns).dropna(subset=["customer_id", "order_date"]),
        keys=["customer_id"],
        order=["order_date", "order_id"],
        order_number=row_number(),
        previous_date=previous_non_null("order_date"),
        running_sales=running_sum("total_amount"),
    )
    return sequenced.select(
        *order_columns,
        "order_number",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        F.col("running_sales").cast(MONEY_TOTAL),
    )


def rfm_values(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute each buyer's recency (days since last order), order count and total spend."""
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            days_until(as_of, F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            money_sum().alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the fraction of buyers who rank strictly lower.

    Only distinct values are ranked, which gives the minimum value for each score. These twelve
    thresholds are then used to score every buyer without a join.
    """
    buyers = materialize(rfm_values(orders, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = buyers.select(
        *(value.cast(MONEY_TOTAL).alias(name) for name, value in metrics.items())
    )
    histogram = (
        values.unpivot([], list(metrics), "scale", "merit")
        .groupBy("scale", "merit")
        .count()
    )
    ranked = with_window_measures(
        histogram,
        ["scale"],
        ["merit"],
        reached=running_sum("count"),
        buyers=group_sum("count"),
    )
    count_below = F.col("reached") - F.col("count")

    def compute_threshold(metric: str, quintile: int) -> Column:
        meets_quintile = (F.col("scale") == metric) & (
            MAX_RFM_SCORE * count_below >= quintile * F.col("buyers")
        )
        return F.min(F.when(meets_quintile, F.col("merit")))

    def compute_score(metric: str) -> Column:
        return 1 + F.size(
            F.filter(metric, lambda threshold: threshold <= metrics[metric])
        )

    thresholds = ranked.agg(
        *(
            F.array(
                *(compute_threshold(metric, n) for n in range(1, MAX_RFM_SCORE))
            ).alias(metric)
            for metric in metrics
        )
    )
    scores = (compute_score(metric).alias(metric) for metric in metrics)
    return attach_kpis(thresholds, buyers).select(*buyers.columns, *scores)


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and sales by registration cohort and months since registration."""
    cohort_month = F.trunc(read_date("registration_date"), "month").alias(
        "cohort_month"
    )
    customer_cohorts = customers.select("customer_id", cohort_month).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    # Pre-aggregate by customer and month so high-volume customers do not skew the join.
    monthly_sales = orders.groupBy("customer_id", order_month()).agg(
        money_sum().alias("sales")
    )
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    activity = (
        monthly_sales.join(customer_cohorts, "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("sales").alias("total_sales"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "total_sales",
    )


def order_outliers(
    orders: DataFrame, min_orders: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Find orders over ``mad_threshold`` median absolute deviations from the customer's median."""
    orders = materialize(
        orders.select("order_id", "customer_id", "total_amount").dropna()
    )
    hot_keys = find_hot_keys(orders, ["customer_id"])

    def with_median(df: DataFrame, value: Column, name: str) -> DataFrame:
        """Join orders to their customer's median row in ``df`` (lower median for even counts)."""
        ranked = with_window_measures(
            df.withColumn(name, value),
            keys=["customer_id"],
            order=[name, "order_id"],
            position=row_number(),
            orders=group_sum(F.lit(1)),
        )
        is_median = F.col("position") == F.shiftright(F.col("orders") + 1, 1)
        median_rows = ranked.filter(is_median & (F.col("orders") >= min_orders))
        medians = median_rows.drop("order_id", "total_amount", "position", "orders")
        return salted_join(orders, medians, ["customer_id"], hot=hot_keys)

    deviation = F.col("total_amount") - F.col("median_amount")
    orders_with_median = with_median(orders, F.col("total_amount"), "median_amount")
    orders_with_mad = with_median(
        orders_with_median, F.abs(deviation), "median_deviation"
    )
    mad = F.col("median_deviation")
    return orders_with_mad.filter(
        (mad > 0) & (F.abs(deviation) > mad_threshold * mad)
    ).select(
        *orders.columns,
        "median_amount",
        mad.cast(MONEY_TOTAL),
        safe_divide(deviation, mad).alias("score"),
    )
