"""Product revenue rankings and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, safe_divide
from orderlake.functions.derived import line_revenue, order_year
from orderlake.operators.ordered import (
    group_sum,
    row_number,
    running_sum,
    with_window_measures,
)


def filter_lines_with_product(lines: DataFrame) -> DataFrame:
    """Rename ``Product_id`` to ``product_id`` and drop order lines where it is null."""
    return lines.withColumnRenamed("Product_id", "product_id").dropna(
        subset="product_id"
    )


def top_products(lines: DataFrame, by: str = "state", top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per group and year, breaking ties by lowest id.

    Spark applies the rank limit in each task before the shuffle, so large groups do not cause skew.
    """
    dated_lines = filter_lines_with_product(lines).filter(
        F.col("order_date").isNotNull()
    )
    sales = dated_lines.groupBy(by, order_year(), "product_id").agg(
        money_sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units")
    )
    rank_window = Window.partitionBy(by, "year").orderBy(
        F.desc("revenue"), "product_id"
    )
    rank = F.row_number().over(rank_window).alias("sales_rank")
    ranked = sales.select(by, "year", rank, "product_id", "revenue", "units")
    return ranked.filter(F.col("sales_rank") <= top_n)


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above it."""
    revenue = F.col("revenue")
    revenue_sum = money_sum(line_revenue()).alias("revenue")
    sales = filter_lines_with_product(lines).groupBy("product_id").agg(revenue_sum)
    ranked = with_window_measures(
        sales.filter(revenue > 0).withColumn("best_first", -revenue),
        keys=[],
        order=["best_first", "product_id"],
        sales_rank=row_number(),
        cumulative_revenue=running_sum(revenue),
        total=group_sum(revenue),
    )
    scaled_preceding_revenue = 100 * (F.col("cumulative_revenue") - revenue)
    total = F.col("total")
    return ranked.select(
        "product_id",
        revenue,
        "sales_rank",
        "cumulative_revenue",
        safe_divide("cumulative_revenue", total).alias("cumulative_share"),
        F.when(scaled_preceding_revenue < a_percent * total, "A")
        .when(scaled_preceding_revenue < b_percent * total, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
