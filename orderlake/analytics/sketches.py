"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.cleaning import read_date
from orderlake.functions.derived import order_year
from orderlake.layers import silver

# 2^14 registers give a standard error of 0.8%, using at most 16 KiB per sketch.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch undercounts by at most 3.5 * total items / max items tracked.
_UNDERCOUNT_FACTOR = 3.5


def build_buyer_sketches(order_docs: DataFrame, by: str = "state") -> DataFrame:
    """Build a HyperLogLog sketch of buyers per group and month, to be stored and merged later."""
    month = F.substring(read_date("order_date").cast("string"), 1, 7).alias("month")
    purchases = order_docs.select(by, month, "customer_id").dropna(
        subset=["month", "customer_id"]
    )
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    return purchases.groupBy(by, "month").agg(buyer_sketch.alias("buyers"))


def active_customers(buyer_sketches: DataFrame, by: str = "state") -> DataFrame:
    """Merge sketches to estimate distinct buyers per group by month, year and overall (``all``)."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        buyer_sketches.withColumn("period", F.explode(periods))
        .groupBy(by, "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"))
    )


def order_value_quantiles(
    orders: DataFrame, by: str = "state", rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p90 and p99 order totals per group, within the relative ``rank_error``."""
    percents = (50, 90, 99)
    estimates = F.percentile_approx(
        "total_amount",
        [percent / 100 for percent in percents],
        math.ceil(1 / rank_error),
    )
    return orders.groupBy(by).agg(
        F.count("*").alias("order_count"),
        *(
            estimates[index].alias(f"p{percent}_amount")
            for index, percent in enumerate(percents)
        ),
    )


def best_sellers(
    order_docs: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return the products that account for at least ``share`` of each year's line items.

    Counts are off by at most ``error`` times the year's item count, so products less than
    ``error`` below ``share`` may also appear. The full set of products is never shuffled.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    normalized_docs = silver.normalize_dates(order_docs, ["order_date"])
    items = normalized_docs.select(
        order_year(), F.explode("items.product_id").alias("product_id")
    ).dropna()
    share_threshold = share - error / 2
    top_k = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(math.ceil(1 / (share - error))),
        F.lit(math.ceil(_UNDERCOUNT_FACTOR / (error / 2))),
    )
    yearly_stats = items.groupBy("year").agg(
        F.count("*").alias("year_items"), top_k.alias("leaders")
    )
    candidates = yearly_stats.select(
        "*", F.inline("leaders").alias("product_id", "estimated_items")
    )
    frequent_products = candidates.filter(
        F.col("estimated_items") >= share_threshold * F.col("year_items")
    )
    return frequent_products.select(
        "year", "product_id", "year_items", "estimated_items"
    )
