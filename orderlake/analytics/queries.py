"""Built-in analytics queries over a shop folder."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import baskets, customers, products, sales, shipping, sketches
from orderlake.layers import silver, views
from orderlake.scratch import new_scratch_path
from orderlake.sources.shop import SNAPSHOT_DATE, Shop
from orderlake.sources.tables import overwrite_table


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and buyer counts by region, year and status, with all subtotals."""
    shop = Shop(spark, folder)
    docs_with_region = views.with_customer_region(
        shop.order_docs, shop.customer_docs, shop.state_regions
    )
    return sales.sales_cube(views.distinct_orders(docs_with_region, keep=["region"]))


def daily_sales_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales with rolling totals and active customer counts."""
    return sales.daily_sales(views.distinct_orders(Shop(spark, folder).order_docs))


def monthly_growth_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per state with month-over-month and year-over-year growth."""
    return sales.monthly_growth(_load_orders_with_state(spark, folder))


def top_products_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each state and year."""
    shop = Shop(spark, folder)
    return products.top_products(
        views.lines_with_state(shop.order_docs, shop.customer_docs)
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share."""
    return products.abc_classes(silver.order_lines(Shop(spark, folder).order_docs))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that share at least three baskets, with confidence and lift."""
    return baskets.compute_pair_affinity(
        baskets.Baskets.of_orders(Shop(spark, folder).order_docs)
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sets of products that are frequently ordered together."""
    return baskets.find_frequent_itemsets(
        baskets.Baskets.of_orders(Shop(spark, folder).order_docs)
    )


def shipping_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipping time percentiles per state and year."""
    return shipping.shipping_percentiles(_load_orders_with_state(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily count and value of orders awaiting shipment."""
    return shipping.backlog(views.distinct_orders(Shop(spark, folder).order_docs))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered customer's spend, first and last order dates and top product."""
    shop = Shop(spark, folder)
    return customers.lifetime_summary(
        views.current_customers(shop.customer_docs, "email", "address.state"),
        views.distinct_orders(shop.order_docs),
        silver.order_lines(shop.order_docs),
    )


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and running spend."""
    return customers.order_sequence(
        views.current_orders(Shop(spark, folder).order_docs)
    )


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    orders = views.distinct_orders(Shop(spark, folder).order_docs)
    return customers.rfm_scores(orders, SNAPSHOT_DATE)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and sales for each registration cohort."""
    shop = Shop(spark, folder)
    registrations = views.current_customers(shop.customer_docs, "registration_date")
    return customers.cohort_retention(
        registrations, views.distinct_orders(shop.order_docs)
    )


def order_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose totals are outliers relative to the customer's median."""
    return customers.order_outliers(
        views.current_orders(Shop(spark, folder).order_docs)
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per state by month, year and overall from stored monthly sketches."""
    buyer_sketches = sketches.build_buyer_sketches(
        _load_order_docs_with_state(spark, folder)
    )
    return sketches.active_customers(
        overwrite_table(buyer_sketches, new_scratch_path(spark, "buyers"))
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per state."""
    return sketches.order_value_quantiles(_load_orders_with_state(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each year's most frequently ordered products, with bounded error."""
    return sketches.best_sellers(Shop(spark, folder).order_docs)


def _load_order_docs_with_state(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return views.with_customer_state(shop.order_docs, shop.customer_docs)


def _load_orders_with_state(spark: SparkSession, folder: str) -> DataFrame:
    return views.distinct_orders(
        _load_order_docs_with_state(spark, folder), keep=["state"]
    )
