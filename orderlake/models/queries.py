"""Prebuilt model queries over a shop data directory.

The predictive queries are backtests: they train on data before a cutoff date and return
predictions for the period after it, alongside the actual outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.analytics.customers import rfm_values
from orderlake.functions.derived import CANCELLED, days_to_ship, has_status
from orderlake.layers import views
from orderlake.models import buyers, forecast, matching, recommend
from orderlake.models.orders import CancellationModel, ShippingModel, build_order_facts
from orderlake.scratch import materialize, new_scratch_path
from orderlake.sources.shop import SNAPSHOT_DATE, Shop

LAST_HALF_YEAR_START = date(2024, 7, 1)
LAST_QUARTER_START = date(2024, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    orders = views.distinct_orders(Shop(spark, data_dir).order_docs)
    return buyers.with_segments(rfm_values(orders, SNAPSHOT_DATE))


def predict_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to ship for each shipped order placed in the last half year."""
    shop = Shop(spark, data_dir)
    shipped = build_order_facts(shop.order_docs, shop.customer_docs).filter(
        days_to_ship() >= 0
    )
    model = ShippingModel.fit(
        shipped.filter(F.col("shipping_date") < LAST_HALF_YEAR_START)
    )
    model.save(new_scratch_path(spark, "shipping-model"))
    predictions = model.predict(
        shipped.filter(F.col("order_date") >= LAST_HALF_YEAR_START)
    )
    return predictions.select(
        "order_id", days_to_ship().alias("actual_days"), "predicted_days"
    )


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cancellation risk of each order placed in the last half year."""
    shop = Shop(spark, data_dir)
    orders = build_order_facts(shop.order_docs, shop.customer_docs)
    model = CancellationModel.fit(
        orders.filter(F.col("order_date") < LAST_HALF_YEAR_START)
    )
    model.save(new_scratch_path(spark, "cancellation-model"))
    predictions = model.predict(
        orders.filter(F.col("order_date") >= LAST_HALF_YEAR_START)
    )
    return predictions.select(
        "order_id", has_status([CANCELLED]).alias("cancelled"), "risk"
    )


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which existing buyers ordered again in the last half year."""
    orders = views.distinct_orders(Shop(spark, data_dir).order_docs)
    history = materialize(orders.select("customer_id", "order_date"))
    horizon_days = (SNAPSHOT_DATE - LAST_HALF_YEAR_START).days
    model = buyers.RepeatPurchaseModel.fit(history, LAST_HALF_YEAR_START, horizon_days)
    model.save(new_scratch_path(spark, "repeat-purchase-model"))
    predictions = model.predict(
        buyers.build_buyer_features(history, LAST_HALF_YEAR_START, horizon_days)
    )
    return predictions.select(
        "customer_id", "prior_orders", "ordered_again", "probability"
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer with a purchase before the last half year."""
    purchases = recommend.get_first_purchases(Shop(spark, data_dir).order_docs)
    train_df = materialize(
        purchases.filter(F.col("first_bought") < LAST_HALF_YEAR_START)
    )
    return recommend.recommend(train_df, recommend.cluster_customers(train_df))


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last quarter's daily order volume per region."""
    shop = Shop(spark, data_dir)
    enriched = views.with_customer_region(
        shop.order_docs, shop.customer_docs, shop.state_regions
    )
    orders = views.distinct_orders(enriched, keep=["region"])
    return forecast.forecast_orders(
        orders, LAST_QUARTER_START, SNAPSHOT_DATE - timedelta(1)
    )


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customer IDs that likely belong to the same person, based on name and street."""
    return matching.match_customers(Shop(spark, data_dir).customer_docs)
