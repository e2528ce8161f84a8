"""Buyer segmentation and repeat purchase prediction."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.derived import days_until
from orderlake.models.regression import Regression, log_scale
from orderlake.operators.layout import repartition_deterministically
from orderlake.scratch import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def with_segments(buyers: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Add each buyer's k-means ``segment``, using standardized, log-scaled RFM features."""
    buyers = materialize(repartition_deterministically(buyers, "customer_id"))
    log_features = [log_scale(name) for name in _RFM_COLUMNS]
    count, *moments = buyers.agg(
        F.count("*"),
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    if count == 0:
        return buyers.withColumn("segment", F.lit(0))
    scaled = (
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, moments)
    )
    features = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    # Only the row solver handles fewer distinct buyers than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=5e-3, solver="row").fit(
        features
    )
    return model.transform(features).select(
        *buyers.columns, F.col("prediction").alias("segment")
    )


def build_buyer_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build order history features for each customer with an order before ``cutoff``.

    Only the ``ordered_again`` label uses later data: it flags orders in the next ``horizon_days``.
    """
    order_age = days_until(cutoff, "order_date")
    prior_order_age = F.when(order_age > 0, order_age)
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.count(prior_order_age).alias("prior_orders"),
            F.min(prior_order_age).alias("days_since_last"),
            F.max(prior_order_age).alias("days_since_first"),
            F.count_if(prior_order_age <= 90).alias("orders_in_quarter"),
            F.count_if(prior_order_age <= 365).alias("orders_in_year"),
            F.bool_or(order_age.between(1 - horizon_days, 0)).alias("ordered_again"),
        )
        .filter(F.col("prior_orders") > 0)
    )


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Predicts the probability that a past buyer orders again within a given number of days."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, orders: DataFrame, cutoff: date, horizon_days: int
    ) -> "RepeatPurchaseModel":
        """Train on labels from the ``horizon_days`` before ``cutoff``, ignoring later orders."""
        training_data = build_buyer_features(
            orders, cutoff - timedelta(horizon_days), horizon_days
        )
        return cls(cls._regression().fit(training_data, F.col("ordered_again")))

    @classmethod
    def load(cls, path: str) -> "RepeatPurchaseModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``probability`` to the output of :func:`build_buyer_features`."""
        return self._regression().predict(self.model, features, "probability")

    @staticmethod
    def _regression() -> Regression:
        prior_orders = F.col("prior_orders")
        count_columns = ("prior_orders", "orders_in_quarter", "orders_in_year")
        age_columns = ("days_since_last", "days_since_first")
        numeric_features = {
            name: log_scale(name) for name in count_columns + age_columns
        }
        # Expected number of orders since the last purchase, at the customer's average order rate.
        missed_orders = (
            prior_orders * F.col("days_since_last") / F.col("days_since_first")
        )
        numeric_features["missed_orders"] = log_scale(missed_orders)
        return Regression(
            "binomial", {"is_first_time": prior_orders == 1}, numeric_features
        )
