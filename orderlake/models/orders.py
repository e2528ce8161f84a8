"""Shipping time and cancellation models, using features available when an order is placed.

Both models take the output of :func:`build_order_facts`.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.aggregates import zero_if_null
from orderlake.functions.derived import CANCELLED, days_to_ship, has_status
from orderlake.layers import views
from orderlake.models.regression import Regression, log_scale
from orderlake.operators.skew import salted_join
from orderlake.scratch import materialize
from orderlake.sources.tables import overwrite_table, read_table

# At this many expected cancellations, a customer's history and the baseline have equal weight.
_PRIOR_CANCELLATIONS = 2.0


def build_order_facts(order_docs: DataFrame, customer_docs: DataFrame) -> DataFrame:
    """Return the current orders with their ``line_count`` and their customer's ``state``."""
    with_line_count = order_docs.withColumn(
        "line_count", zero_if_null(F.array_size("items.quantity"))
    )
    with_state = views.with_customer_state(with_line_count, customer_docs)
    return materialize(views.current_orders(with_state, keep=["line_count", "state"]))


@dataclass(frozen=True)
class ShippingModel:
    """Predicts days to ship from the destination, weekday, week of year and order size."""

    model: PipelineModel

    @classmethod
    def fit(cls, shipped_orders: DataFrame) -> "ShippingModel":
        """Train on orders that have both an order date and a ship date.

        The target is log-scaled so that rare, months-long delays do not skew the fit. This makes
        effects multiplicative, so predictions are capped at the longest observed shipping time.
        """
        model = cls._regression().fit(shipped_orders, log_scale(days_to_ship()))
        max_days = shipped_orders.agg(zero_if_null(F.max(days_to_ship()))).first()[0]
        cap_stage = SQLTransformer(
            statement=f"SELECT *, {max_days} AS slowest_days FROM __THIS__"
        )
        return cls(PipelineModel([model, cap_stage]))

    @classmethod
    def load(cls, path: str) -> "ShippingModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``."""
        model, cap_stage = self.model.stages
        predicted = cap_stage.transform(
            self._regression().predict(model, orders, "log_days")
        )
        days = F.greatest(F.least(F.expm1("log_days"), "slowest_days"), F.lit(0))
        return predicted.select(*orders.columns, days.alias("predicted_days"))

    @staticmethod
    def _regression() -> Regression:
        categorical_features = {
            "state": _normalize_state(),
            "weekday": F.dayofweek("order_date"),
            "week": F.floor(F.dayofyear("order_date") / 7),
            "lines": F.col("line_count"),
        }
        return Regression(
            "gaussian",
            categorical_features,
            {"size": log_scale("line_count")},
            ridge=1e-4,
        )


@dataclass(frozen=True)
class CancellationModel:
    """Predicts cancellation risk from order value and destination, with a per-customer multiplier.

    ``habits`` has one row per customer, so it is joined as a table and never explicitly broadcast.
    """

    model: PipelineModel
    habits: DataFrame

    @classmethod
    def fit(cls, settled_orders: DataFrame) -> "CancellationModel":
        """Fit the baseline risk, then each customer's observed-to-expected cancellation ratio."""
        regression = cls._regression()
        is_cancelled = has_status([CANCELLED])
        model = regression.fit(settled_orders, is_cancelled)
        observed = F.count_if(is_cancelled) + _PRIOR_CANCELLATIONS
        expected = F.sum("general_risk") + _PRIOR_CANCELLATIONS
        scored = regression.predict(model, settled_orders, "general_risk")
        multipliers = scored.groupBy("customer_id").agg(
            (observed / expected).alias("habit")
        )
        return cls(model, materialize(multipliers))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CancellationModel":
        """Load a model written by :meth:`save`."""
        return cls(
            PipelineModel.load(f"{path}/model"), read_table(spark, f"{path}/habits")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(f"{path}/model")
        overwrite_table(self.habits, f"{path}/habits")

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, the cancellation probability between 0 and 1."""
        joined = salted_join(
            orders, self.habits, ["customer_id"], "left", spread_by=["order_id"]
        )
        scored = self._regression().predict(self.model, joined, "general_risk")
        weighted_risk = F.col("general_risk") * F.coalesce("habit", F.lit(1.0))
        risk = weighted_risk / (weighted_risk + 1 - F.col("general_risk"))
        return scored.select(*orders.columns, risk.alias("risk"))

    @staticmethod
    def _regression() -> Regression:
        categorical_features = {
            "state": _normalize_state(),
            "has_total": F.col("total_amount") > 0,
        }
        numeric_features = {
            "value": log_scale("total_amount"),
            "size": log_scale("line_count"),
        }
        return Regression("binomial", categorical_features, numeric_features)


def _normalize_state() -> Column:
    return F.upper(F.trim("state"))
