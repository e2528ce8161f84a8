"""Generalized linear models trained with a single pass over the input.

Rows with identical features are aggregated into one weighted row, which leaves the fit unchanged.
The solver then iterates over the aggregated rows, whose count does not grow with the table.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import zero_if_null
from orderlake.scratch import materialize

_UNLIMITED_CATEGORIES = 2**31 - 1


@dataclass(frozen=True)
class Regression:
    """A GLM specification: its ``family`` (gaussian, binomial or poisson) and features.

    Each distinct value of the categorical features (``categories``) gets a coefficient. Only
    Spark's Poisson solver has a limit: it fails above 4,096 features. Numeric features
    (``numbers``) are rounded to ``decimals`` places, which determines the aggregated row count,
    so they should have a small range (log-scaled, for example).
    """

    family: str
    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)
    ridge: float = 1e-3
    decimals: int = 1

    def fit(self, df: DataFrame, label: Column) -> PipelineModel:
        """Fit a model of the mean of ``label``. Empty input gives a model that predicts 0."""
        label = label.cast("double")
        # For classification, also group by the label to keep the two classes in separate rows.
        label_keys = [label] if self.family == "binomial" else []
        weighted_df = materialize(
            self._with_features(df)
            .groupBy("_tokens", *self._number_columns, *label_keys)
            .agg(F.avg(label).alias("label"), F.count("*").alias("weight"))
            .select("_tokens", *self._number_columns, "label", "weight")
        )
        if weighted_df.isEmpty():
            return PipelineModel(
                [SQLTransformer(statement="SELECT *, 0D AS _mean FROM __THIS__")]
            )
        stages = [
            CountVectorizer(
                inputCol="_tokens", outputCol="_flags", vocabSize=_UNLIMITED_CATEGORIES
            ),
            VectorAssembler(
                inputCols=["_flags", *self._number_columns], outputCol="features"
            ),
            self._solver(),
        ]
        return Pipeline(stages=stages).fit(weighted_df)

    def predict(
        self, model: PipelineModel, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the model's prediction to ``df`` as ``output_col``."""
        predictions = model.transform(self._with_features(df))
        is_classifier = "_chances" in predictions.columns
        mean = (
            vector_to_array(F.col("_chances"))[1] if is_classifier else F.col("_mean")
        )
        return predictions.select(*df.columns, mean.alias(output_col))

    def _solver(self) -> Estimator:
        params = {
            "weightCol": "weight",
            "predictionCol": "_mean",
            "regParam": self.ridge,
        }
        if self.family == "gaussian":
            return LinearRegression(standardization=False, **params)
        if self.family == "binomial":
            params |= {"family": "binomial", "probabilityCol": "_chances"}
            return LogisticRegression(standardization=False, tol=1e-4, **params)
        return GeneralizedLinearRegression(family=self.family, tol=1e-3, **params)

    @property
    def _number_columns(self) -> list[str]:
        return [f"_{name}" for name in self.numbers]

    def _with_features(self, df: DataFrame) -> DataFrame:
        tokens = (
            F.concat_ws("=", F.lit(name), value)
            for name, value in self.categories.items()
        )
        scale = 10**self.decimals
        rounded = (
            zero_if_null(F.rint(scale * value) / scale)
            for value in self.numbers.values()
        )
        numeric_features = dict(zip(self._number_columns, rounded))
        return df.withColumns({"_tokens": F.array(*tokens), **numeric_features})


def log_scale(value: Column | str) -> Column:
    """Return ln(1 + x), treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))
