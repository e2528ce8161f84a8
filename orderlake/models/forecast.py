"""Forecasting of daily order volume per region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import zero_if_null, safe_divide
from orderlake.models.regression import Regression
from orderlake.operators.calendar import build_date_spine
from orderlake.scratch import materialize


def forecast_orders(
    orders: DataFrame, start_date: date, end_date: date, half_life_days: float = 60
) -> DataFrame:
    """Forecast daily orders per ``region`` from data before ``start_date``, alongside actuals.

    Weekly and yearly seasonality are fitted across all regions, because a single region's daily
    counts are too noisy. The fitted curve is then scaled to each region's order volume, weighting
    past days by exponential decay with a half-life of ``half_life_days``.
    """
    day, start = F.col("day"), F.lit(start_date)
    counts = materialize(
        orders.groupBy("region", F.col("order_date").alias("day")).count()
    )
    history = counts.filter(day < start)
    curve = _predict_daily_totals(history, start_date, end_date)

    weight = F.pow(F.lit(0.5), F.datediff(start, day) / half_life_days)
    expected = curve.filter(day < start).agg(F.sum(weight * F.col("curve"))).scalar()
    weighted_counts = history.groupBy("region").agg(
        F.sum(weight * F.col("count")).alias("recent")
    )
    grid = weighted_counts.withColumn(
        "day", F.explode(F.sequence(start, F.lit(end_date)))
    )
    actuals = counts.toDF("actual_region", "actual_day", "actual_orders")
    join_condition = F.col("region").eqNullSafe(F.col("actual_region")) & (
        day == F.col("actual_day")
    )
    return (
        grid.join(curve, "day", "left")
        .join(actuals, join_condition, "left")
        .select(
            "region",
            day.alias("forecast_date"),
            zero_if_null("actual_orders").alias("actual_orders"),
            zero_if_null(F.col("curve") * safe_divide("recent", expected)).alias(
                "forecast_orders"
            ),
        )
    )


def _predict_daily_totals(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict daily order totals across all regions for the historical and forecast periods."""
    day = F.col("day")
    year = F.year("day").alias("year")
    totals = history.groupBy(day).agg(F.sum("count").alias("orders"))
    # Skip years without orders, so that one mistyped date cannot add a century of zero-order days.
    year_array = F.array_append(
        F.sequence(F.lit(start_date.year), F.lit(end_date.year)), year
    )
    included_years = totals.select(F.explode(year_array).alias("year")).distinct()
    date_spine = build_date_spine(
        totals.select(F.explode(F.array(day, F.lit(end_date))).alias("day"))
    )
    days = date_spine.select(day, year).join(included_years, "year")
    days = materialize(days.join(totals, "day", "left"))
    # Fit the trend so that it is not mistaken for seasonality, but do not extrapolate it.
    trend_years = F.least(F.datediff(day, F.lit(start_date)), F.lit(0)) / 365
    categorical_features = {
        "weekday": F.dayofweek(day),
        "season": F.floor(F.dayofyear(day) / 7),
    }
    regression = Regression(
        "poisson", categorical_features, {"growth": trend_years}, ridge=0.01
    )
    model = regression.fit(days.filter(day < start_date), zero_if_null("orders"))
    return regression.predict(model, days.select(day), "curve")
