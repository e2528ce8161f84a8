"""Date spines and gap-filled daily time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ordered import running_sum, with_sliced_window_measures


def build_date_spine(df: DataFrame) -> DataFrame:
    """Generate every date from the minimum to the maximum ``day`` in ``df``, year by year."""
    bounds = df.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    years = bounds.withColumn(
        "year", F.explode(F.sequence(F.year("first"), F.year("last")))
    )
    start = F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))
    stop = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    return years.repartition("year").select(
        F.explode(F.sequence(start, stop)).alias("day")
    )


def explode_events(
    df: DataFrame, *events: tuple[Column, Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per event, with its ``day`` and metric deltas."""
    metric_cols = list(dict.fromkeys(name for _, metrics in events for name in metrics))
    event_structs = (
        F.struct(
            day.alias("day"),
            *(metrics.get(name, F.lit(0)).alias(name) for name in metric_cols),
        )
        for day, metrics in events
    )
    return df.select(F.inline(F.array(*event_structs)))


def build_daily_series(
    date_spine: DataFrame, events: DataFrame, cumulative_cols: Sequence[str]
) -> DataFrame:
    """Sum the metrics in ``events`` for each day in ``date_spine``, filling gaps with 0.

    The columns in ``cumulative_cols`` hold deltas and are returned as running totals. The window
    is sliced by year, so there are at most 9,999 slices.
    """
    metric_cols = [name for name in events.columns if name != "day"]
    daily_totals = events.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    delta_cols = {name: f"_{name}_step" for name in cumulative_cols}
    filled = (
        date_spine.join(daily_totals, "day", "left")
        .fillna(0)
        .withColumnsRenamed(delta_cols)
    )
    running_totals = {
        name: running_sum(delta_col) for name, delta_col in delta_cols.items()
    }
    return with_sliced_window_measures(
        filled, [], ["day"], F.year("day"), running_totals
    ).select("day", *metric_cols)
