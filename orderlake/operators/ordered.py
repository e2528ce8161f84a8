"""Skew-resistant window functions for groups of any size.

Spark processes each window partition in a single task. This module splits a hot key's rows into
contiguous slices, evaluates the window within each slice, and adjusts the results with aggregates
from the group's other slices. With one summary row per slice, the adjustments can be broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions.aggregates import zero_if_null
from orderlake.functions.cleaning import as_column
from orderlake.operators.ranges import CutPoints
from orderlake.operators.skew import find_hot_keys, estimate_slice_count
from orderlake.scratch import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum a non-null value up to and including the current row."""
    return WindowMeasure(
        within_slice=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        summarize_slice=lambda sort_key: F.sum(value),
        across_slices=lambda total, window: F.sum(total).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=lambda partial_sum, offset: partial_sum + zero_if_null(offset),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum a non-null value over the whole group."""
    return WindowMeasure(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        summarize_slice=lambda sort_key: F.sum(value),
        across_slices=lambda total, window: F.sum(total).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda slice_total, group_total: F.coalesce(group_total, slice_total),
    )


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    is_not_null = as_column(value).isNotNull()
    return WindowMeasure(
        within_slice=lambda window: _previous_non_null_over(value, window),
        summarize_slice=lambda sort_key: F.max_by(value, F.when(is_not_null, sort_key)),
        across_slices=_previous_non_null_over,
        combine=F.coalesce,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Get the next row's value (``lead``). ``value`` may be null only on a group's first row."""
    return WindowMeasure(
        within_slice=lambda window: F.lead(value).over(window),
        summarize_slice=lambda sort_key: F.min_by(value, sort_key),
        across_slices=lambda first_value, window: F.lead(first_value).over(window),
        combine=F.coalesce,
    )


def row_number() -> WindowMeasure:
    """Get the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def _previous_non_null_over(value: Column | str, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window.rowsBetween(_FIRST, -1))


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add each measure as a column, partitioning by ``keys`` and sorting by ``order`` ascending.

    With no ``keys``, all rows form one group. ``order`` should be unique within each group.
    """
    df = materialize(df)
    if keys:
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return _apply_window(df, keys, order, measures)
        is_sliced = hot_keys.holds_row
        row_count = hot_keys.rows
    else:
        is_sliced, row_count = F.lit(True), df.count()
    sort_key = F.struct(*keys, *order)
    num_slices = estimate_slice_count(df.sparkSession, row_count)
    (cut_points,) = CutPoints.sample(
        df.filter(is_sliced), [sort_key], row_count, num_slices
    )
    bucketed = cut_points.with_range(df, F.when(is_sliced, sort_key), "_range")
    return with_sliced_window_measures(
        bucketed, keys, order, F.col("_range"), measures, is_sliced
    ).drop("_range")


def with_sliced_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column,
    measures: Mapping[str, WindowMeasure],
    is_sliced: Column | None = None,
) -> DataFrame:
    """Like :func:`with_window_measures`, but with caller-defined slices.

    ``slice_id`` must be non-decreasing in ``order``. Only groups matching ``is_sliced`` are split.
    One row per slice is broadcast, so the caller must keep the number of slices bounded.
    """
    is_sliced = F.lit(True) if is_sliced is None else is_sliced
    sliced = df.withColumn("_slice", F.when(is_sliced, slice_id))
    sort_key = F.struct(*order)
    summaries = (
        sliced.filter(is_sliced)
        .groupBy(*keys, "_slice")
        .agg(
            *(
                measure.summarize_slice(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    # Summaries are small. The always-true term only silences Spark's unpartitioned window warning.
    window = Window.partitionBy(*keys, F.col("_slice") >= 0).orderBy("_slice")
    slice_key = F.struct(*keys, "_slice").alias("_slice_key")
    adjustment_cols = (
        measures[name].across_slices(F.col(name), window).alias(name)
        for name in measures
    )
    adjustments = summaries.select(
        slice_key, F.struct(*adjustment_cols).alias("_others")
    )
    return (
        _apply_window(sliced, [*keys, "_slice"], order, measures)
        .select("*", slice_key)
        .join(F.broadcast(adjustments), "_slice_key", "left")
        .select(
            *df.columns,
            *(
                measure.combine(F.col(name), F.col("_others")[name]).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.within_slice(window) for name, measure in measures.items()}
    )
