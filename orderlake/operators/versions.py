"""Deduplicate by key using aggregation, so that hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus the per-key aggregates in ``aggs``."""
    return _deduplicate_by_key(df, key, order_by, F.max_by, aggs)


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, F.min_by, {})


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    aggs: dict[str, Column],
) -> DataFrame:
    row = F.struct(*(name for name in df.columns if name != key and name not in aggs))
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    deduplicated = df.groupBy(key).agg(
        select_row(row, sort_key).alias("_row"), *agg_exprs
    )
    return deduplicated.select(key, "_row.*", *aggs)
