"""Temporal operators that avoid the per-key Cartesian product of a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ordered import (
    group_sum,
    previous_non_null,
    row_number,
    with_window_measures,
)
from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.scratch import materialize


def as_of_join(
    facts: DataFrame, timeline: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the value in effect for each fact's key as of ``time_col``.

    ``timeline`` has ``key``, ``since`` and ``value``, with one row per key and timestamp; a null
    ``since`` means no lower bound. The inputs are unioned and sorted, and values are forward-filled
    onto the facts. The match is inclusive: a value starting exactly at a fact's timestamp applies.
    """
    entries = timeline.select(
        key, F.col("since").alias(time_col), F.struct("value").alias("_entry")
    )
    combined = facts.unionByName(entries, allowMissingColumns=True)
    combined = combined.withColumn("_is_fact", F.col("_entry").isNull())
    # The hash is only a tiebreaker, so facts with the same key and timestamp can span slices.
    combined = combined.withColumn("_tie", F.hash(*facts.columns))
    filled = with_window_measures(
        combined,
        [key],
        [time_col, "_is_fact", "_tie"],
        _last=previous_non_null("_entry"),
    )
    return filled.filter("_is_fact").select(
        *facts.columns, F.col("_last.value").alias(output_col)
    )


def build_max_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Build a timeline of the maximum ``value`` across each key's overlapping intervals.

    Intervals run from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.
    The result has ``key``, ``since`` and ``value``, which is null when no interval is active.

    Each key's distinct timestamps are indexed as the leaves of a segment tree. Each interval maps
    to the nodes that cover it, and each leaf takes the maximum over its ancestors, so n intervals
    produce O(n log n) rows regardless of overlap.
    """
    intervals = materialize(intervals)
    bounds = intervals.select(
        key, F.explode(F.array("valid_from", "valid_to")).alias("since")
    )
    indexed = with_window_measures(
        bounds.distinct(),
        [key],
        ["since"],
        position=row_number(),
        times=group_sum(F.lit(1)),
    )
    leaf = (F.col("times") + F.col("position") - 1).alias("leaf")
    timestamps = materialize(indexed.select(key, "since", "times", leaf))

    # Wrap timestamps in arrays to make the join keys null-safe.
    leaves = timestamps.select(key, F.array("since"), "leaf", "times")
    start_leaves = leaves.drop("times").toDF(key, "_from", "start")
    stop_leaves = leaves.toDF(key, "_to", "stop", "times")
    keyed_df = intervals.withColumns(
        {"_from": F.array("valid_from"), "_to": F.array("valid_to")}
    )
    with_start = salted_join(keyed_df, start_leaves, [key, "_from"])
    leaf_ranges = salted_join(
        with_start, stop_leaves, [key, "_to"], hot=find_hot_keys(keyed_df, [key, "_to"])
    )
    stop = F.when(F.col("valid_to").isNull(), 2 * F.col("times")).otherwise(
        F.col("stop")
    )
    node_values = leaf_ranges.select(
        key, "value", F.explode(_covering_nodes(F.col("start"), stop)).alias("node")
    )
    node_max = node_values.groupBy(key, "node").agg(F.max("value").alias("value"))
    ancestors = timestamps.select(
        key, "since", F.explode(_ancestors(F.col("leaf"))).alias("node")
    )
    ancestor_values = salted_join(ancestors, node_max, [key, "node"], "left")
    return ancestor_values.groupBy(key, "since").agg(F.max("value").alias("value"))


def _levels(node: Column) -> Column:
    return F.sequence(F.lit(0), F.length(F.bin(node)) - 1)


def _ancestor_at(node: Column, levels: Column) -> Column:
    """Return the ancestor ``levels`` above ``node``, using heap indexing (n's parent is n // 2)."""
    return F.call_function("shiftright", node, levels)


def _ancestors(leaf: Column) -> Column:
    return F.transform(_levels(leaf), lambda level: _ancestor_at(leaf, level))


def _covering_nodes(start: Column, stop: Column) -> Column:
    """Return the nodes, at most two per level, that exactly cover leaves ``[start, stop)``."""

    def get_boundary_nodes(level: Column) -> Column:
        low = _ancestor_at(start - 1, level) + 1
        high = _ancestor_at(stop, level)
        return F.array(
            F.when((low < high) & (low % 2 == 1), low),
            F.when((low < high) & (high % 2 == 1), high - 1),
        )

    return F.array_compact(F.flatten(F.transform(_levels(stop), get_boundary_nodes)))
