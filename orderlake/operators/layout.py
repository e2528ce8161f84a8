"""Partitioning and clustering helpers, mainly to enable data skipping on read."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.ranges import CutPoints
from orderlake.scratch import materialize

_ROWS_PER_TASK = 1_000_000
_MAX_RANK_BITS = 13
_RANK_BITS_WITHIN_FILE = 4


def cluster(df: DataFrame, keys: Sequence[str], files: int | None = None) -> DataFrame:
    """Range-partition and sort rows by a single key, or by Z-order for multiple keys.

    If ``files`` is omitted, adaptive query execution coalesces the ranges into well-sized files.
    """
    if not keys:
        raise ValueError("clustering needs at least one key")
    # Break ties with a row hash so that a hot key can span multiple files.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The hash is incompressible, so keep it as an expression instead of shuffling it as a column.
    keyed_df = df
    sort_key = keys[0]
    tiebreaker = F.xxhash64(*hashable_cols)
    if len(keys) > 1:
        ranked = _with_z_value(df.withColumn("_tie", tiebreaker), keys, files)
        keyed_df = ranked.select(*df.columns, "_place")
        sort_key = "_place"
    range_args = [files, sort_key, tiebreaker] if files else [sort_key, tiebreaker]
    return (
        keyed_df.repartitionByRange(*range_args)
        .sortWithinPartitions(sort_key)
        .select(*df.columns)
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the partition count is below half the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by a unique key so that seeded algorithms are reproducible."""
    df = materialize(df)
    num_partitions = estimate_partition_count(df.sparkSession, df.count())
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and limits the rows per partition."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_TASK)
    )


def _with_z_value(df: DataFrame, keys: Sequence[str], files: int | None) -> DataFrame:
    """Add a Z-value by interleaving the bits of key ranks, which stay uniform on skewed data."""
    rank_bits = min(_MAX_RANK_BITS, 62 // len(keys))
    if files:
        rank_bits = min(
            rank_bits, math.ceil(math.log2(files) / len(keys)) + _RANK_BITS_WITHIN_FILE
        )
    key_structs = [F.struct(F.col(key).alias("value")) for key in keys]
    cut_points = CutPoints.sample(df, key_structs, df.count(), 2**rank_bits)
    num_dims, ranked = len(keys), df
    for dim, (key, bounds) in enumerate(zip(reversed(keys), reversed(cut_points))):
        rank_col = f"_rank_{dim}"
        ranked = bounds.with_rank(
            ranked, F.col(key), F.xxhash64("_tie", F.lit(dim)), rank_col
        )
        ranked = ranked.withColumn(
            rank_col, F.floor(F.col(rank_col) * 2**rank_bits / (bounds.count + 1))
        )
    interleaved_bits = (
        f"shiftleft(bigint(getbit(_rank_{dim}, {bit})), {bit * num_dims + dim})"
        for dim in range(num_dims)
        for bit in range(rank_bits)
    )
    return ranked.withColumn("_place", F.expr(" | ".join(interleaved_bits)))
