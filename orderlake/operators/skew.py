"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.key_filter import KeyFilter

HOT_ROWS_SETTING = "spark.orderlake.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

MAX_SLICES = 8_192
BROADCAST_BYTES = 64 * 2**20
MAX_KEY_RANGES = 256

_MIN_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_BYTES_PER_BROADCAST_ROW = 32


@dataclass(frozen=True)
class HotKeys:
    """Hashes and estimated row counts of a DataFrame's most frequent keys."""

    key_hash: Column
    rows_of: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.rows_of)

    @property
    def rows(self) -> int:
        """Estimated total row count across all hot keys."""
        return sum(self.rows_of.values())

    def salts(self, spark: SparkSession) -> Column:
        """Return the salt count for each row's key: a power of two based on the key's row count."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, rows in self.rows_of.items():
            hashes_by_salt_count[
                1 << (estimate_slice_count(spark, rows) - 1).bit_length()
            ].append(key_hash)
        cases = (
            F.when(self.key_hash.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        )
        return F.coalesce(*cases, F.lit(1))

    @property
    def holds_row(self) -> Column:
        """Predicate matching rows with a hot key. Null is treated as a regular key value."""
        return self.key_hash.isin(*self.rows_of) if self else F.lit(False)


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling the key columns.

    The estimate only affects partitioning, never results. The hot key limit is at least the
    shuffle partition count, so any key beyond the limit is smaller than an average partition.
    """
    threshold = _get_hot_key_threshold(frame.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    # Cast so that a key hashes identically in DataFrames that use a wider or narrower type.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(frame.schema[key].dataType) for key in keys)
    )
    key_counts = frame.sample(fraction, seed=0).groupBy(key_hash.alias("hash")).count()
    frequent_keys = key_counts.filter(F.col("count") >= threshold * fraction)
    max_keys = max(
        _MIN_HOT_KEYS, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    top_keys = frequent_keys.orderBy(F.desc("count")).limit(max_keys).collect()
    return HotKeys(
        key_hash,
        {hash_value: math.ceil(count / fraction) for hash_value, count in top_keys},
    )


def find_hot_join_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> HotKeys:
    """Find the join keys that need salting. A broadcast join has none, so the scan is skipped."""
    return (
        HotKeys(F.lit(0), {})
        if is_broadcastable(lookup)
        else find_hot_keys(facts, keys)
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether ``lookup`` can be broadcast, using the planner's size estimate and threshold."""
    state = lookup.sparkSession._jsparkSession.sessionState()
    plan = lookup._jdf.queryExecution().optimizedPlan()
    return state.planner().JoinSelection().canBroadcastBySize(plan, state.conf())


def estimate_slice_count(spark: SparkSession, rows: int) -> int:
    """Estimate how many slices are needed to keep each below the hot key threshold."""
    return min(MAX_SLICES, max(2, math.ceil(4 * rows / _get_hot_key_threshold(spark))))


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join with salting to distribute each hot key in ``facts`` across multiple tasks.

    Only ``lookup`` rows with hot keys are replicated. The salt is a hash of ``spread_by`` (all
    columns by default) rather than a random value, so task retries partition rows identically.
    Unless ``hot`` is provided, detecting hot keys takes an extra scan of ``facts``, so it should
    be stored or materialized. The scan is skipped if Spark can broadcast ``lookup``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if hot is None:
        hot = find_hot_join_keys(facts, lookup, keys)
    if not hot:
        return facts.join(lookup, list(keys), how)
    salt_count = hot.salts(facts.sparkSession)
    salted = facts.withColumn(
        "_salt", F.pmod(F.hash(*(spread_by or facts.columns)), salt_count)
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class KeySet:
    """String or integer keys from one column of a materialized DataFrame, for filtering large tables.

    Keys that fit within ``BROADCAST_BYTES`` are broadcast to avoid shuffling the table. Their
    ranges are also pushed down to the scan, enabling data skipping on tables sorted by the key.
    Larger sets fall back to a salted join.
    """

    def __init__(self, frame: DataFrame, key: str):
        self.key = key
        self._keys = frame.select(key).dropna()
        row_bytes = F.octet_length(F.col(key).cast("string")) + _BYTES_PER_BROADCAST_ROW
        self._is_small = (
            self._keys.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= BROADCAST_BYTES

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._filter(
            rows.filter(self._in_ranges) if self._is_small else rows, "left_semi"
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`keep`, but for selective lookups: only Bloom filter matches are shuffled."""
        return self.keep(rows if self._is_small else self._key_filter.split(rows)[0])

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._filter(rows, "left_anti")

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return rows.join(F.broadcast(self._keys), self.key, how)
        return salted_join(rows, self._keys.distinct(), [self.key], how)

    @cached_property
    def _key_filter(self) -> KeyFilter:
        return KeyFilter.of(self._keys, [self.key])

    @cached_property
    def _in_ranges(self) -> str:
        keys = sorted(self._keys.toArrow()[0].unique().to_pylist())
        bounds = (
            map(_to_sql_literal, key_range)
            for key_range in _build_covering_ranges(keys)
        )
        predicates = (
            f"`{self.key}` >= {low} AND `{self.key}` <= {high}" for low, high in bounds
        )
        return " OR ".join(predicates) or "false"


def _build_covering_ranges(keys: Sequence[str | int]) -> list[tuple]:
    """Cover sorted keys with one range each; above ``MAX_KEY_RANGES``, split only at large gaps."""
    if len(keys) <= MAX_KEY_RANGES:
        return [(key, key) for key in keys]
    ordinals = [key if isinstance(key, int) else _text_to_ordinal(key) for key in keys]
    max_gap = (ordinals[-1] - ordinals[0]) // MAX_KEY_RANGES
    splits = [
        i
        for i, (prev, curr) in enumerate(pairwise(ordinals), 1)
        if curr - prev > max_gap
    ]
    return [
        (keys[start], keys[end - 1]) for start, end in pairwise([0, *splits, len(keys)])
    ]


def _text_to_ordinal(key: str) -> int:
    return int.from_bytes(key.encode()[:32].ljust(32, b"\0"))


def _to_sql_literal(key: str | int) -> str:
    return (
        f"bigint('{key}')"
        if isinstance(key, int)
        else f"string(X'{key.encode().hex()}')"
    )
