"""Count the words or byte sequences in a corpus and sum their lookup values per text.

The count table grows with the corpus and is never truncated. Its most frequent keys, up to a size
limit, are broadcast and summed map-side. All other occurrences are joined with the table. This
avoids shuffling hot keys, and the sums do not depend on the broadcast threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import find_indices_sorted, sum_segments, to_lists, to_struct
from orderlake.llm.texts import Texts, apply_text_udf, iter_text_chunks, sanitize_text
from orderlake.scratch import store

BROADCAST_BYTES = 2**25

# Keys that occur fewer than 2**3 times are not worth broadcasting.
_MIN_BROADCAST_TIER = 3
PENDING_COUNTS = 600_000
_COUNT_COLUMNS = ["key", "uses", "count"]


@dataclass(frozen=True)
class UnitExtractor:
    """Splits texts into keys of one type. ``cut`` returns the keys and per-text offsets."""

    key_type: str
    cut: Callable[[Texts], tuple[pa.Array, np.ndarray]]


def count_units(
    docs: DataFrame, is_training: Column, units: UnitExtractor
) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``uses``) and training texts (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for texts, training_flags in iter_text_chunks(batches, "training"):
            keys, offsets = units.cut(texts)
            encoded = keys.dictionary_encode()
            bin_indices = 2 * encoded.indices.to_numpy() + np.repeat(
                training_flags, np.diff(offsets)
            )
            counts = np.bincount(
                bin_indices, minlength=2 * len(encoded.dictionary)
            ).reshape(-1, 2)
            pending.append(
                pa.table(
                    [encoded.dictionary, counts.sum(axis=1), counts[:, 1]],
                    _COUNT_COLUMNS,
                )
            )
            if sum(map(len, pending)) > PENDING_COUNTS:
                yield from _merge_counts(pending)
                pending = []
        if pending:
            yield from _merge_counts(pending)

    training_col = F.coalesce(is_training, F.lit(False)).alias("training")
    flagged_df = docs.select(sanitize_text().alias("text"), training_col)
    partial_counts_df = flagged_df.mapInArrow(
        count_partition, f"key {units.key_type}, uses long, count long"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("uses", "count"))
    return partial_counts_df.groupBy("key").agg(*sum_exprs)


def _merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
    totals = grouped.aggregate([("uses", "sum"), ("count", "sum")])
    return totals.rename_columns(_COUNT_COLUMNS).to_batches()


def sum_per_text(
    docs: DataFrame, **tables: tuple[UnitExtractor, DataFrame]
) -> DataFrame:
    """Return each row's ``doc_id`` with its unit count and value sums for every lookup table.

    Each table has ``key``, ``uses`` and double value columns, and must contain every key in the
    texts. The unit count is named after the table, and each sum after its value column.
    """
    lookups = {name: _TieredLookup(*table) for name, table in tables.items()}
    map_side_df = docs.select(
        "doc_id", *(lookups[name].on_the_spot().alias(name) for name in tables)
    )
    partial_sums_df = store(
        map_side_df.withColumn("row", F.monotonically_increasing_id()), "partial-sums"
    )
    joined_df, columns = partial_sums_df, []
    for name, lookup in lookups.items():
        rare_keys_df = partial_sums_df.select(
            "row", F.explode(f"{name}.rare").alias("key")
        )
        sum_exprs = (F.sum(value_col).alias(value_col) for value_col in lookup.values)
        rare_sums_df = (
            rare_keys_df.join(lookup.rare, "key").groupBy("row").agg(*sum_exprs)
        )
        joined_df = joined_df.join(rare_sums_df, "row", "left")
        columns.append(F.col(f"{name}.units").alias(name))
        for value_col in lookup.values:
            columns.append(
                (F.col(f"{name}.{value_col}") + F.coalesce(value_col, F.lit(0))).alias(
                    value_col
                )
            )
    return joined_df.select("doc_id", *columns)


class _TieredLookup:
    """A lookup table split into common and ``rare`` keys at a power-of-two ``uses`` threshold."""

    def __init__(self, units: UnitExtractor, table: DataFrame):
        self.values = [name for name in table.columns if name not in ("key", "uses")]
        tier_col = F.length(F.bin("uses")) - 1
        row_bytes = F.octet_length(F.col("key").cast("string")) + 8 * (
            1 + len(self.values)
        )
        min_tier, total_bytes = _MIN_BROADCAST_TIER, 0
        for tier, tier_bytes in sorted(
            table.groupBy(tier_col).agg(F.sum(row_bytes)).collect(), reverse=True
        ):
            total_bytes += tier_bytes
            if total_bytes > BROADCAST_BYTES:
                min_tier = max(min_tier, tier + 1)
        self._units = units
        self._common = table.filter(F.col("uses") >= 2**min_tier).drop("uses")
        self.rare = table.filter(F.col("uses") < 2**min_tier).drop("uses")

    def on_the_spot(self) -> Column:
        """Compute each text's ``units`` count, common-key sums and ``rare`` keys map-side."""
        extract_keys = self._units.cut
        value_cols = self.values
        common_table = self._common.toArrow().sort_by("key")
        # Rare keys get index -1, which selects the appended zero.
        values = {
            name: np.append(common_table[name].to_numpy(), 0.0) for name in value_cols
        }
        sc = self.rare.sparkSession.sparkContext
        broadcast_lookup = sc.broadcast((common_table["key"].combine_chunks(), values))

        def compute_partial_sums(texts: Texts) -> pa.Array:
            common_keys, values = broadcast_lookup.value
            keys, offsets = extract_keys(texts)
            encoded = keys.dictionary_encode()
            codes = encoded.indices.to_numpy()
            lookup_indices = find_indices_sorted(common_keys, encoded.dictionary)
            sums = {
                name: sum_segments(values[name][lookup_indices].take(codes), offsets)
                for name in value_cols
            }
            rare_indices = np.flatnonzero((lookup_indices < 0).take(codes))
            rare_keys = to_lists(
                keys.take(rare_indices), np.searchsorted(rare_indices, offsets)
            )
            return to_struct(units=np.diff(offsets), **sums, rare=rare_keys)

        sum_fields = "".join(f"{name}:double," for name in value_cols)
        return apply_text_udf(
            compute_partial_sums,
            f"struct<units:long,{sum_fields}rare:array<{self._units.key_type}>>",
        )
