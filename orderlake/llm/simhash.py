"""Near-duplicate detection with SimHash (Charikar, STOC 2002), indexed by per-segment popcounts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by one, so Manhattan distance is a lower bound on
Hamming distance. Candidate pairs within distance d come from grid indexes: with the coordinates
partitioned into g groups, such points differ in at most d groups, so they share a unit cell of the
grid over some g - d groups. The bound, then the exact distance, is computed only within a cell.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.arrays import from_lists, offsets_to_segment_ids, iter_chunk_ranges
from orderlake.llm.forest import UnionFind, find_connected_components
from orderlake.llm.texts import Texts, apply_text_udf
from orderlake.operators.skew import salted_join
from orderlake.scratch import store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Skewed cells are split into blocks of about this many points, which are compared pairwise.
BLOCK_POINTS = 2_048

_FINGERPRINT_BITS = 64
_TARGET_NEIGHBOURS = 256
_POINTS_PER_BATCH = 2**18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    whitespace and ASCII-lowercased. A text shorter than one shingle is treated as a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_simhash(texts: Texts) -> pa.Array:
        hashes, offsets = texts.shingle_hashes(shingle_words)
        bin_offsets = 256 * offsets_to_segment_ids(offsets)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        is_set = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
        return pa.array(
            np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
        )

    return apply_text_udf(compute_simhash, "long")


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's minimum ID).

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``.
    No match is missed, regardless of cluster size, and texts are never truncated. Null and empty
    texts have fingerprint 0 and are clustered normally. Duplicate rows are preserved. Rows with a
    null ID are clustered but ignored when choosing the component ID. Other columns are ignored.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints_df = store(fingerprints_df, "fingerprints")
    clusters_df = cluster_fingerprints(fingerprints_df, max_distance)
    joined_df = salted_join(fingerprints_df, clusters_df, ["fingerprint"])
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`cluster_by_simhash` cluster, keeping all columns.

    The row with the minimum ID is kept. Null IDs sort last, and a hash of the text breaks ties.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints_df = docs.select(
        sort_key.alias("doc_id"), fingerprint(shingle_words).alias("fingerprint")
    )
    canonical_keys_df = (
        cluster_fingerprints(fingerprints_df, max_distance)
        .select("component_id")
        .distinct()
    )
    keyed_df = docs.select(sort_key.alias("component_id"), F.struct("*").alias("row"))
    deduplicated_df = keyed_df.dropDuplicates(["component_id"]).join(
        canonical_keys_df, "component_id", "left_semi"
    )
    return deduplicated_df.select("row.*")


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``component_id``, the minimum ``doc_id`` in its cluster.

    ``segment_bits`` affects only performance: shorter segments distinguish more fingerprints.
    """
    nodes = fingerprints_df.groupBy(F.col("fingerprint").alias("node"))
    nodes = store(nodes.agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    grids = _Grids.sized_for(nodes.count(), max_distance, segment_bits)
    cell_assignments = nodes.select("node").mapInArrow(
        grids.place, "cell long, node long"
    )
    edges = (
        _build_tiles(cell_assignments)
        .mapInArrow(grids.link, "src long, dst long")
        .distinct()
    )
    return find_connected_components(nodes, edges).select(
        F.col("node").alias("fingerprint"), "component_id"
    )


def _build_tiles(placed: DataFrame) -> DataFrame:
    """Build bounded-size ``points`` lists that together cover every pair of points in a cell."""
    skewed_cells_df = (
        placed.groupBy("cell").count().filter(F.col("count") > 2 * BLOCK_POINTS)
    )
    skewed_cells_df = skewed_cells_df.select(
        "cell", F.ceil(F.col("count") / BLOCK_POINTS).alias("blocks")
    )
    joined_df = placed.join(store(skewed_cells_df, "crowded-cells"), "cell", "left")
    num_blocks = F.coalesce("blocks", F.lit(1))
    node_block = F.pmod(F.xxhash64("node"), num_blocks)
    other_block = F.col("other")
    # Grouping by the cell itself would let Spark reuse the join's partitioning, one partition per cell.
    tile_key = F.xxhash64(
        "cell", F.least(node_block, other_block), F.greatest(node_block, other_block)
    )
    return (
        joined_df.withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .filter((num_blocks == 1) | (node_block != other_block))
        .groupBy(tile_key)
        .agg(F.collect_list("node").alias("points"))
        .filter(F.size("points") > 1)
        .select("points")
    )


@dataclass(frozen=True)
class _Grids:
    """Grid indexes over embedded fingerprints. ``masks`` selects the segments each grid spans."""

    max_distance: int
    segment_bits: int
    masks: tuple[int, ...]

    @classmethod
    def sized_for(
        cls, num_points: int, max_distance: int, segment_bits: int
    ) -> "_Grids":
        """Build the index, using more and finer grids for larger inputs to limit random collisions."""
        num_segments = _FINGERPRINT_BITS // segment_bits
        if 8 % segment_bits or not 0 <= max_distance < num_segments:
            raise ValueError(
                "segments must divide a byte, and outnumber the bits that may differ"
            )
        collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

        def estimate_cost(num_groups: int) -> float:
            expected_neighbours = num_points * collision_prob ** (
                num_segments * (1 - max_distance / num_groups)
            )
            return math.comb(num_groups, max_distance) * (
                _TARGET_NEIGHBOURS + expected_neighbours
            )

        num_groups = min(
            range(min(max_distance + 2, num_segments), num_segments + 1),
            key=estimate_cost,
        )
        segment_masks = [
            (2**segment_bits - 1) << shift
            for shift in range(0, _FINGERPRINT_BITS, segment_bits)
        ]
        group_masks = [
            sum(segment_masks[group::num_groups]) for group in range(num_groups)
        ]
        masks = map(sum, itertools.combinations(group_masks, num_groups - max_distance))
        return cls(max_distance, segment_bits, tuple(masks))

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode segment popcounts in unary, so Manhattan distance is the popcount of an XOR."""
        counts = _BYTE_TO_BITS.reshape(256, -1, self.segment_bits).sum(
            axis=2, keepdims=True
        )
        unary = (np.arange(self.segment_bits) < counts).reshape(256, 8)
        return np.packbits(unary, bitorder="little")[fingerprints.view(np.uint8)].view(
            np.uint64
        )

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each point to a cell in every grid. Cell ID collisions only add comparisons."""
        for batch in batches:
            points = self.embed(batch["node"].to_numpy())
            for grid_index, mask in enumerate(self.masks):
                cell_ids = points & np.uint64(mask) ^ np.uint64(
                    xxh64_intdigest(b"", grid_index)
                )
                yield pa.record_batch(
                    {"cell": cell_ids.view(np.int64), "node": batch["node"]}
                )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a spanning forest of the near-duplicate pairs within each tile."""
        for batch in batches:
            fingerprints, offsets = from_lists(batch["points"])
            for start, end in iter_chunk_ranges(offsets, _POINTS_PER_BATCH):
                yield self._sweep(
                    fingerprints[offsets[start] : offsets[end]],
                    offsets[start : end + 1],
                )

    def _sweep(self, fingerprints: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        """Sort each tile by popcount and compare pairs with popcounts within ``max_distance``."""
        sort_keys = offsets_to_segment_ids(
            offsets
        ) * 2 * _FINGERPRINT_BITS + np.bitwise_count(fingerprints.view(np.uint64))
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        fingerprints = fingerprints[order]
        bits = fingerprints.view(np.uint64)
        points = self.embed(fingerprints)
        window_ends = np.searchsorted(sort_keys, sort_keys + self.max_distance, "right")
        union_find = UnionFind(len(fingerprints))
        left = np.arange(len(fingerprints))
        for step in itertools.count(1):
            left = left[left + step < window_ends[left]]
            if not len(left):
                return union_find.links(fingerprints)
            matches = left[
                np.bitwise_count(points[left] ^ points[left + step])
                <= self.max_distance
            ]
            matches = matches[
                np.bitwise_count(bits[matches] ^ bits[matches + step])
                <= self.max_distance
            ]
            union_find.join(matches, matches + step)
