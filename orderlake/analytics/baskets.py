"""Market basket analysis: frequent itemsets and product pair affinity.

Itemsets grow one product at a time, as in FP-growth, but breadth first and in DataFrames, which
can spill to disk, unlike an in-memory tree in a single task. The unit of work is a prefix row: an
itemset (``chosen``), the basket suffix that could extend it (``rest``), and the number of
``baskets`` that share both. Infrequent products are pruned up front, identical prefix rows are
merged, and candidate extensions are partially aggregated in each task before the shuffle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import zero_if_null, safe_divide
from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.scratch import materialize

_POSITIONS_PER_CHUNK = 64


@dataclass(frozen=True)
class Baskets:
    """Distinct (``basket``, ``product``) rows and the total basket count."""

    members: DataFrame
    count: int

    @classmethod
    def of_orders(cls, order_docs: DataFrame) -> "Baskets":
        """Build one basket per order id from the products of all documents with that id."""
        items = order_docs.select("order_id", F.explode("items.product_id"))
        members = materialize(items.toDF("basket", "product").dropna().distinct())
        return cls(members, members.select("basket").distinct().count())

    def frequent_products(self, min_baskets: int) -> DataFrame:
        """Return the products in at least ``min_baskets`` baskets, with their basket counts."""
        counts = self.members.groupBy("product").agg(F.count("*").alias("baskets"))
        return materialize(counts.filter(F.col("baskets") >= min_baskets))

    def only(self, products: DataFrame) -> DataFrame:
        """Filter ``members`` to ``products``; no others can be part of a frequent itemset."""
        return salted_join(
            self.members, products.select("product"), ["product"], "left_semi"
        )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Return all itemsets, of any size, that meet both ``min_baskets`` and ``min_support``.

    At most (mean basket size / ``min_support``) products are frequent, which bounds the size of
    each prefix row. An itemset is labelled with its sorted, comma-separated product ids. Commas
    and backslashes within an id are escaped.
    """
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))
    products = baskets.frequent_products(min_count)
    itemsets_by_size = [products.select(F.array("product").alias("chosen"), "baskets")]
    prefixes = _build_initial_prefixes(
        _collect_product_lists(baskets.only(products), "basket")
    )
    while True:
        frequent_extensions = materialize(
            _count(_generate_candidates(prefixes)).filter(F.col("baskets") >= min_count)
        )
        if frequent_extensions.isEmpty():
            break
        itemsets_by_size.append(
            frequent_extensions.select(
                F.array_append("chosen", F.col("product")), "baskets"
            )
        )
        prefixes = _extend_prefixes(
            _prune_infrequent_products(prefixes, frequent_extensions)
        )
    escaped_ids = F.transform(
        "chosen", lambda product_id: F.regexp_replace(product_id, r"[,\\]", r"\\$0")
    )
    return reduce(DataFrame.union, itemsets_by_size).select(
        F.array_join(escaped_ids, ",").alias("products"),
        F.size("chosen").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(baskets.count)).alias("support"),
    )


def compute_pair_affinity(
    baskets: Baskets, min_baskets: int = 3, tile_size: int = 512
) -> DataFrame:
    """Compute confidence and lift for product pairs that share at least ``min_baskets`` baskets.

    A qualifying pair still occurs after excluding any ``min_baskets - 1`` baskets. Up to that many
    of the largest baskets above ``tile_size`` therefore skip candidate generation and only add to
    the counts of pairs found elsewhere. Remaining oversized baskets are tiled across tasks.
    """
    products = baskets.frequent_products(min_baskets)
    num_tiles = F.ceil(F.count("*") / tile_size).alias("tiles")
    oversized = materialize(
        baskets.members.groupBy("basket").agg(num_tiles).filter(F.col("tiles") > 1)
    )
    largest_baskets = (
        oversized.orderBy(F.desc("tiles"), "basket").limit(min_baskets).collect()
    )
    deferred_ids = [row.basket for row in largest_baskets[: min_baskets - 1]]
    is_deferred = F.col("basket").isin(deferred_ids)

    members = baskets.only(products).filter(~is_deferred)
    if len(largest_baskets) > len(deferred_ids):
        extensions = _generate_tiled_candidates(materialize(members), oversized)
    else:
        extensions = _generate_candidates(
            _build_initial_prefixes(_collect_product_lists(members, "basket"))
        )
    candidates = _count(extensions).filter(
        F.col("baskets") + len(deferred_ids) >= min_baskets
    )
    pairs = materialize(candidates.select(F.col("chosen")[0], "product", "baskets"))

    deferred_by_product = (
        baskets.members.filter(is_deferred)
        .groupBy("product")
        .agg(F.collect_set("basket"))
    )
    product_stats = materialize(products.join(deferred_by_product, "product", "left"))
    scored = _score_pairs(
        pairs.toDF("product_a", "product_b", "proposals"), product_stats, baskets.count
    )
    return scored.filter(F.col("pair_baskets") >= min_baskets)


def _score_pairs(
    pairs: DataFrame, product_stats: DataFrame, total_baskets: int
) -> DataFrame:
    hot_keys = {side: find_hot_keys(pairs, [f"product_{side}"]) for side in "ab"}
    for side in "ab":
        side_stats = product_stats.toDF(
            f"product_{side}", f"baskets_{side}", f"held_{side}"
        )
        pairs = salted_join(pairs, side_stats, [f"product_{side}"], hot=hot_keys[side])
    pair_count = F.col("proposals") + zero_if_null(
        F.array_size(F.array_intersect("held_a", "held_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        pair_count.alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        safe_divide(pair_count, "baskets_a").alias("confidence_ab"),
        safe_divide(pair_count, "baskets_b").alias("confidence_ba"),
        (
            safe_divide(pair_count, "baskets_a")
            * safe_divide(F.lit(total_baskets), "baskets_b")
        ).alias("lift"),
    )


def _generate_tiled_candidates(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Generate candidate pairs within each tile of a basket and across every pair of its tiles."""
    with_tile_counts = salted_join(members, oversized, ["basket"], "left").fillna(
        1, "tiles"
    )
    tiled = with_tile_counts.withColumn(
        "tile", F.pmod(F.hash("product"), F.col("tiles"))
    )
    product_lists = materialize(
        _collect_product_lists(tiled, "basket", "tiles", "tile")
    )
    left_tiles = product_lists.filter(F.col("tile") < F.col("tiles") - 1).select(
        "basket",
        F.col("rest").alias("others"),
        F.explode(F.sequence(F.col("tile") + 1, F.col("tiles") - 1)).alias("tile"),
    )
    # These rows are small but expensive to expand, so AQE must not coalesce their partitions.
    tile_pairs = (
        left_tiles.join(product_lists, ["basket", "tile"])
        .groupBy("others", "rest")
        .count()
    )
    cross_tile_candidates = (
        tile_pairs.repartition(
            _get_num_partitions(members), F.xxhash64("others", "rest")
        )
        .withColumn("one", F.explode("others"))
        .withColumn("other", F.explode("rest"))
        .select(F.array(F.least("one", "other")), F.greatest("one", "other"), "count")
    )
    return _generate_candidates(_build_initial_prefixes(product_lists)).union(
        cross_tile_candidates
    )


def _collect_product_lists(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.sort_array(F.collect_list("product")).alias("rest")
    )


def _build_initial_prefixes(product_lists: DataFrame) -> DataFrame:
    empty_prefix = F.array().cast("array<string>")
    return _extend_prefixes(
        product_lists.select(
            empty_prefix.alias("chosen"), "rest", F.lit(1).alias("baskets")
        )
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend ``chosen`` with each product in ``rest``, keeping later products as the new suffix.

    The cost is quadratic in the length of ``rest``, so long suffixes have their positions split
    across tasks.
    """
    extendable = prefixes.filter(F.size("rest") > 1).groupBy("chosen", "rest")
    merged = materialize(extendable.agg(F.sum("baskets").alias("baskets")))
    merged = merged.withColumn(
        "hands", F.ceil(F.size("rest") / _POSITIONS_PER_CHUNK).cast("int")
    )
    chunks = merged.withColumn("first", F.explode(F.sequence(F.lit(1), "hands")))
    # An explicit partition count stops AQE from coalescing these small but expensive partitions.
    repartitioned = chunks.filter("hands > 1").repartition(
        _get_num_partitions(prefixes), "chosen", "rest", "first"
    )
    positions = F.explode(F.sequence("first", F.size("rest") - 1, "hands")).alias(
        "turn"
    )
    return (
        chunks.filter("hands = 1")
        .union(repartitioned)
        .select("*", positions)
        .select(
            F.array_append("chosen", F.element_at("rest", F.col("turn"))).alias(
                "chosen"
            ),
            F.slice("rest", F.col("turn") + 1, F.size("rest")).alias("rest"),
            "baskets",
        )
    )


def _get_num_partitions(frame: DataFrame) -> int:
    return 4 * frame.sparkSession.sparkContext.defaultParallelism


def _generate_candidates(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("chosen", F.explode("rest").alias("product"), "baskets")


def _count(extensions: DataFrame) -> DataFrame:
    return extensions.groupBy("chosen", "product").agg(
        F.sum("baskets").alias("baskets")
    )


def _prune_infrequent_products(
    prefixes: DataFrame, frequent_extensions: DataFrame
) -> DataFrame:
    """Filter each suffix to the products that form a frequent itemset with its prefix."""
    allowed = frequent_extensions.groupBy("chosen").agg(
        F.collect_list("product").alias("allowed")
    )
    joined = salted_join(
        prefixes.filter(F.size("rest") > 1),
        allowed.filter(F.size("allowed") > 1),
        ["chosen"],
    )
    return joined.select(
        "chosen", F.array_intersect("rest", "allowed").alias("rest"), "baskets"
    )
