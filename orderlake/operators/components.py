"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to the minimum of itself and its neighbours under a new pseudo-random
order. This shrinks any graph, including long chains, by a constant factor, and fully contracted
components drop out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.scratch import materialize, store


def link_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Build edges connecting all IDs that share a key, given ``id`` and ``key`` columns.

    Each ID links to its key's minimum ID, so n IDs produce n - 1 edges instead of all pairs.
    """
    node_keys = materialize(node_keys.select("key", "id").distinct())
    hubs = node_keys.groupBy("key").agg(
        F.min("id").alias("hub"), F.count("*").alias("holders")
    )
    joined = salted_join(node_keys, hubs.filter(F.col("holders") > 1), ["key"])
    edges = joined.select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    return edges.filter(F.col("src") != F.col("dst"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``id`` in ``nodes`` with its ``component`` (minimum member ID) and its ``size``.

    IDs in ``nodes`` should be distinct. The ``src`` and ``dst`` columns of ``edges`` reference them.
    """
    node_roots = _resolve_roots(_contract_graph(edges))
    components = node_roots.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    assignments = salted_join(node_roots, components, ["root"])
    return nodes.join(assignments, "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract until no edges remain, returning an ``id`` to ``root`` mapping per iteration."""
    both_directions = F.array(
        _directed_edge("src", "dst"), _directed_edge("dst", "src")
    )
    adjacency = materialize(edges.select(F.inline(both_directions)).distinct())
    mappings: list[DataFrame] = []
    while not mappings or not adjacency.isEmpty():
        iteration = len(mappings)
        min_priority = F.least(
            _node_priority("id", iteration), _node_priority("neighbour", iteration)
        )
        mappings.append(
            materialize(
                adjacency.groupBy("id").agg(F.min(min_priority)["id"].alias("root"))
            )
        )
        # Each pass relabels one endpoint and reverses the edge, so two passes relabel both.
        hot_keys = find_hot_keys(adjacency, ["id"])
        for _ in range(2):
            relabelled = salted_join(adjacency, mappings[-1], ["id"], hot=hot_keys)
            adjacency = relabelled.select("neighbour", "root").toDF("id", "neighbour")
        # A checkpoint would retain the join size estimate, whose digit count triples per iteration.
        adjacency = store(
            adjacency.filter(F.col("id") != F.col("neighbour")).distinct(), "arcs"
        )
    return mappings


def _directed_edge(src_col: str, dst_col: str) -> Column:
    return F.struct(F.col(src_col).alias("id"), F.col(dst_col).alias("neighbour"))


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a node's sort key. Iteration 0 sorts by ID to collapse min-ID stars in one pass."""
    rank = F.xxhash64(node_col, F.lit(iteration)) if iteration else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))


def _resolve_roots(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final root by joining the mappings from last (smallest) to first."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = salted_join(mapping, resolved.toDF("root", "final"), ["root"], "left")
        resolved = joined.select("id", F.coalesce("final", "root").alias("root"))
    return materialize(resolved)
