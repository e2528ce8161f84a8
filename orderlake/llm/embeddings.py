"""Detect near-duplicate embeddings using one HNSW index per shard.

Identical vectors are deduplicated first. Each label's vectors are then hash-partitioned into shards
of bounded size, and one task per pair of shards queries one shard's index with the other's vectors.
The task first measures its recall against brute force and widens its beam until it meets the
target. It returns link counts and a spanning forest rather than the pairs themselves.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderlake.llm.arrays import sizes_to_offsets, from_lists, to_lists
from orderlake.llm.forest import UnionFind, find_connected_components
from orderlake.llm.hnsw import DEGREE, Graph
from orderlake.operators.skew import salted_join
from orderlake.scratch import store

SIMILARITY_THRESHOLD = 0.93

_SEARCH_RESULT_SCHEMA = "node long, n_links long, root long, beam long, recall double"


class EmbeddingClusters(NamedTuple):
    """Cluster assignments per vector, and the ``beam`` and measured ``recall`` per shard pair."""

    vectors: DataFrame
    audits: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shard_vectors: int = 20_000,
    min_recall: float = 0.98,
    first_beam: int = 16,
    audit_queries: int = 128,
) -> EmbeddingClusters:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Each output row has ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (the minimum reachable id) and ``kept`` (whether that is its own id). Every link has a cosine of
    at least ``threshold`` in double precision. Each task must reach ``min_recall`` on
    ``audit_queries`` sampled queries and as many synthetic probes placed right at the threshold.

    A row has no links if its label is null, or its vector is null, zero or contains a null or
    non-finite value. Vectors of different lengths never link. Duplicate rows link like any identical
    vectors. A row with a null id is clustered, but never supplies a component id and is not kept.
    Other columns are ignored. The cost per label is quadratic in its number of shards.
    """
    # Keep float32 vectors as is to halve the shuffle size. Tasks upcast them losslessly.
    is_float32 = ("embedding", "array<float>") in embeddings.dtypes
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        "vec_id",
        F.when(is_valid, _digest(F.col("label"), vector)).alias("digest"),
        F.struct("label", F.size(vector).alias("length")).alias("space"),
        vector.alias("vector"),
    )
    deduplicated = (
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "space", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    )
    nodes = store(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    search = _NeighborSearch(threshold, min_recall, first_beam, audit_queries)
    shard_pairs = _group_shard_pairs(_build_shard_graphs(nodes, shard_vectors))
    results = store(
        shard_pairs.applyInArrow(
            lambda shards: search.run(shards), _SEARCH_RESULT_SCHEMA
        ),
        "found",
    )

    edges = (
        results.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("src", "dst")
    )
    link_counts = (
        results.dropna(subset="node")
        .groupBy("node")
        .agg(F.sum("n_links").alias("others"))
    )
    components = find_connected_components(nodes, edges).join(
        link_counts, "node", "left"
    )
    n_links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
    components = components.select("digest", "component_id", n_links.alias("n_links"))
    component_id = F.coalesce("component_id", "vec_id")
    vectors = salted_join(
        rows.select("vec_id", "digest"), components, ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
    return EmbeddingClusters(vectors, results.select("beam", "recall").dropna())


def _digest(*columns: Column) -> Column:
    """Return a 128-bit hash, wide enough that distinct vectors are not mistaken for duplicates."""
    return F.concat_ws(
        "-", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in range(2))
    )


def _build_shard_graphs(nodes: DataFrame, shard_vectors: int) -> DataFrame:
    """Shard and index the vectors, adding ``shard``, ``position`` and ``links`` for all layers."""
    sizes = nodes.groupBy("space").count().filter(F.col("count") > 1)
    sizes = sizes.select(
        "space", F.ceil(F.col("count") / shard_vectors).alias("shards")
    )
    sharded = salted_join(nodes, sizes, ["space"], spread_by=["node"]).select(
        "space",
        "shards",
        F.pmod(F.hash("digest"), F.col("shards")).alias("shard"),
        F.xxhash64("digest").alias("position"),
        "node",
        "copies",
        "vector",
    )
    schema = sharded.withColumn("links", F.lit(None).cast("array<int>")).schema
    return sharded.groupBy("space", "shard").applyInArrow(_build_hnsw_index, schema)


def _group_shard_pairs(graphs: DataFrame) -> GroupedData:
    """Group rows by every unordered pair of shards within a space, including self-pairs."""
    paired = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    return paired.groupBy(
        "space", F.least("shard", "other"), F.greatest("shard", "other")
    )


def _build_hnsw_index(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("position")
    layers = Graph.build(_l2_normalize(_to_scaled_matrix(shard))).layers
    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    links = np.concatenate(layers)[np.argsort(node_indices, kind="stable")]
    offsets = sizes_to_offsets(np.bincount(node_indices) * links.shape[1])
    return shard.append_column("links", to_lists(links.ravel(), offsets))


def _extract_layers(shard: pa.Table) -> list[np.ndarray]:
    links, offsets = from_lists(shard["links"].combine_chunks())
    rows, offsets = links.reshape(-1, 2 * DEGREE), offsets // (2 * DEGREE)
    layer_counts = np.diff(offsets)
    return [
        rows[offsets[:-1][layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors scaled by powers of two, which is exact and avoids overflow on squaring."""
    values, _ = from_lists(rows["vector"].combine_chunks())
    vectors = values.astype(np.float64, copy=False).reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass(frozen=True)
class _NeighborSearch:
    threshold: float
    min_recall: float
    first_beam: int
    audit_queries: int

    def run(self, rows: pa.Table) -> pa.Table:
        """Query the higher-numbered shard's index with the other's vectors, or its own if alone."""
        rows = rows.sort_by([("shard", "descending"), ("position", "ascending")])
        num_indexed = pc.sum(pc.equal(rows["shard"], rows["shard"][0])).as_py()
        query_offset = num_indexed % len(rows)
        vectors = _to_scaled_matrix(rows)
        copies = rows["copies"].to_numpy()
        node_ids = rows["node"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        queries = _l2_normalize(vectors[query_offset:])
        graph = Graph(
            _l2_normalize(vectors[:num_indexed]), _extract_layers(rows[:num_indexed])
        )
        beam, recall = self._passing_beam(graph, queries)
        union_find = UnionFind(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        for query_idx, neighbors in graph.within(queries, self.threshold, beam):
            query_row = query_offset + query_idx
            # Within a single shard, count each pair only once, from its later vector.
            if len(neighbors := neighbors[neighbors < query_row]):
                cosines = (
                    vectors[neighbors]
                    @ vectors[query_row]
                    / (norms[neighbors] * norms[query_row])
                )
                neighbors = neighbors[cosines >= self.threshold]
                n_links[query_row] += copies[neighbors].sum()
                n_links[neighbors] += copies[query_row]
                union_find.join(neighbors, np.full(len(neighbors), query_row))
        linked = pa.table(
            {"node": node_ids, "n_links": n_links, "root": node_ids[union_find.root]}
        )
        audit = pa.table({"beam": [beam], "recall": [recall]})
        return pa.concat_tables(
            [linked.filter(n_links > 0), audit], promote_options="default"
        )

    def _passing_beam(self, graph: Graph, queries: np.ndarray) -> tuple[int, float]:
        """Double the beam width until the mean per-query recall reaches ``min_recall``."""
        rng = np.random.default_rng(0)
        # Real near duplicates may be rare or easy to find, so add synthetic worst-case probes.
        sources = rng.choice(graph.vectors, self.audit_queries).astype(np.float64)
        noise = rng.standard_normal(sources.shape)
        orthogonal = _l2_normalize(
            noise - sources * (noise * sources).sum(axis=1, keepdims=True)
        )
        angle = 0.99 * np.arccos(self.threshold)
        probes = _l2_normalize(np.cos(angle) * sources + np.sin(angle) * orthogonal)
        audit_vectors = np.vstack([rng.choice(queries, self.audit_queries), probes])
        ground_truth = audit_vectors @ graph.vectors.T >= self.threshold
        expected = ground_truth.sum(axis=1)
        beam = self.first_beam
        while True:
            found = np.zeros(len(audit_vectors))
            for query_idx, neighbors in graph.within(
                audit_vectors, self.threshold, beam
            ):
                found[query_idx] = ground_truth[query_idx, neighbors].sum()
            query_recalls = found[expected > 0] / expected[expected > 0]
            recall = float(query_recalls.mean()) if len(query_recalls) else 1.0
            if recall >= self.min_recall or beam >= len(graph.vectors):
                return beam, recall
            beam *= 2
