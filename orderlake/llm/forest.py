"""Find connected components without materializing all pairs within a component."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.skew import salted_join
from orderlake.scratch import store

LINKS_PER_TASK = 1_000_000


class UnionFind:
    """Union-find over ``range(size)``. ``root`` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of ``left`` and ``right`` elements."""
        while (is_disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def links(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return a minimal edge list linking each non-root id ``src`` to its root id ``dst``."""
        non_roots = np.flatnonzero(self.root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"src": node_ids[non_roots], "dst": node_ids[self.root[non_roots]]}
        )


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum reachable id, to ``nodes`` (``node``, ``least_id``).

    ``edges`` has node columns ``src`` and ``dst``. Each partition of up to roughly
    ``LINKS_PER_TASK`` edges is reduced to star graphs, which are then merged by contraction.
    """
    edges = store(edges.select("src", "dst"), "links")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(2, parallelism, math.ceil(edges.count() / LINKS_PER_TASK))
    stars = store(
        edges.repartition(num_partitions).mapInArrow(_stars, "src long, dst long"),
        "stars",
    )
    vertices = stars.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    members = (
        connected_components(vertices, stars)
        .select("id", "component")
        .toDF("node", "root")
    )
    members = store(members.join(nodes.select("node", "least_id"), "node"), "members")
    min_ids = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    assignments = salted_join(members, min_ids, ["root"]).select("node", "component_id")
    labeled_nodes = nodes.join(assignments, "node", "left")
    return labeled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "least_id")
    )


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if edges:
        node_ids, indices = np.unique(
            np.concatenate(edges, axis=1), return_inverse=True
        )
        union_find = UnionFind(len(node_ids))
        union_find.join(*indices.reshape(2, -1))
        yield union_find.links(node_ids)
