"""Per-shard hierarchical navigable small world (HNSW) index (Malkov and Yashunin, TPAMI 2018).

Queries and inserts are processed in batches so that the work can be vectorized. Vectors must be
L2-normalized and in random order, which lets each layer simply hold a prefix of the input
vectors.
"""

from collections.abc import Iterator

import numpy as np

from orderlake.llm.arrays import sizes_to_offsets, concat_ranges

# Number of links created for a new node. A node keeps at most twice as many.
DEGREE = 16
NO_LINK = -1

_BUILD_BEAM_WIDTH = 32
_BATCH_SIZE = 512
# Searches run in single precision, so they accept similarities slightly below the threshold.
_ROUNDING_TOLERANCE = 1e-4


class Graph:
    """HNSW graph. ``layers[0]`` has an adjacency row per vector; each higher layer has fewer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the layers top-down, initializing each with the links of the layer above."""
        sizes = [len(vectors)]
        while sizes[-1] > 1:
            sizes.append(max(1, sizes[-1] // DEGREE))
        graph = cls(vectors, [np.full((sizes.pop(), 2 * DEGREE), NO_LINK, np.int32)])
        for size in reversed(sizes):
            inserted = len(graph.layers[0])
            padding = ((0, size - inserted), (0, 0))
            graph.layers.insert(
                0, np.pad(graph.layers[0], padding, constant_values=NO_LINK)
            )
            while inserted < size:
                batch = np.arange(
                    inserted, min(size, 2 * inserted, inserted + _BATCH_SIZE)
                )
                graph._insert(batch)
                inserted += len(batch)
        return graph

    def within(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with the nodes found at roughly ``threshold`` or above, if any.

        Beam search hits are expanded breadth-first along links in both directions while they stay
        in range, so ``beam`` does not cap the result size. A beam as wide as the shard is exact.
        """
        sources, slots = np.nonzero(self.layers[0] != NO_LINK)
        targets = self.layers[0][sources, slots]
        src = np.append(sources, targets)
        dst = np.append(targets, sources)
        degrees = np.bincount(src, minlength=len(self.vectors))
        offsets = sizes_to_offsets(degrees)
        dst = dst[np.argsort(src)]
        min_cosine = threshold - _ROUNDING_TOLERANCE
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            if beam < len(self.vectors):
                nodes, cosines = self._nearest(batch, beam)
            else:
                cosines = batch @ self.vectors.T
                nodes = np.broadcast_to(np.arange(len(self.vectors)), cosines.shape)
            for row in np.flatnonzero(cosines.max(axis=1) >= min_cosine):
                hits = [nodes[row, cosines[row] >= min_cosine]]
                visited = np.zeros(len(degrees), bool)
                visited[hits[0]] = True
                while len(hits[-1]):
                    prev_visited = visited.copy()
                    visited[
                        dst[concat_ranges(offsets[hits[-1]], degrees[hits[-1]])]
                    ] = True
                    frontier = np.flatnonzero(visited > prev_visited)
                    hits.append(
                        frontier[self.vectors[frontier] @ batch[row] >= min_cosine]
                    )
                yield start + row, np.concatenate(hits)

    def _nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Descend greedily through the upper layers, then run a beam search on the base layer."""
        entry_points = np.zeros(len(queries), np.int32)
        for links in reversed(self.layers[1:]):
            entry_points = self._explore(links, queries, entry_points, 1)[0][:, 0]
        return self._explore(self.layers[0], queries, entry_points, beam)

    def _explore(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first until each query's top ``beam`` nodes are all expanded."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), NO_LINK, np.int32)
        nodes[:, 0] = entry_points
        cosines = self._cosines(queries, nodes)
        pending = cosines.copy()
        # The last column is a sentinel for NO_LINK.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active, entry_points] = True
        while len(active):
            best = pending[active].argmax(axis=1)
            rows = active[:, None]
            pending[active, best] = -np.inf
            neighbors = links[nodes[active, best]]
            neighbors[visited[rows, neighbors]] = NO_LINK
            visited[rows, neighbors] = True
            scores = self._cosines(queries[active], neighbors)
            top_k = np.argpartition(np.hstack([cosines[active], scores]), -beam)[
                :, -beam:
            ]
            top_k += np.arange(len(active))[:, None] * (beam + links.shape[1])
            for state, new_values in (
                (nodes, neighbors),
                (cosines, scores),
                (pending, scores),
            ):
                state[active] = np.hstack([state[active], new_values]).take(top_k)
            active = active[pending[active].max(axis=1) > -np.inf]
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_LINK, np.float32(-np.inf), products)

    def _insert(self, batch: np.ndarray) -> None:
        """Link new nodes to their nearest neighbors among earlier nodes and add reverse links."""
        links = self.layers[0]
        new_vectors = self.vectors[batch]
        is_earlier = np.tri(len(batch), k=-1, dtype=bool)
        closest = np.argsort(
            np.where(is_earlier, -new_vectors @ new_vectors.T, np.inf)
        )[:, :DEGREE]
        batch_neighbors = np.where(
            batch[closest] < batch[:, None], batch[closest], NO_LINK
        )
        graph_neighbors, _ = self._nearest(new_vectors, _BUILD_BEAM_WIDTH)
        selected = self._select(
            batch, np.hstack([graph_neighbors, batch_neighbors]), DEGREE
        )
        links[batch, :DEGREE] = selected
        rows, slots = np.nonzero(selected != NO_LINK)
        order = np.lexsort((slots, selected[rows, slots]))
        targets, counts = np.unique(selected[rows, slots], return_counts=True)
        incoming = np.full((len(targets), counts.max()), NO_LINK, np.int32)
        incoming[np.arange(counts.max()) < counts[:, None]] = batch[rows[order]]
        candidates = -np.sort(-np.hstack([links[targets], incoming[:, :DEGREE]]))
        links[targets] = candidates[:, : 2 * DEGREE]
        over_capacity = np.flatnonzero(candidates[:, 2 * DEGREE] != NO_LINK)
        for chunk in np.array_split(
            over_capacity, len(over_capacity) // _BATCH_SIZE + 1
        ):
            links[targets[chunk]] = self._select(
                targets[chunk], candidates[chunk], 2 * DEGREE
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select the nearest candidates, preferring those closer to the node than to prior picks."""
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines)
        cosines, candidates = (
            np.take_along_axis(x, order, 1) for x in (cosines, candidates)
        )
        points = self.vectors.take(candidates, axis=0)
        occludes = points @ points.transpose(0, 2, 1) > cosines[:, None, :]
        is_occluded = candidates == NO_LINK
        for rank in range(candidates.shape[1]):
            is_occluded[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] > is_occluded[:, [rank]]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_occluded, kind="stable")[:, :max_degree], 1
        )
