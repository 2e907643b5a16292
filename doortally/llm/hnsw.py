"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2016).

Searches are batched, so each step is a few vectorized array operations. Nodes are also inserted in
batches, which start small and grow geometrically (Manohar et al., "ParlayANN", 2024).
"""

from dataclasses import dataclass

import numpy as np

from doortally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

NO_NEIGHBOUR = -1
_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW graph stored as flat adjacency lists, padded with ``NO_NEIGHBOUR``.

    The list for node ``i`` is ``neighbours[offsets[i]:offsets[i + 1]]``, with ``2 * degree`` slots for the
    base layer and ``degree`` for each higher layer that contains the node. Nodes are sorted by descending
    level, so node 0 is the entry point.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray
    degree: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, breadth: int, seed: int = 0
    ) -> "Graph":
        """Build a graph, linking each vector to a diverse subset of its ``breadth`` nearest candidates.

        The vectors must already be in random order.
        """
        levels = (
            np.random.default_rng(seed)
            .exponential(1 / np.log(degree), len(vectors))
            .astype(int)
        )
        levels = np.sort(levels)[::-1]
        offsets = lengths_to_offsets((levels + 2) * degree)
        graph = cls(
            vectors, np.full(offsets[-1], NO_NEIGHBOUR, np.int32), offsets, degree
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(
                    len(vectors), num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 4)
                ),
            )
            graph._insert(batch, levels[batch], breadth)
            num_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, k: int, breadth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` approximate nearest neighbours of each query, nearest first, and their distances."""
        nodes, distances = [], []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            candidates = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(range(self._layers)):
                candidates, sq_distances = self._search_layer(
                    batch, candidates[:, 0], layer, 1 if layer else max(breadth, k)
                )
            nodes.append(candidates[:, :k])
            distances.append(np.sqrt(sq_distances[:, :k]))
        return np.concatenate(nodes), np.concatenate(distances)

    @property
    def _layers(self) -> int:
        return self.offsets[1] // self.degree - 1

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        start = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes, None] + np.arange(start, (layer + 2) * self.degree)

    def _squared_distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distances from each query to its row of nodes.

        ``NO_NEIGHBOUR`` maps to infinity and real distances are clipped to stay finite, so padding sorts last.
        """
        rows, columns = np.nonzero(nodes != NO_NEIGHBOUR)
        diffs = self.vectors.take(nodes[rows, columns], axis=0)
        diffs -= queries.take(rows, axis=0)
        sq_distances = np.full(nodes.shape, np.inf)
        sq_distances[rows, columns] = np.einsum("ij,ij->i", diffs, diffs).clip(
            max=np.finfo(float).max
        )
        return sq_distances

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, breadth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer, nearest node first, until each query's ``breadth`` nearest are expanded."""
        candidates = np.full((len(queries), breadth), NO_NEIGHBOUR, np.int32)
        candidates[:, 0] = entry_points
        sq_distances = self._squared_distances(queries, candidates)
        pending = candidates != NO_NEIGHBOUR
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(pending.any(axis=1))):
            nearest = pending[active].argmax(axis=1)
            pending[active, nearest] = False
            neighbours = self.neighbours[
                self._slots(candidates[active, nearest], layer)
            ]
            neighbours[visited[active[:, None], neighbours]] = NO_NEIGHBOUR
            visited[active[:, None], neighbours] = True

            merged = np.hstack(
                [
                    sq_distances[active],
                    self._squared_distances(queries[active], neighbours),
                ]
            )
            top_indices = merged.argsort(axis=1, kind="stable")[:, :breadth]
            top_indices += merged.shape[1] * np.arange(len(active))[:, None]
            sq_distances[active] = merged.take(top_indices)
            candidates[active] = np.hstack([candidates[active], neighbours]).take(
                top_indices
            )
            pending[active] = np.hstack(
                [pending[active], neighbours != NO_NEIGHBOUR]
            ).take(top_indices)
        return candidates, sq_distances

    def _insert(self, batch: np.ndarray, levels: np.ndarray, breadth: int) -> None:
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(range(self._layers)):
            in_layer = levels >= layer
            candidates, _ = self._search_layer(
                self.vectors[batch],
                entry_points,
                layer,
                breadth if in_layer.any() else 1,
            )
            entry_points = candidates[:, 0]
            if in_layer.any():
                nodes = batch[in_layer]
                neighbours = self._diverse(nodes, candidates[in_layer], self.degree)
                self.neighbours[self._slots(nodes, layer)[:, : neighbours.shape[1]]] = (
                    neighbours
                )
                self._link_back(nodes, neighbours, layer)

    def _link_back(self, nodes: np.ndarray, neighbours: np.ndarray, layer: int) -> None:
        """Add reverse edges from ``neighbours`` to the new nodes, and prune adjacency lists that overflow."""
        rows, columns = np.nonzero(neighbours != NO_NEIGHBOUR)
        order = neighbours[rows, columns].argsort(kind="stable")
        sources = nodes[rows[order]]
        targets = neighbours[rows, columns][order]
        runs = run_offsets(targets)
        targets = targets[runs[:-1]]
        counts = np.diff(runs)
        incoming = np.full((len(targets), counts.max()), NO_NEIGHBOUR, np.int32)
        incoming[
            offsets_to_row_indices(runs), concat_ranges(np.zeros_like(counts), counts)
        ] = sources

        slots = self._slots(targets, layer)
        max_degree = slots.shape[1]
        links = np.sort(np.hstack([self.neighbours[slots], incoming]), axis=1)[:, ::-1]
        degrees = (links != NO_NEIGHBOUR).sum(axis=1)
        overflow_rows = np.flatnonzero(degrees > max_degree)
        overflow_rows = overflow_rows[degrees[overflow_rows].argsort()]
        for start in range(0, len(overflow_rows), _BATCH_SIZE // 2):
            batch = overflow_rows[start : start + _BATCH_SIZE // 2]
            links[batch, :max_degree] = self._diverse(
                targets[batch], links[batch, : degrees[batch[-1]]], max_degree
            )
        self.neighbours[slots] = links[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to ``max_degree`` neighbours per node, nearest first, using the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        """
        order = self._squared_distances(self.vectors[nodes], candidates).argsort(
            axis=1, kind="stable"
        )
        candidates = np.take_along_axis(candidates, order, axis=1)
        diffs = self.vectors[candidates] - self.vectors[nodes, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        occludes = 2 * dot_products > np.einsum("nii->ni", dot_products)[:, :, None]
        is_selected = candidates != NO_NEIGHBOUR
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        top_indices = (~is_selected).argsort(axis=1, kind="stable")[:, :max_degree]
        return np.take_along_axis(
            np.where(is_selected, candidates, NO_NEIGHBOUR), top_indices, axis=1
        )
