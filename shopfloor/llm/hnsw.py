"""A hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin, 2018).

Searches and inserts are batched so that they run as vectorised array operations.
"""

from dataclasses import dataclass

import numpy as np

from shopfloor.llm.arrays import slices

NO_NODE = -1

_BUILD_BEAM_WIDTH = 32
_INSERT_BATCH_SIZE = 256
_UPPER_LAYER_BEAM_WIDTH = 2
_EXPANSION_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class Graph:
    """An HNSW index. ``links[layer, node]`` lists neighbours, padded with ``NO_NODE``. Node 0 is on every layer."""

    vectors: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int) -> "Graph":
        """Build the index. Each layer takes the first ``2 / degree`` of the one below, so input should be shuffled."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(2 * layer_sizes[-1] // degree)
        graph = cls(
            vectors,
            np.full((len(layer_sizes), len(vectors), degree), NO_NODE, np.int32),
        )
        n_inserted = 1
        for top_layer in reversed(range(len(layer_sizes))):
            while n_inserted < layer_sizes[top_layer]:
                batch = np.arange(
                    n_inserted,
                    min(
                        2 * n_inserted,
                        n_inserted + _INSERT_BATCH_SIZE,
                        layer_sizes[top_layer],
                    ),
                )
                graph._insert(batch, top_layer)
                n_inserted += len(batch)
        return graph

    def within(
        self, queries: np.ndarray, min_similarity: float, beam_width: int
    ) -> np.ndarray:
        """Run a range search and return a ``[query, node]`` mask of nodes found with at least ``min_similarity``.

        Beam search finds the initial matches, which are then expanded breadth-first with no limit on the result size.
        """
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(range(len(self.links))):
            layer_beam_width = (
                max(beam_width // 8, _UPPER_LAYER_BEAM_WIDTH) if layer else beam_width
            )
            nearest, similarities = self._search(
                queries, nearest, layer, layer_beam_width
            )
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        visited = self._marks(nearest)
        query_idx, rank = np.nonzero(similarities >= min_similarity)
        node_idx = nearest[query_idx, rank]
        while len(query_idx):
            matches[query_idx, node_idx] = True
            frontier = [
                self._flood(
                    queries, query_idx[batch], node_idx[batch], visited, min_similarity
                )
                for batch in slices(len(query_idx), _EXPANSION_BATCH_SIZE)
            ]
            query_idx, node_idx = np.concatenate(frontier, axis=1)
        return matches

    def _flood(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        node_idx: np.ndarray,
        visited: np.ndarray,
        min_similarity: float,
    ) -> np.ndarray:
        flat_idx = query_idx[:, None] * visited.shape[1] + self.links[0, node_idx]
        flat_idx = np.unique(flat_idx[~visited.ravel()[flat_idx]])
        visited.ravel()[flat_idx] = True
        query_idx, node_idx = np.divmod(flat_idx, visited.shape[1])
        return np.stack([query_idx, node_idx])[
            :, np.vecdot(queries[query_idx], self.vectors[node_idx]) >= min_similarity
        ]

    def _search(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first. Return up to ``beam_width`` nodes and similarities per query, nearest first."""
        entry_points = entry_points[:, :beam_width]
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        similarities = self._similarities(queries, nodes)
        is_open = nodes != NO_NODE
        visited = self._marks(nodes)
        active = np.arange(len(queries))
        while len(active := active[is_open[active].any(axis=1)]):
            best_idx = is_open[active].argmax(axis=1)
            is_open[active, best_idx] = False
            neighbours = self.links[layer, nodes[active, best_idx]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True

            merged = np.hstack(
                [similarities[active], self._similarities(queries[active], neighbours)]
            )
            top_idx = (
                np.argsort(-merged, axis=1)[:, :beam_width]
                + merged.shape[1] * np.arange(len(active))[:, None]
            )
            similarities[active] = merged.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            is_open[active] = np.hstack([is_open[active], neighbours != NO_NODE]).take(
                top_idx
            )
        return nodes, similarities

    def _insert(self, batch: np.ndarray, top_layer: int) -> None:
        """Insert a batch of nodes. Graph search cannot reach them yet, so nearest peers are added as candidates."""
        vectors = self.vectors[batch]
        batch_similarities = vectors @ vectors.T
        np.fill_diagonal(batch_similarities, -np.inf)
        peers = batch[
            np.argsort(-batch_similarities, axis=1)[
                :, : min(len(batch) - 1, _BUILD_BEAM_WIDTH // 4)
            ]
        ]
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(range(len(self.links))):
            nearest, _ = self._search(
                vectors,
                nearest,
                layer,
                _BUILD_BEAM_WIDTH if layer <= top_layer else _UPPER_LAYER_BEAM_WIDTH,
            )
            if layer <= top_layer:
                neighbours = self._diverse(
                    batch, np.hstack([nearest, peers]), self.links.shape[2] // 2
                )
                self.links[layer, batch, : neighbours.shape[1]] = neighbours
                self._link_back(
                    layer, np.repeat(batch, neighbours.shape[1]), neighbours.ravel()
                )

    def _link_back(self, layer: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add the reverse of each new edge and prune neighbour lists that exceed the maximum degree."""
        links = self.links[layer]
        degree = self.links.shape[2]
        needs_reverse = (targets != NO_NODE) & (links[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[needs_reverse], kind="stable")
        sources = sources[needs_reverse][order]
        targets = targets[needs_reverse][order]
        batch_idx, slot = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), degree // 2
        )
        for in_batch in (batch_idx == i for i in range(batch_idx.max(initial=-1) + 1)):
            nodes, row_idx = np.unique(targets[in_batch], return_inverse=True)
            candidates = np.pad(
                links[nodes], ((0, 0), (0, degree // 2)), constant_values=NO_NODE
            )
            candidates[row_idx, degree + slot[in_batch]] = sources[in_batch]
            candidates = -np.sort(-candidates, axis=1)
            exceeds_degree = candidates[:, degree] != NO_NODE
            pruned = self._diverse(
                nodes[exceeds_degree], candidates[exceeds_degree], degree - degree // 4
            )
            candidates[exceeds_degree] = NO_NODE
            candidates[exceeds_degree, : pruned.shape[1]] = pruned
            links[nodes] = candidates[:, :degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected, then backfill with the nearest others."""
        similarities = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(array, order, axis=1)
            for array in (candidates, similarities)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours],
            axis=1,
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        similarities[nodes == NO_NODE] = -np.inf
        return similarities

    def _marks(self, nodes: np.ndarray) -> np.ndarray:
        """Build each query's visited mask. The extra last column represents ``NO_NODE`` and is always set."""
        visited = np.zeros((len(nodes), len(self.vectors) + 1), bool)
        visited[np.arange(len(nodes))[:, None], nodes] = visited[:, NO_NODE] = True
        return visited
