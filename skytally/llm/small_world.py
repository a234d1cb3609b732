"""A hierarchical navigable small-world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, 2018).

Searches and inserts are batched so that all operations are vectorised.
The vectors must be in random order, because each layer is a prefix of the nodes in the layer below.
"""

import numpy as np

from skytally.llm.arrays import parent_indices, find_runs
from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Links created per inserted node (M in HNSW). Each node has capacity for as many reverse links from later inserts.
LINKS_PER_INSERT = 16
MAX_DEGREE = 2 * LINKS_PER_INSERT
BUILD_BEAM_WIDTH = 32
BATCH = 256
STEPS_PER_MERGE = 4
NO_NODE = -1


def layer_sizes(num_nodes: int) -> list[int]:
    sizes = [num_nodes]
    while sizes[-1] >= 2 * LINKS_PER_INSERT:
        sizes.append(sizes[-1] // LINKS_PER_INSERT)
    return sizes


class SmallWorld:
    """HNSW graph. `layers[0]` holds every node's adjacency list, padded with `NO_NODE`; higher layers hold fewer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        graph = cls(
            vectors,
            [
                np.full((size, MAX_DEGREE), NO_NODE, np.int32)
                for size in layer_sizes(len(vectors))
            ],
        )
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted, min(inserted + min(inserted, BATCH), len(vectors))
            )
            graph._insert(batch)
            inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each query, unsorted."""
        queries, nodes = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for links in reversed(self.layers[1:]):
            nodes = self._walk(links, queries, nodes, 1)
        return self._walk(self.layers[0], queries, nodes, beam_width)

    def _insert(self, batch: np.ndarray) -> None:
        nearest = np.zeros((len(batch), 1), np.int32)
        for links in reversed(self.layers):
            new_nodes = batch[batch < len(links)]
            nearest = self._walk(
                links,
                self.vectors[batch],
                nearest,
                BUILD_BEAM_WIDTH if len(new_nodes) else 1,
            )
            if len(new_nodes):
                # The search cannot reach nodes in the same batch, so add the nearest of them as candidates.
                similarity = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                np.fill_diagonal(similarity, -np.inf)
                peers = new_nodes[
                    np.argsort(-similarity, axis=1)[
                        :, : min(LINKS_PER_INSERT, len(new_nodes) - 1)
                    ]
                ]
                neighbours = self._diverse(
                    new_nodes,
                    np.hstack([nearest[: len(new_nodes)], peers]),
                    LINKS_PER_INSERT,
                )
                links[new_nodes, :LINKS_PER_INSERT] = neighbours
                self._link_back(
                    links, np.repeat(new_nodes, LINKS_PER_INSERT), neighbours.ravel()
                )

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add the reverse of each new link, pruning the neighbours of any target that exceeds `MAX_DEGREE`."""
        missing = (targets != NO_NODE) & (links[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[missing], kind="stable")
        sources = sources[missing][order]
        targets = targets[missing][order]
        starts, counts = find_runs(targets)
        rounds, slots = np.divmod(
            np.arange(len(targets)) - starts[parent_indices(counts)], LINKS_PER_INSERT
        )
        for in_round in (rounds == i for i in range(rounds.max(initial=-1) + 1)):
            nodes, row_indices = np.unique(targets[in_round], return_inverse=True)
            new_links = np.full(
                (len(nodes), slots[in_round].max() + 1), NO_NODE, np.int32
            )
            new_links[row_indices, slots[in_round]] = sources[in_round]
            merged = -np.sort(-np.hstack([links[nodes], new_links]), axis=1)
            links[nodes] = merged[:, :MAX_DEGREE]
            overflow_rows = np.flatnonzero(merged[:, MAX_DEGREE] != NO_NODE)
            for rows in np.array_split(overflow_rows, len(overflow_rows) // BATCH + 1):
                links[nodes[rows]] = self._diverse(
                    nodes[rows], merged[rows], MAX_DEGREE
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those nearer the node than any already selected, so links span clusters."""
        similarity = self._likeness(self.vectors[nodes], candidates)
        order = np.argsort(-similarity, axis=1, kind="stable")
        candidates, similarity = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, similarity)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarity[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until every node in each query's beam has been expanded."""
        nodes = np.pad(
            entry_points,
            [(0, 0), (0, beam_width - entry_points.shape[1])],
            constant_values=NO_NODE,
        )
        beam_scores = self._likeness(queries, nodes)
        frontier_scores = beam_scores.copy()
        # The extra column is indexed by the NO_NODE sentinel.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(np.isfinite(frontier_scores).any(axis=1))):
            candidates = []
            for _ in range(min(STEPS_PER_MERGE, beam_width)):
                best = frontier_scores[active].argmax(axis=1)
                frontier_scores[active, best] = -np.inf
                expanded = nodes[active, best]
                skip_mask = visited[active[:, None], links[expanded]] | (
                    expanded[:, None] == NO_NODE
                )
                candidates.append(np.where(skip_mask, NO_NODE, links[expanded]))
                visited[active[:, None], candidates[-1]] = True
            candidates = np.hstack(candidates)
            scores = self._likeness(queries[active], candidates)
            top_k = np.argpartition(
                -np.hstack([beam_scores[active], scores]), beam_width - 1, axis=1
            )[:, :beam_width]
            for state, new in (
                (nodes, candidates),
                (beam_scores, scores),
                (frontier_scores, scores),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_k, axis=1
                )
        return nodes

    def _likeness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )
