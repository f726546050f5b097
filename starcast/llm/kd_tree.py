"""KD-tree that each task builds over its shard of integer-valued vectors. All arithmetic is exact.

Each query traverses the tree in its own best-first order, but the queries in a batch advance in lockstep. Queries
that visit the same node in the same step share one matrix multiplication.
"""

from collections.abc import Iterator

import numpy as np

from starcast.llm.vector_scores import NO_SCORE, TopKAccumulator, select_exact_scorer


class InnerProduct:
    """Scores a vector by its inner product with the query."""

    @staticmethod
    def scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the score matrix, with one row per query and one column per vector."""
        return queries @ vectors.T

    @staticmethod
    def bounds(low: np.ndarray, high: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound per query and bounding box: the score of the box's highest-scoring corner."""
        return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class Euclidean:
    """Scores a vector by its negative squared distance from the query."""

    @staticmethod
    def scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the score matrix, with one row per query and one column per vector."""
        return (
            2 * (queries @ vectors.T)
            - np.square(queries).sum(axis=1)[:, None]
            - np.square(vectors).sum(axis=1)
        )

    @staticmethod
    def bounds(low: np.ndarray, high: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound per query and bounding box: the score of the box's nearest point."""
        return -np.square(np.clip(queries[:, None], low, high) - queries[:, None]).sum(
            axis=2
        )


Metric = type[InnerProduct] | type[Euclidean]


def _group_queries_by_node(
    nodes: np.ndarray, query_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(nodes)
    unique_nodes, starts = np.unique(nodes[order], return_index=True)
    return zip(unique_nodes.tolist(), np.split(query_indices[order], starts[1:]))


class KDTree:
    """Recursively splits vectors at the median of their widest dimension, storing a minimal bounding box per node.

    The tree is complete: node 1 is the root, and node n has children 2n and 2n + 1.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.first_leaf = 1 << max(0, (len(ids) // leaf_size).bit_length() - 1)
        self.low = np.zeros((2 * self.first_leaf, vectors.shape[1]), vectors.dtype)
        self.high = np.zeros_like(self.low)
        self.least_id = np.zeros(2 * self.first_leaf, np.int64)
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.leaves_read = 0
        self._build(1, ids, vectors)

    def _build(self, node: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.low[node], self.high[node], self.least_id[node] = (
            vectors.min(axis=0),
            vectors.max(axis=0),
            ids.min(),
        )
        if node >= self.first_leaf:
            self.leaves[node] = ids, vectors
            return
        # Break ties by id so that duplicate vectors are also split evenly.
        order = np.lexsort(
            (ids, vectors[:, np.argmax(self.high[node] - self.low[node])])
        )
        for child, indices in enumerate(np.array_split(order, 2), start=2 * node):
            self._build(child, ids[indices], vectors[indices])

    def search(
        self,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        thresholds: tuple[np.ndarray, np.ndarray] | None = None,
        skip_ids: np.ndarray | None = None,
    ) -> TopKAccumulator:
        """Return the top ``k`` vectors per query that outrank its (score, id) in ``thresholds``.

        ``skip_ids`` holds one vector id to exclude per query. Each query visits nodes by descending score upper bound,
        breaking ties by minimum id. Its current kth best result raises its threshold, and it terminates at the first
        node that cannot beat that threshold.
        """
        exact_scorer = select_exact_scorer(queries, self.low[1:2], self.high[1:2])
        top_k = TopKAccumulator(len(queries), k, thresholds)
        active = np.arange(len(queries))

        # The frontier has one column per node, sorted by minimum id, so argmax breaks ties in favor of the lowest id.
        # Nodes that are not on the frontier hold NO_SCORE.
        column_to_node = np.argsort(self.least_id)
        node_to_column = np.argsort(column_to_node)
        frontier = np.full((len(queries), len(column_to_node)), NO_SCORE)

        def add_to_frontier(nodes: slice, query_indices: np.ndarray) -> None:
            bounds = exact_scorer(
                metric.bounds, queries[query_indices], self.low[nodes], self.high[nodes]
            )
            frontier[query_indices[:, None], node_to_column[nodes]] = bounds

        def scan_leaf(leaf: int, query_indices: np.ndarray) -> np.ndarray:
            ids, vectors = self.leaves[leaf]
            self.leaves_read += len(query_indices)
            hits = top_k.rivals(
                query_indices,
                exact_scorer(metric.scores, queries[query_indices], vectors),
                ids,
            )
            return hits if skip_ids is None else hits[:, hits[2] != skip_ids[hits[0]]]

        add_to_frontier(slice(1, 2), active)
        while len(active):
            nodes = column_to_node[frontier[active].argmax(axis=1)]
            can_improve = top_k.admits(
                active, frontier[active, node_to_column[nodes]], self.least_id[nodes]
            )
            active, nodes = active[can_improve], nodes[can_improve]
            frontier[active, node_to_column[nodes]] = NO_SCORE
            candidates = []
            for node, query_indices in _group_queries_by_node(nodes, active):
                if node in self.leaves:
                    candidates.append(scan_leaf(node, query_indices))
                else:
                    add_to_frontier(slice(2 * node, 2 * node + 2), query_indices)
            if candidates:
                top_k.add(*np.hstack(candidates))
        return top_k
