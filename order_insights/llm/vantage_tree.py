"""A vantage-point tree (Yianilos, 1993) for batched k-NN search over one shard of vectors.

The metric is the chord (Euclidean) distance between unit vectors. It satisfies the triangle
inequality and ranks neighbours in the same order as cosine similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from order_insights.llm import ragged

# These tolerances exceed floating-point rounding error, so ties are never pruned.
_COSINE_SLACK, _CHORD_SLACK = 1e-12, 1e-6


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    Each node covers a range of rows. The first half lies within the node's radius of its vantage
    point, and the second half lies at or beyond that radius.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree using median splits, which keep it balanced even with duplicate vectors."""
        normalized = _l2_normalize(vectors)
        n_nodes = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        vantage_indices = np.zeros(n_nodes, np.int64)
        radii = np.zeros(n_nodes)
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        for node in range(n_nodes):
            start, end = spans[node]
            rows = order[start:end]
            middle = (start + end) // 2
            # The row farthest from the parent's vantage point is an extreme point, so it splits well.
            vantage_indices[node] = rows[-1]
            distances = _chord_distance(normalized[rows] @ normalized[rows[-1]])
            distance_order = np.argsort(distances, kind="stable")
            radii[node] = distances[distance_order[middle - start]]
            order[start:end] = rows[distance_order]
            spans += [(start, middle), (middle, end)]
        return cls(
            ids[order], vectors[order], np.argsort(order)[vantage_indices], radii
        )

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, approx_factor: float
    ) -> TopKNeighbours:
        """Find the ``k`` nearest neighbours of each query, excluding the query's own ID.

        Each query first scans the leaf it falls into. It then backtracks across a split only if the
        boundary is within its current k-th neighbour distance divided by ``approx_factor``.
        """
        top_k = TopKNeighbours(ids, vectors, k)
        normalized = _l2_normalize(self.vectors)
        all_queries = np.arange(len(ids))
        initial_leaf = np.full(len(ids), -1)

        def visit(
            route: Callable, node: int, start: int, end: int, queries: np.ndarray
        ) -> Iterator:
            if node >= len(self.radii):
                yield node, slice(start, end), queries
            elif len(queries):
                distance = _chord_distance(
                    top_k.units[queries] @ normalized[self.vantages[node]]
                )
                margin = distance - self.radii[node]
                middle = (start + end) // 2
                for side, span in enumerate([(start, middle), (middle, end)]):
                    child_queries = queries[route(margin, queries)[side]]
                    yield from visit(route, 2 * node + 1 + side, *span, child_queries)

        def route_by_split(
            margin: np.ndarray, _: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return margin < 0, margin >= 0

        def route_by_radius(
            margin: np.ndarray, queries: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            search_radius = (
                _chord_distance(top_k.scores[queries, -1]) / approx_factor
                + _CHORD_SLACK
            )
            return margin <= search_radius, margin >= -search_radius

        for leaf, rows, queries in visit(
            route_by_split, 0, 0, len(normalized), all_queries
        ):
            initial_leaf[queries] = leaf
            top_k.offer(queries, self.ids[rows], normalized[rows])
        for leaf, rows, queries in visit(
            route_by_radius, 0, 0, len(normalized), all_queries
        ):
            top_k.offer(
                queries[initial_leaf[queries] != leaf], self.ids[rows], normalized[rows]
            )
        return top_k


class TopKNeighbours:
    """The running top-k ``neighbours`` of each query, with cosine similarities in ``scores``.

    Unfilled slots have a score of negative infinity.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.units = ids, _l2_normalize(vectors)
        self.neighbours = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.comparisons = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, unit_vectors: np.ndarray
    ) -> None:
        """Score candidates against the queries at ``query_indices`` and update their top k."""
        k = self.scores.shape[1]
        similarities = self.units[query_indices] @ unit_vectors.T
        self.comparisons += similarities.size
        similarities[self.ids[query_indices, None] == ids] = -np.inf
        thresholds = np.maximum(self.scores[query_indices, -1], -2)
        if len(ids) > k:
            thresholds = np.maximum(
                thresholds, np.partition(similarities, -k, axis=1)[:, -k]
            )
        query_rows, candidate_rows = np.nonzero(
            similarities >= thresholds[:, None] - _COSINE_SLACK
        )
        query_rows = query_indices[query_rows]
        # Matmul rounding varies by position. Rescore with row sums so equal vectors tie exactly.
        new_scores = (
            (self.units[query_rows] * unit_vectors[candidate_rows])
            .sum(axis=1)
            .clip(-1, 1)
        )

        affected = np.unique(query_rows)
        query_rows = np.concatenate([np.repeat(affected, k), query_rows])
        scores = np.concatenate([self.scores[affected].ravel(), new_scores])
        neighbours = np.concatenate(
            [self.neighbours[affected].ravel(), ids[candidate_rows]]
        )
        order = np.lexsort((neighbours, -scores, query_rows))
        top_k = order[ragged.run_bounds(query_rows[order])[:-1, None] + np.arange(k)]
        self.scores[affected], self.neighbours[affected] = (
            scores[top_k],
            neighbours[top_k],
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
