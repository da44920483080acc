"""Branch-and-bound maximum inner product search over a ball tree (Ram and Gray, 2012).

For any vector within ``radius`` of ``centre``, the inner product with ``q`` is at most
``q . centre + radius * |q|``. A node is pruned if this bound is below the query's current k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from lapledger.llm.ragged import lengths_to_offsets

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to the floating-point bounds so rounding errors never prune a valid result.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _BallNode:
    rows: slice
    centre: np.ndarray
    radius: float
    smallest_id: int
    children: tuple[_BallNode, ...]


class TopScores:
    """Running top-k (score, ID) pairs for each query, ordered by descending score, then ascending ID."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.floors = min_scores.copy()
        self.pairs_scored = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top-k results from a score matrix with one row per query and one column per ID."""
        self.pairs_scored += scores.size
        k = self.ids.shape[1]
        rows, columns = np.nonzero(scores >= self.floors[query_indices, None])
        updated, candidate_counts = np.unique(query_indices[rows], return_counts=True)
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated].ravel(), ids[columns]])
        order = np.lexsort(
            (
                all_ids,
                ~all_scores,
                np.concatenate([np.repeat(updated, k), query_indices[rows]]),
            )
        )
        top_indices = order[
            lengths_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )

    def could_gain(
        self, query_indices: np.ndarray, bounds: np.ndarray, smallest_id: int
    ) -> np.ndarray:
        """Return a mask of the queries a node could improve, by a higher integer score or a tie with a smaller ID."""
        wins_ties = smallest_id < self.ids[query_indices, -1]
        return (bounds >= self.floors[query_indices]) & (
            wins_ties | (bounds >= self.scores[query_indices, -1] + 1.0)
        )


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of every query-vector pair, clipped to the 64-bit score range.

    Floating point is much faster and exact below 2**53, so only pairs that may lose precision are recomputed as integers.
    """
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    needs_exact = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)) >= 2**52
    )
    scores = np.where(needs_exact, 0, left @ right.T).astype(np.int64)
    if needs_exact.any():
        rows, columns = np.nonzero(needs_exact)
        exact_scores = (
            queries[rows].astype(object) * vectors[columns].astype(object)
        ).sum(axis=1)
        scores[rows, columns] = np.clip(exact_scores, NO_SCORE + 1, -NO_SCORE - 1)
    return scores


class BallTree:
    """Ball tree over integer vectors, built by recursive median splits along the direction of greatest spread."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._leaf_size = leaf_size
        self._root = self._split(0, len(ids))

    def _split(self, start: int, stop: int) -> _BallNode:
        rows = slice(start, stop)
        points = self._vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        points -= centre
        sq_distances = np.einsum("ij,ij->i", points, points)
        radius = np.sqrt(sq_distances.max()) * (
            1 + _ROUNDING_TOLERANCE
        ) + _ROUNDING_TOLERANCE * np.linalg.norm(centre)
        children = ()
        if stop - start > self._leaf_size:
            pivot_a = points[sq_distances.argmax()]
            pivot_b = points[(sq_distances - 2 * (points @ pivot_a)).argmax()]
            order = start + np.argsort(points @ (pivot_a - pivot_b), kind="stable")
            self._ids[rows], self._vectors[rows] = (
                self._ids[order],
                self._vectors[order],
            )
            middle = (start + stop) // 2
            children = (self._split(start, middle), self._split(middle, stop))
        return _BallNode(rows, centre, radius, self._ids[rows].min(), children)

    def search(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
    ) -> TopScores:
        """Return each query's top ``k`` vectors that meet its minimum score, skipping its ID in ``excluded_ids``.

        Queries traverse the tree as a batch, so each leaf takes one matrix multiplication. Nodes are visited
        best-first by upper bound, and only for the queries whose results they can still improve.
        """
        top_k = TopScores(min_scores, k)
        query_points = queries.astype(np.float64)
        norms = np.linalg.norm(query_points, axis=1)
        heap = [
            (0.0, 0, self._root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while heap:
            _, _, node, active, bounds = heappop(heap)
            active = active[top_k.could_gain(active, bounds, node.smallest_id)]
            if not len(active):
                continue
            for child in node.children:
                bounds = np.maximum(
                    query_points[active] @ child.centre + child.radius * norms[active],
                    NO_SCORE,
                )
                heappush(heap, (-bounds.max(), child.rows.start, child, active, bounds))
            if not node.children:
                scores = inner_products(queries[active], self._vectors[node.rows])
                if excluded_ids is not None:
                    scores[excluded_ids[active, None] == self._ids[node.rows]] = (
                        NO_SCORE
                    )
                top_k.offer(active, self._ids[node.rows], scores)
        return top_k
