"""Maximum inner product search using branch and bound over a ball tree.

For any vector within ``radius`` of a ``centre``, the inner product with a query is at most
``query . centre + |query| * radius`` (Ram and Gray, "Maximum inner-product search using cone
trees", 2012). Each query visits the child with the higher bound first, and prunes any node that
cannot beat its current kth best result. Queries that follow the same path are batched together.
"""

from __future__ import annotations

import numpy as np

LEAF_VECTORS = 64

# Relative tolerance added to the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9

# If the product of two vectors' norms is below this limit, their inner product fits in int64.
_MAX_SAFE_NORM_PRODUCT = 2.0**62

# Lower scores are clamped to this value. It ranks last, so it matters only if left in the top k.
MIN_SCORE_SENTINEL = -(2**63)
OVERFLOW_MESSAGE = "an inner product among the best overflows a bigint"


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, may_overflow: np.ndarray
) -> np.ndarray:
    """Score each query-vector pair, using arbitrary precision where ``may_overflow`` is set."""
    with np.errstate(invalid="ignore"):
        scores = (
            queries.astype(np.int64, copy=False)
            @ vectors.astype(np.int64, copy=False).T
        )
    for row, column in np.argwhere(may_overflow):
        score = sum(int(a) * int(b) for a, b in zip(queries[row], vectors[column]))
        if score >= 2**63:
            raise OverflowError(OVERFLOW_MESSAGE)
        scores[row, column] = max(score, MIN_SCORE_SENTINEL)
    return scores


class TopKResults:
    """The running top ``k`` scores and ids per query, initialized to that query's threshold."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)
        self.products = 0

    def beaten(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the scores (one row per query) that would enter the top k."""
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def offer(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Insert the eligible candidates that outrank a query's current kth result."""
        self.products += scores.size
        accepted = eligible & self.beaten(rows, scores, ids)
        changed = accepted.any(axis=1)
        if not changed.any():
            return
        rows = rows[changed]
        accepted = accepted[changed]
        k = self.ids.shape[1]
        scores = np.hstack([self.scores[rows], scores[changed]])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, accepted.shape)])
        found = np.hstack([self.found[rows], accepted])
        rejected = np.hstack([np.zeros((len(rows), k), bool), ~accepted])
        top_indices = np.lexsort((ids, ~scores, rejected), axis=1)[:, :k]
        self.scores[rows], self.ids[rows], self.found[rows] = (
            np.take_along_axis(values, top_indices, axis=1)
            for values in (scores, ids, found)
        )


class BallTree:
    """A ball tree of integer vectors. Nodes are halved along the axis between two distant points."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.centre = vectors.mean(axis=0)
        offsets = vectors - self.centre
        distances = np.linalg.norm(offsets, axis=1)
        self.radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.least_id = ids.min()
        self.children: list[BallTree] = []
        if len(ids) <= LEAF_VECTORS:
            self.vectors = vectors
            self.ids = ids
            self.norms = np.linalg.norm(vectors, axis=1)
            return
        left_pivot = offsets[distances.argmax()]
        right_pivot = offsets[np.linalg.norm(offsets - left_pivot, axis=1).argmax()]
        order = np.lexsort((ids, offsets @ (right_pivot - left_pivot)))
        self.children = [
            BallTree(vectors[half], ids[half]) for half in np.array_split(order, 2)
        ]

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, top_k: TopKResults
    ) -> None:
        """Update ``top_k`` in place for each query, excluding vectors with the query's own id."""
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)

        def compute_upper_bounds(node: BallTree, rows: np.ndarray) -> np.ndarray:
            bounds = np.floor(
                float_queries[rows] @ node.centre + norms[rows] * node.radius
            )
            return np.where(
                np.isfinite(bounds), np.maximum(bounds, MIN_SCORE_SENTINEL), np.inf
            )

        def visit(node: BallTree, rows: np.ndarray, bounds: np.ndarray) -> None:
            rows = rows[top_k.beaten(rows, bounds[:, None], node.least_id)[:, 0]]
            if not len(rows):
                return
            if not node.children:
                eligible = node.ids != query_ids[rows, None]
                may_overflow = eligible & (
                    np.outer(norms[rows], node.norms) >= _MAX_SAFE_NORM_PRODUCT
                )
                scores = _inner_products(queries[rows], node.vectors, may_overflow)
                top_k.offer(rows, scores, node.ids, eligible)
                return
            left, right = node.children
            left_bounds = compute_upper_bounds(left, rows)
            right_bounds = compute_upper_bounds(right, rows)
            left_first = left_bounds >= right_bounds
            visit(left, rows[left_first], left_bounds[left_first])
            visit(right, rows, right_bounds)
            visit(left, rows[~left_first], left_bounds[~left_first])

        all_rows = np.arange(len(queries))
        visit(self, all_rows, compute_upper_bounds(self, all_rows))
