"""Per-shard ball tree for exact maximum inner product search (Ram and Gray, 2012).

For a query q, scores in a ball with centre c and radius r are at most q.c + r|q|. Queries traverse the tree as a batch.
Each visits the child with the higher upper bound first and prunes nodes whose bound is below its current k-th score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MIN_SCORE = np.iinfo(np.int64).min
_INT64_MAX = np.iinfo(np.int64).max
# Relative tolerance added to the floating-point bounds so that rounding errors never prune a valid result.
_TOLERANCE = 1e-9


class BallTreeNode(NamedTuple):
    """An internal node with two children, or a leaf with the row indices of its vectors."""

    centre: np.ndarray
    radius: float
    children: tuple[BallTreeNode, ...]
    rows: np.ndarray


def build_tree(
    points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
) -> BallTreeNode:
    """Build a tree by median splits along the axis between two distant pivots, so duplicates cannot unbalance it."""
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows].astype(float)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _TOLERANCE * (distances.max() + np.linalg.norm(centre))
    if len(rows) <= leaf_size:
        return BallTreeNode(centre, radius, (), rows)
    pivot_a = node_points[distances.argmax()]
    pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
    halves = np.array_split(
        rows[np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")], 2
    )
    return BallTreeNode(
        centre,
        radius,
        tuple(build_tree(points, leaf_size, half) for half in halves),
        rows[:0],
    )


class TopKSearch:
    """Top-k search over a shard's integer vectors, excluding each query's own id.

    ``min_scores`` are the k-th best scores already found elsewhere; lower scores are not returned. After ``visit``
    on the root, ``scores`` and ``ids`` hold each query's ranked results, and ``filled`` marks the valid entries.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> None:
        self._point_ids, self._points = ids, points
        self._query_ids = query_ids
        self._queries = queries
        self._real_queries = queries.astype(float)
        self._norms = np.linalg.norm(self._real_queries, axis=1)
        self._floors = min_scores.copy()
        self.scores = np.full((len(queries), k), MIN_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.filled = np.zeros((len(queries), k), bool)
        self.compared = 0

    def visit(self, node: BallTreeNode, active: np.ndarray) -> None:
        """Search the subtree rooted at ``node`` for the queries whose indices are in ``active``."""
        if not active.size:
            return
        if not node.children:
            self._scan(node.rows, active)
            return
        left, right = node.children
        left_bounds, right_bounds = (
            self._bounds(child, active) for child in node.children
        )
        left_first = left_bounds >= right_bounds
        visit_order = (
            (left, left_bounds, left_first),
            (right, right_bounds, True),
            (left, left_bounds, ~left_first),
        )
        for child, bounds, query_mask in visit_order:
            self.visit(child, active[query_mask & (bounds >= self._floors[active])])

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return np.maximum(
            self._real_queries[active] @ node.centre
            + node.radius * self._norms[active],
            MIN_SCORE,
        )

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        rows = rows[np.argsort(self._point_ids[rows], kind="stable")]
        scores = self._exact_scores(rows, active)
        self.compared += scores.size
        eligible = (scores >= self._floors[active, None]) & (
            self._point_ids[rows] != self._query_ids[active, None]
        )
        has_candidates = eligible.any(axis=1)
        active = active[has_candidates]
        scores = scores[has_candidates]
        eligible = eligible[has_candidates]
        # Sort eligible candidates to the front, since only they need to be ranked.
        candidate_indices = np.argsort(~eligible, axis=1, kind="stable")[
            :, : eligible.sum(axis=1).max(initial=0)
        ]
        scores = np.hstack(
            [self.scores[active], np.take_along_axis(scores, candidate_indices, axis=1)]
        )
        ids = np.hstack([self.ids[active], self._point_ids[rows][candidate_indices]])
        filled = np.hstack(
            [
                self.filled[active],
                np.take_along_axis(eligible, candidate_indices, axis=1),
            ]
        )
        top_k_indices = np.lexsort((ids, ~scores, ~filled), axis=1)[
            :, : self.scores.shape[1]
        ]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.filled, filled),
        ):
            target[active] = np.take_along_axis(merged, top_k_indices, axis=1)
        full_queries = active[self.filled[active, -1]]
        self._floors[full_queries] = self.scores[full_queries, -1]

    def _exact_scores(self, rows: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Compute inner products in doubles if every partial sum is exact, else in arbitrary-precision integers."""
        float_points = self._points[rows].astype(float)
        if (
            self._norms[active].max() * np.linalg.norm(float_points, axis=1).max()
            < 2.0**52
        ):
            return (self._real_queries[active] @ float_points.T).astype(np.int64)
        exact_scores = (
            self._queries[active].astype(object) @ self._points[rows].astype(object).T
        )
        return np.clip(exact_scores, MIN_SCORE, _INT64_MAX).astype(np.int64)
