"""A multiway hyperplane tree for maximum inner product search within score windows.

This implements the GNAT of Brin ("Near neighbor search in large metric spaces", 1995). Each node
picks split points that are far apart and assigns every point to the nearest one. Each split point
stores the range of its distances to each sibling subtree.

Points are augmented with an extra coordinate so that they all have the same norm, which makes the
distance from a query decrease as the inner product increases. A score window is then an annulus
around the query. By the triangle inequality, the stored ranges also bound each subtree to an
annulus, and the subtree is pruned if the two do not intersect. Distances are used only for pruning;
leaves are scored exactly, as integers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

DEGREE = 16
LEAF_SIZE = 256
# Equidistant points split poorly, so points remaining at this depth are kept in a single leaf.
MAX_DEPTH = 16

# Takes query indices and row indices, and returns a mask of the rows each query may match.
EligibilityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _Node(NamedTuple):
    """``nearest[i, j]`` and ``farthest[i, j]`` bound the distances from split i to subtree j."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    subtrees: list[_Node | np.ndarray]


class SearchResult(NamedTuple):
    """Row indices and scores per query and window, best first. A row of -1 marks an empty slot."""

    rows: np.ndarray
    scores: np.ndarray
    pairs_scored: int


class HyperplaneTree:
    """An index over the rows of an integer matrix."""

    def __init__(
        self, weights: np.ndarray, degree: int = DEGREE, leaf_rows: int = LEAF_SIZE
    ):
        self.weights = weights
        self.degree = degree
        self.leaf_rows = leaf_rows
        squared_norms = np.square(weights, dtype=float).sum(axis=1)
        self.square = squared_norms.max(initial=0)
        self.points = np.column_stack([weights, np.sqrt(self.square - squared_norms)])
        self.root = self._grow(np.arange(len(weights)), MAX_DEPTH)

    def search(
        self,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        is_eligible: EligibilityFn,
    ) -> SearchResult:
        """Return the top ``k`` rows with scores in [``low``, ``high``]; ties go to the earlier row.

        ``low`` and ``high`` have one row per query and one column per window.
        """
        search = _BatchSearch(self, queries, low, high, k, is_eligible)
        search.visit(
            self.root, np.flatnonzero((low <= high).any(axis=1)), is_nearest=True
        )
        rows = np.where(search.rows < len(self.weights), search.rows, -1)
        return SearchResult(rows, search.scores, search.pairs_scored)

    def _grow(self, rows: np.ndarray, remaining_depth: int) -> _Node | np.ndarray:
        if len(rows) <= self.leaf_rows or not remaining_depth:
            return rows
        points = self.points[rows]
        splits, distances, min_distances = [], [], np.full(len(rows), np.inf)
        while (
            len(splits) < min(self.degree, 2 * len(rows) // self.leaf_rows)
            and min_distances.max() > 0
        ):
            splits.append(points[min_distances.argmax()])
            distances.append(np.linalg.norm(points - splits[-1], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        if len(splits) < 2:
            return rows
        distances = np.array(distances)
        subtree_masks = distances.argmin(axis=0) == np.arange(len(splits))[:, None]
        return _Node(
            np.array(splits),
            np.column_stack([distances[:, mask].min(axis=1) for mask in subtree_masks]),
            np.column_stack([distances[:, mask].max(axis=1) for mask in subtree_masks]),
            [self._grow(rows[mask], remaining_depth - 1) for mask in subtree_masks],
        )


class _BatchSearch:
    """Traversal state for a batch of queries.

    Once a window has k results, its lower bound is raised to the k-th score.
    """

    def __init__(
        self,
        tree: HyperplaneTree,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        is_eligible: EligibilityFn,
    ):
        self.tree = tree
        self.high = high
        self.eligible = is_eligible
        self.points = np.column_stack([queries, np.zeros(len(queries))])
        self.squares = np.square(self.points).sum(axis=1) + tree.square
        score_bound = (
            np.abs(self.points) @ np.abs(tree.points).max(axis=0, initial=0)
        ).max(initial=0)
        if score_bound >= 2.0**62:
            raise ValueError("The weights are too large for exact 64-bit scores.")
        # Multiplying doubles is much faster, and is exact as long as all sums stay below 2 ** 53.
        self.queries = queries.astype(float if score_bound < 2.0**52 else np.int64)
        self.scores = np.repeat(low[:, :, None], k, axis=2)
        self.rows = np.full(self.scores.shape, len(tree.weights))
        self.pairs_scored = 0

    def visit(
        self, node: _Node | np.ndarray, active: np.ndarray, is_nearest: bool
    ) -> None:
        if not isinstance(node, _Node):
            for start in range(0, len(node), self.tree.leaf_rows):
                self._score(node[start : start + self.tree.leaf_rows], active)
            return
        split_distances = self._distances(active, self.points[active] @ node.splits.T)[
            :, :, None
        ]
        tolerance = 1e-6 * np.sqrt(self.squares[active, None])
        lower_bounds = np.maximum(
            node.nearest - split_distances, split_distances - node.farthest
        )
        inner = lower_bounds.max(axis=1) - tolerance
        outer = (split_distances + node.farthest).min(axis=1) + tolerance
        # Visit each query's nearest subtree first, so that its windows fill early.
        visit_first = is_nearest & (
            split_distances.argmin(axis=1) == np.arange(len(node.subtrees))
        )
        for nearest_pass in (True, False) if is_nearest else (False,):
            for i, subtree in enumerate(node.subtrees):
                in_pass = visit_first[:, i] == nearest_pass
                unpruned = self._intersecting(
                    active[in_pass], inner[in_pass, i, None], outer[in_pass, i, None]
                )
                if len(unpruned):
                    self.visit(subtree, unpruned, nearest_pass)

    def _distances(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[active, None] - 2.0 * scores, 0))

    def _intersecting(
        self, active: np.ndarray, inner: np.ndarray, outer: np.ndarray
    ) -> np.ndarray:
        """Return the queries with a window that intersects the annulus [``inner``, ``outer``]."""
        low = self.scores[active, :, -1]
        high = self.high[active]
        min_distance = self._distances(active, high)
        max_distance = self._distances(active, low)
        return active[
            ((min_distance <= outer) & (inner <= max_distance) & (low <= high)).any(
                axis=1
            )
        ]

    def _score(self, leaf: np.ndarray, active: np.ndarray) -> None:
        self.pairs_scored += len(leaf) * len(active)
        weights = self.tree.weights[leaf].astype(self.queries.dtype)
        scores = (self.queries[active] @ weights.T).astype(np.int64)
        thresholds = self.scores[active, :, -1:] + (leaf > self.rows[active, :, -1:])
        is_candidate = (thresholds <= scores[:, None]) & (
            scores[:, None] <= self.high[active, :, None]
        )
        is_candidate &= self.eligible(active, leaf)[:, None]

        query_idx, window_idx = np.nonzero(is_candidate.any(axis=2))
        group_idx, leaf_idx = np.nonzero(is_candidate[query_idx, window_idx])
        updated = (active[query_idx], window_idx)
        k = self.rows.shape[2]
        group_ids = np.append(np.repeat(np.arange(len(query_idx)), k), group_idx)
        all_rows = np.append(self.rows[updated], leaf[leaf_idx])
        all_scores = np.append(
            self.scores[updated], scores[query_idx[group_idx], leaf_idx]
        )
        order = np.lexsort((all_rows, ~all_scores, group_ids))
        top_k = order[
            np.searchsorted(group_ids[order], np.arange(len(query_idx)))[:, None]
            + np.arange(k)
        ]
        self.rows[updated], self.scores[updated] = all_rows[top_k], all_scores[top_k]
