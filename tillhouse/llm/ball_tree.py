"""Exact maximum inner product search in a ball tree (Ram and Gray, 2012).

Scores within a node have the upper bound ``query . centre + |query| * radius``. Nodes are visited
best-first by that bound, and are pruned for a query once the bound falls below its current k-th
score. Queries traverse the tree in batches, so leaves are scored by matrix multiplication.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillhouse.llm.arrays import run_starts

NO_SCORE = np.iinfo(np.int64).min
SCORE_LIMIT = np.iinfo(np.int64).max

_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 2.0**62
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A tree node: row indices, their bounding sphere, and two children unless it is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]


def build_tree(
    points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
) -> Ball:
    """Build a ball tree by recursive median splits along the axis between two distant points."""
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows].astype(np.float64)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    children = ()
    if len(rows) > leaf_size:
        pivot = node_points[distances.argmax()]
        axis = node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()] - pivot
        sorted_rows = rows[np.argsort(node_points @ axis, kind="stable")]
        children = tuple(
            build_tree(points, leaf_size, half)
            for half in np.array_split(sorted_rows, 2)
        )
    radius = distances.max() + _ROUNDING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    return Ball(rows, centre, radius, children)


def search_tree(
    tree: Ball,
    points: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and scores of each query's top ``k`` integer points; earlier rows win ties.

    Scores below ``min_scores[query]`` are ignored, as are rows in the range
    ``excluded[query, 0] <= row < excluded[query, 1]``. Unfilled slots have the row index
    ``len(points)``. Scores outside the int64 range are clipped to ``NO_SCORE`` or ``SCORE_LIMIT``.
    """
    best_rows = np.full((len(queries), k), len(points))
    best_scores = np.repeat(min_scores[:, None], k, axis=1)
    float_queries = queries.astype(np.float64)
    norms = np.linalg.norm(float_queries, axis=1)
    matmul = _exact_matmul
    if norms.max() * (np.linalg.norm(tree.centre) + tree.radius) < _EXACT_IN_DOUBLES:
        points = points.astype(np.float64, copy=False)
        queries = float_queries
        matmul = np.matmul
    heap, tiebreaker = [], count()

    def push_node(node: Ball, query_ids: np.ndarray) -> None:
        bounds = float_queries[query_ids] @ node.centre + norms[query_ids] * node.radius
        # An overflowed bound cannot be used for pruning.
        bounds = np.where(np.isfinite(bounds), np.maximum(bounds, NO_SCORE), np.inf)
        heapq.heappush(heap, (-bounds.max(), next(tiebreaker), node, query_ids, bounds))

    push_node(tree, np.arange(len(queries)))
    while heap:
        _, _, node, query_ids, bounds = heapq.heappop(heap)
        query_ids = query_ids[bounds >= best_scores[query_ids, -1]]
        if not len(query_ids):
            continue
        for child in node.halves:
            push_node(child, query_ids)
        if not node.halves:
            scores = matmul(queries[query_ids], points[node.rows].T).astype(np.int64)
            kth_score = best_scores[query_ids, -1:]
            kth_row = best_rows[query_ids, -1:]
            is_better = (scores > kth_score) | (
                (scores == kth_score) & (node.rows < kth_row)
            )
            query_idx, point_idx = np.nonzero(is_better)
            query = query_ids[query_idx]
            row = node.rows[point_idx]
            score = scores[query_idx, point_idx]
            is_allowed = (row < excluded[query, 0]) | (row >= excluded[query, 1])
            _admit(
                best_rows,
                best_scores,
                query[is_allowed],
                row[is_allowed],
                score[is_allowed],
            )
    return best_rows, best_scores


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer-valued matrices of any magnitude exactly, clipping to the int64 range."""
    product = left.astype(np.int64) @ right.astype(np.int64)
    magnitude_bound = np.abs(left, dtype=np.float64) @ np.abs(right, dtype=np.float64)
    for row, column in zip(*np.nonzero(~(magnitude_bound < _EXACT_IN_LONGS))):
        terms = [
            pair
            for pair in zip(left[row].tolist(), right[:, column].tolist())
            if all(pair)
        ]
        if np.isfinite(terms).all():
            score = sum(int(a) * int(b) for a, b in terms)
        else:
            score = NO_SCORE if sum(a * b for a, b in terms) < 0 else SCORE_LIMIT
        product[row, column] = min(max(score, NO_SCORE), SCORE_LIMIT)
    return product


def _admit(
    best_rows: np.ndarray,
    best_scores: np.ndarray,
    queries: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new candidates into each query's sorted top-k results, in place."""
    k = best_rows.shape[1]
    updated_queries = np.unique(queries)
    queries = np.concatenate([np.repeat(updated_queries, k), queries])
    rows = np.concatenate([best_rows[updated_queries].ravel(), rows])
    scores = np.concatenate([best_scores[updated_queries].ravel(), scores])
    order = np.lexsort((rows, ~scores, queries))
    top_k = order[run_starts(queries[order])[:, None] + np.arange(k)]
    best_rows[updated_queries], best_scores[updated_queries] = (
        rows[top_k],
        scores[top_k],
    )
