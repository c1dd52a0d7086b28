"""A KD-tree over one shard of vectors, with batched best-first search.

Search minimises a cost: the squared distance or the negated inner product. Lower bounds and leaf prefiltering use
floating point with a rounding tolerance. Costs for the remaining candidates are recomputed in the vectors' original
dtype, so results for integer vectors are exact.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from typing import Literal

import numpy as np

Metric = Literal["inner_product", "squared_distance"]

# Tolerance relative to the squared vector norms, well above float64 rounding error.
ROUNDING_MARGIN = 1e-10


def _exact_costs(queries: np.ndarray, points: np.ndarray, metric: Metric) -> np.ndarray:
    """Compute pairwise costs with a fixed summation order, so identical vectors always tie."""
    if metric == "inner_product":
        return -np.einsum("qd,pd->qp", queries, points)
    return np.stack([((points - query) ** 2).sum(axis=1) for query in queries])


def _approx_costs(
    queries: np.ndarray, points: np.ndarray, metric: Metric
) -> np.ndarray:
    products = queries @ points.T
    if metric == "inner_product":
        return -products
    return (queries**2).sum(axis=1)[:, None] - 2 * products + (points**2).sum(axis=1)


@dataclass(frozen=True)
class _Node:
    """A node covering the points in `[start, end)` in tree order, with their bounding box."""

    start: int
    end: int
    low: np.ndarray
    high: np.ndarray
    children: tuple[_Node, ...]

    def least_costs(self, queries: np.ndarray, metric: Metric) -> np.ndarray:
        """Return each query's lower bound on the cost of any point in the bounding box."""
        if metric == "inner_product":
            return -np.maximum(queries * self.low, queries * self.high).sum(axis=1)
        return ((queries - np.clip(queries, self.low, self.high)) ** 2).sum(axis=1)


class _TopKCandidates:
    """Tracks each query's current top k points and, in `limits`, the maximum cost for a new candidate."""

    def __init__(self, limits: np.ndarray, k: int, cost_dtype: np.dtype):
        self.vacant = np.iinfo(cost_dtype).max if cost_dtype.kind == "i" else np.inf
        self.costs = np.full((len(limits), k), self.vacant, cost_dtype)
        self.ids = np.zeros((len(limits), k), np.int64)
        self.limits = limits.astype(np.float64)

    def offer(self, query_idx: np.ndarray, costs: np.ndarray, ids: np.ndarray) -> None:
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, costs.shape)])
        costs = np.hstack([self.costs[query_idx], costs])
        top_k = np.lexsort((ids, costs))[:, : self.costs.shape[1]]
        self.costs[query_idx], self.ids[query_idx] = np.take_along_axis(
            costs, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self.limits[query_idx] = np.minimum(
            self.limits[query_idx], self.costs[query_idx, -1]
        )


class KDTree:
    """A KD-tree that splits at the median of the widest dimension until leaves have at most `leaf_rows` points.

    `compared` counts the query-point pairs evaluated across all searches.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int):
        self._points = points.copy()
        self._ids = ids.copy()
        self._leaf_rows = leaf_rows
        self._longest_squared = np.square(points, dtype=np.float64).sum(axis=1).max()
        self._root = self._build(0, len(points))
        self.compared = 0

    def _build(self, start: int, end: int) -> _Node:
        points = self._points[start:end]
        low = points.min(axis=0).astype(np.float64)
        high = points.max(axis=0).astype(np.float64)
        if len(points) <= self._leaf_rows:
            return _Node(start, end, low, high, ())
        mid = len(points) // 2
        order = np.argpartition(points[:, np.argmax(high - low)], mid)
        self._points[start:end], self._ids[start:end] = (
            points[order],
            self._ids[start:end][order],
        )
        return _Node(
            start,
            end,
            low,
            high,
            (self._build(start, start + mid), self._build(start + mid, end)),
        )

    def search(
        self,
        queries: np.ndarray,
        limits: np.ndarray,
        k: int,
        metric: Metric,
        excluded_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's k lowest-cost points as (query index, id, cost), breaking ties by smaller id.

        Nodes are visited in order of their smallest lower bound. A query prunes any node whose lower bound exceeds its
        limit, which tightens to the kth best cost as candidates are found.

        Args:
            limits: Per query, a previously known kth best cost, or infinity. Points above it may be omitted.
            excluded_ids: Per query, an id to exclude from the results.
        """
        float_queries = queries.astype(np.float64)
        margins = ROUNDING_MARGIN * (
            (float_queries**2).sum(axis=1) + self._longest_squared
        )
        top_k = _TopKCandidates(limits, k, self._points.dtype)
        frontier = [
            (
                0.0,
                0,
                self._root,
                np.arange(len(queries)),
                self._root.least_costs(float_queries, metric),
            )
        ]
        while frontier:
            *_, node, active_idx, bounds = heapq.heappop(frontier)
            active_idx = active_idx[
                bounds <= top_k.limits[active_idx] + margins[active_idx]
            ]
            if not len(active_idx):
                continue
            for child in node.children:
                bounds = child.least_costs(float_queries[active_idx], metric)
                heapq.heappush(
                    frontier, (bounds.min(), child.start, child, active_idx, bounds)
                )
            if node.children:
                continue

            points = self._points[node.start : node.end]
            ids = self._ids[node.start : node.end]
            self.compared += len(active_idx) * len(points)
            min_costs = _approx_costs(
                float_queries[active_idx], points.astype(np.float64), metric
            ).min(axis=1)
            active_idx = active_idx[
                min_costs <= top_k.limits[active_idx] + margins[active_idx]
            ]
            if len(active_idx):
                costs = _exact_costs(queries[active_idx], points, metric)
                if excluded_ids is not None:
                    costs[excluded_ids[active_idx, None] == ids] = top_k.vacant
                top_k.offer(active_idx, costs, ids)

        is_filled = top_k.costs != top_k.vacant
        return np.nonzero(is_filled)[0], top_k.ids[is_filled], top_k.costs[is_filled]
