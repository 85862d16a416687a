"""A balanced kd-tree for batched range queries."""

from collections.abc import Iterator

import numpy as np

from polltide.llm.kernels.ragged import sizes_to_offsets


def split_into_leaves(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split every cell at the median of its widest axis until none has more than ``leaf_size`` points.

    Return the point indices in leaf order and the leaf offsets.
    """
    cells = [np.arange(len(points))]
    while len(cells[0]) > leaf_size:
        sorted_cells = (
            cell[np.argsort(points[cell, np.ptp(points[cell], axis=0).argmax()])]
            for cell in cells
        )
        cells = [half for cell in sorted_cells for half in np.array_split(cell, 2)]
    return np.concatenate(cells), sizes_to_offsets(
        np.array([len(cell) for cell in cells])
    )


class KdTree:
    """Bounding box hierarchy over the leaves from ``split_into_leaves``. All distances are squared."""

    def __init__(self, points: np.ndarray, offsets: np.ndarray):
        self._points, self._offsets = points, offsets
        self._lows = [np.minimum.reduceat(points, offsets[:-1])]
        self._highs = [np.maximum.reduceat(points, offsets[:-1])]
        while len(self._lows[0]) > 1:
            self._lows.insert(0, np.minimum(self._lows[0][::2], self._lows[0][1::2]))
            self._highs.insert(0, np.maximum(self._highs[0][::2], self._highs[0][1::2]))

    def farthest(self, centres: np.ndarray) -> np.ndarray:
        """Return an upper bound on the distance from each centre to any point in the tree."""
        return np.sum(
            np.maximum(centres - self._lows[0], self._highs[0] - centres) ** 2, axis=1
        )

    def rings(
        self,
        centres: np.ndarray,
        min_distances: np.ndarray,
        max_distances: np.ndarray,
        query_ids: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Find the points at a distance in ``(min_distances, max_distances]`` from each centre indexed by ``query_ids``.

        For each leaf with matches, yield its point slice, the matching query ids and a query-by-point match mask.
        """
        stack = [(0, 0, query_ids)]
        while stack:
            depth, node, active_queries = stack.pop()
            active_centres = centres[active_queries]
            box_deltas = active_centres - np.clip(
                active_centres, self._lows[depth][node], self._highs[depth][node]
            )
            intersects_box = (
                np.sum(box_deltas**2, axis=1) <= max_distances[active_queries]
            )
            if not intersects_box.any():
                continue
            active_queries = active_queries[intersects_box]
            active_centres = active_centres[intersects_box]
            if depth < len(self._lows) - 1:
                stack += [
                    (depth + 1, 2 * node, active_queries),
                    (depth + 1, 2 * node + 1, active_queries),
                ]
                continue
            leaf = slice(self._offsets[node], self._offsets[node + 1])
            points = self._points[leaf]
            distances = (
                np.sum(active_centres**2, axis=1)[:, None]
                + np.sum(points**2, axis=1)
                - 2 * active_centres @ points.T
            )
            in_range = (distances > min_distances[active_queries, None]) & (
                distances <= max_distances[active_queries, None]
            )
            has_match = in_range.any(axis=1)
            if has_match.any():
                yield leaf, active_queries[has_match], in_range[has_match]
