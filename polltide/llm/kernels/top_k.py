"""Running top-k matches for a batch of queries."""

import numpy as np

from polltide.llm.kernels.ragged import run_start_mask


class TopK:
    """The ``k`` highest scores, one row per query. Ties go to the smaller id, and empty slots score ``-inf``."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    @property
    def to_beat(self) -> np.ndarray:
        """The minimum score a candidate needs to enter each query's top k."""
        return self.scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top k, deduplicating repeated matches."""
        affected_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [np.repeat(affected_queries, self.k), query_indices]
        )
        ids = np.concatenate([self.ids[affected_queries].ravel(), ids])
        scores = np.concatenate([self.scores[affected_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, query_indices))
        order = order[run_start_mask(query_indices[order], ids[order], scores[order])]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_indices = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self.ids[query_indices[top_indices], ranks] = ids[top_indices]
        self.scores[query_indices[top_indices], ranks] = scores[top_indices]

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every match, by descending score within each query."""
        is_filled = self.scores > -np.inf
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]
