"""Exact top-k inner product search over sparse, non-negative vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Posting lists are split
into blocks of rows, and the maximum weight of each term in a block gives an upper bound on the block's scores. A
query scans blocks in descending order of upper bound and stops once the next bound is below its k-th best score.
"""

from typing import NamedTuple

import numpy as np

from polltide.llm.kernels.ragged import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from polltide.llm.kernels.top_k import TopK

_ROUNDING_TOLERANCE = 1e-12


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: row offsets, plus the term and weight of each entry."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index that stores a posting list and its maximum weight for each (term, block) pair."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_rows: int = 64):
        nonempty_rows = np.flatnonzero(np.diff(vectors.offsets))
        # Cluster rows by their first term and weight, so each block has fewer distinct terms and tighter bounds.
        row_starts = vectors.offsets[nonempty_rows]
        self._rows = nonempty_rows[
            np.lexsort((vectors.weights[row_starts], vectors.terms[row_starts]))
        ]
        self._block_rows = block_rows
        self._n_blocks = -(-len(nonempty_rows) // block_rows)
        sorted_positions = np.zeros(len(vectors.offsets) - 1, np.int64)
        sorted_positions[self._rows] = np.arange(len(nonempty_rows))
        blocks, slots = np.divmod(
            sorted_positions[offsets_to_row_indices(vectors.offsets)], block_rows
        )
        posting_list_ids = vectors.terms * self._n_blocks + blocks
        order = np.argsort(posting_list_ids, kind="stable")
        self._slots = slots[order]
        self._weights = vectors.weights[order]
        self._offsets = sizes_to_offsets(
            np.bincount(posting_list_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((self._n_blocks, n_terms))
        np.maximum.at(self._maxima, (blocks, vectors.terms), vectors.weights)

    def search(
        self, queries: SparseRows, k: int, excluded: np.ndarray | None = None
    ) -> TopK:
        """Return each query's top ``k`` rows among those that share a term with it, skipping its ``excluded`` row."""
        n_queries = len(queries.offsets) - 1
        entry_queries = offsets_to_row_indices(queries.offsets)
        active_queries, entry_queries = np.unique(entry_queries, return_inverse=True)
        upper_bounds = np.zeros((len(active_queries), self._n_blocks))
        for block, max_weights in enumerate(self._maxima):
            upper_bounds[:, block] = np.bincount(
                entry_queries,
                queries.weights * max_weights[queries.terms],
                len(active_queries),
            )

        top_k = TopK(n_queries, k)
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[np.arange(len(active_queries)), blocks]
            should_scan = (upper_bound > 0) & (
                upper_bound + _ROUNDING_TOLERANCE >= top_k.to_beat[active_queries]
            )
            if not should_scan.any():
                break
            query_ids = active_queries[should_scan]
            blocks = blocks[should_scan]
            scores = self._score_blocks(queries, query_ids, blocks)
            score_rows, slots = np.nonzero(
                (scores > 0) & (scores >= top_k.to_beat[query_ids, None])
            )
            candidate_queries = query_ids[score_rows]
            candidate_rows = self._rows[blocks[score_rows] * self._block_rows + slots]
            allowed = (
                slice(None)
                if excluded is None
                else candidate_rows != excluded[candidate_queries]
            )
            top_k.offer(
                candidate_queries[allowed],
                candidate_rows[allowed],
                scores[score_rows, slots][allowed],
            )
        return top_k

    def _score_blocks(
        self, queries: SparseRows, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each query in ``query_ids`` with every row of its corresponding block."""
        n_entries = queries.offsets[query_ids + 1] - queries.offsets[query_ids]
        entries = concat_ranges(queries.offsets[query_ids], n_entries)
        score_rows = np.repeat(np.arange(len(query_ids)), n_entries)
        posting_list_ids = queries.terms[entries] * self._n_blocks + blocks[score_rows]
        n_postings = (
            self._offsets[posting_list_ids + 1] - self._offsets[posting_list_ids]
        )
        postings = concat_ranges(self._offsets[posting_list_ids], n_postings)
        flat_indices = (
            np.repeat(score_rows * self._block_rows, n_postings) + self._slots[postings]
        )
        products = (
            np.repeat(queries.weights[entries], n_postings) * self._weights[postings]
        )
        return np.bincount(
            flat_indices, products, len(query_ids) * self._block_rows
        ).reshape(len(query_ids), -1)
