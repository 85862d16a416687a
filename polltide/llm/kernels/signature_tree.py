"""Jaccard similarity self-join over a bounded number of sets, using dual-tree traversal of a signature tree.

Each leaf stores one set's token bitmap. Each internal node stores the bitwise OR of its children's bitmaps and
their min and max set sizes. The bits shared by two nodes give an upper bound on the overlap of any two sets below
them, so node pairs that can't reach the threshold are pruned. Leaf pairs are verified against the original sets.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from polltide.llm.kernels.ragged import offsets_to_row_indices

_FAN_OUT = 4
_BITS_PER_TOKEN = 16
_MAX_TREE_BITS = 2**25
_BITMAP_WORDS_PER_STEP = 2**15


class _Level(NamedTuple):
    """All nodes at one level of the tree."""

    bitmaps: np.ndarray
    hidden: (
        np.ndarray
    )  # max number of tokens per set that the bitmap undercounts due to bit collisions
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.hidden), _FAN_OUT)
        reducers = (np.bitwise_or, np.maximum, np.minimum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        common_bits = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum.reduce(
            [
                common_bits + np.minimum(self.hidden[a], self.hidden[b]),
                self.largest[a],
                self.largest[b],
            ]
        )
        union = (
            np.maximum(self.smallest[a], max_overlap)
            + np.maximum(self.smallest[b], max_overlap)
            - max_overlap
        )
        return 100 * max_overlap >= percent * union


def merge_similar_sets(
    tokens: np.ndarray, offsets: np.ndarray, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Return each non-empty set's minimum cluster label, linking sets by equal label or ``percent`` similarity."""
    cluster_labels = labels.copy()
    for i, j in find_cross_cluster_links(tokens, offsets, cluster_labels, percent):
        min_label, max_label = sorted((cluster_labels[i], cluster_labels[j]))
        cluster_labels[cluster_labels == max_label] = min_label
    return cluster_labels


def find_cross_cluster_links(
    tokens: np.ndarray, offsets: np.ndarray, cluster_labels: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield each pair of non-empty sets in different clusters with at least ``percent`` similarity, once.

    The caller may update ``cluster_labels`` in place while iterating; pairs within a merged cluster are then skipped.
    """
    order, leaves = _build_leaves(tokens, offsets, cluster_labels)
    levels = [leaves]
    while len(levels[-1].hidden) > 1:
        levels.append(levels[-1].parents())
    sets = np.split(tokens, offsets[1:-1])
    step = max(1, _BITMAP_WORDS_PER_STEP // (leaves.bitmaps.shape[1] * _FAN_OUT**2))

    # Traverse depth-first so clusters merge early, which avoids most comparisons between near-duplicates.
    root = np.zeros(1, np.int64)
    stack = [(len(levels), root, root)]
    while stack:
        height, a, b = stack.pop()
        if height == 0:
            for i, j in zip(order[a].tolist(), order[b].tolist()):
                if cluster_labels[i] != cluster_labels[j] and _meets_jaccard_threshold(
                    sets[i], sets[j], percent
                ):
                    yield i, j
            continue
        level = levels[height - 1]
        a, b = _child_pairs(a, b, len(level.hidden))
        is_cross_cluster = _spans_multiple_clusters(
            a, b, cluster_labels[order], _FAN_OUT ** (height - 1)
        )
        a, b = a[is_cross_cluster], b[is_cross_cluster]
        is_candidate = level.may_link(a, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        stack += [
            (height - 1, a[start : start + step], b[start : start + step])
            for start in range(0, len(a), step)
        ]


def _build_leaves(
    tokens: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, _Level]:
    """Return the set indices in tree order and the leaf level. Only tokens in two or more sets get a bit."""
    sizes = np.diff(offsets)
    _, codes, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (frequencies > 1)[codes]
    set_ids = offsets_to_row_indices(offsets)[is_shared]
    token_ids = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
    target_bits = min(
        np.sum(frequencies > 1),
        _BITS_PER_TOKEN * sizes.max(),
        _MAX_TREE_BITS // len(sizes),
    )
    bits = np.zeros((len(sizes), 64 * (target_bits // 64 + 1)), bool)
    bits[set_ids, token_ids % bits.shape[1]] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    collisions = np.bincount(set_ids, minlength=len(sizes)) - np.bitwise_count(
        bitmaps
    ).sum(axis=1, dtype=np.int64)
    # Similar sets tend to share their minimum hash, so sorting by it groups them and keeps parent bitmaps sparse.
    order = np.lexsort((sizes, labels, tokens[offsets[:-1]]))
    return order, _Level(bitmaps[order], collisions[order], sizes[order], sizes[order])


def _child_pairs(
    a: np.ndarray, b: np.ndarray, n_children: int
) -> tuple[np.ndarray, np.ndarray]:
    a_offsets, b_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    a = (a[:, None] * _FAN_OUT + a_offsets).ravel()
    b = (b[:, None] * _FAN_OUT + b_offsets).ravel()
    is_valid = (a <= b) & (b < n_children)
    return a[is_valid], b[is_valid]


def _spans_multiple_clusters(
    a: np.ndarray, b: np.ndarray, labels: np.ndarray, leaves_per_node: int
) -> np.ndarray:
    node_starts = np.arange(0, len(labels), leaves_per_node)
    min_labels = np.minimum.reduceat(labels, node_starts)
    max_labels = np.maximum.reduceat(labels, node_starts)
    return np.minimum(min_labels[a], min_labels[b]) != np.maximum(
        max_labels[a], max_labels[b]
    )


def _meets_jaccard_threshold(
    tokens: np.ndarray, other: np.ndarray, percent: int
) -> bool:
    overlap = len(np.intersect1d(tokens, other, assume_unique=True))
    return 100 * overlap >= percent * (len(tokens) + len(other) - overlap)
