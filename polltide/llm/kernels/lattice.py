"""Find the best segmentation of a text by relaxing the edges of a subword lattice in position order.

An edge is one occurrence of a vocabulary piece. Positions that no edge crosses split the text into independent
chunks. Edges are sorted by end offset within their chunk, so each step determines the last piece of the next
prefix in all chunks at once. The rule for selecting an edge depends on the model type.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from polltide.llm.kernels.ragged import sizes_to_offsets

# Edges grouped by end offset within their chunk: pieces, starts, ends, and a mask of the edges that start a chunk.
Steps = Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

_PAIR_CACHE_BITS = 21


class UnigramRule:
    """Viterbi rule for unigram models: select the edge with the highest path score, preferring the longest on ties."""

    def __init__(self, scores: np.ndarray):
        self._scores = scores.astype(np.float64)
        self.usable = np.ones(len(scores), bool)

    def relax(self, steps: Steps, last_pieces: np.ndarray) -> None:
        """Fill ``last_pieces`` in place with the last piece of every prefix."""
        best_scores = np.full(len(last_pieces), -np.inf)
        for pieces, starts, ends, is_chunk_start in steps:
            path_scores = (
                np.where(is_chunk_start, 0, best_scores[starts]) + self._scores[pieces]
            )
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            last_pieces[ends[is_best]] = pieces[is_best]


class BpeRule:
    """Rule for BPE models: select the edge whose piece forms a canonical pair with the preceding piece.

    A piece sequence is the canonical BPE encoding if and only if every adjacent pair, encoded on its own, yields
    that same pair; see Vieira et al., "Language Models over Canonical Byte-Pair Encodings" (2025). Exactly one edge
    is therefore valid at each position. A pair is tested by replaying both pieces' merges in score order and
    checking whether a merge across their boundary would take priority.
    """

    def __init__(self, vocab: Sequence[str], scores: np.ndarray, unknown_id: int):
        self._unknown_id = unknown_id
        self._n_pieces = len(vocab)
        piece_ids = {text: piece for piece, text in enumerate(vocab) if text}
        piece_scores = {text: float(scores[piece]) for text, piece in piece_ids.items()}
        # For each piece and merge step, store the merge score and the first and last symbols before the merge.
        shape = (len(vocab), max(map(len, vocab)))
        self._merge_scores = np.full(shape, -np.inf, np.float32)
        self._heads = np.full(shape, unknown_id, np.int32)
        self._tails = np.full(shape, unknown_id, np.int32)
        self.usable = np.zeros(len(vocab), bool)
        for text, piece in piece_ids.items():
            self.usable[piece] = self._record_merges(
                piece, list(text), piece_ids, piece_scores
            )
        merges = sorted(
            (piece_ids[text[:split]] * len(vocab) + piece_ids[text[split:]], score)
            for text, score in piece_scores.items()
            for split in range(1, len(text))
            if text[:split] in piece_ids and text[split:] in piece_ids
        )
        self._borders = np.array(
            [pair_key for pair_key, _ in merges] + [len(vocab) ** 2]
        )
        self._border_scores = np.array(
            [score for _, score in merges] + [-np.inf], np.float32
        )
        self._verdicts: np.ndarray | None = None

    def relax(self, steps: Steps, last_pieces: np.ndarray) -> None:
        """Fill ``last_pieces`` in place with the last piece of every prefix."""
        for pieces, starts, ends, is_chunk_start in steps:
            is_canonical = self._stay_apart(
                np.where(is_chunk_start, self._unknown_id, last_pieces[starts]), pieces
            )
            last_pieces[ends[is_canonical]] = pieces[is_canonical]

    def _record_merges(
        self,
        piece: int,
        symbols: list[str],
        piece_ids: dict[str, int],
        piece_scores: dict[str, float],
    ) -> bool:
        """Run BPE on a piece's characters, recording each merge, and return whether the result is the piece itself."""
        for step in range(len(symbols)):
            self._heads[piece, step] = piece_ids.get(symbols[0], self._unknown_id)
            self._tails[piece, step] = piece_ids.get(symbols[-1], self._unknown_id)
            pair_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            self._merge_scores[piece, step] = best_score
            merge_index = pair_scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is canonical, memoising ``_replay`` in a fixed-size, direct-mapped cache."""
        if self._verdicts is None:
            self._verdicts = np.full(2**_PAIR_CACHE_BITS, -1)
        pair_keys = left * self._n_pieces + right
        slots = (pair_keys * 0x2545F4914F6CDD1D >> 40) & (2**_PAIR_CACHE_BITS - 1)
        cache_entries = self._verdicts[slots]
        misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        if len(misses):
            cache_entries[misses] = self._verdicts[slots[misses]] = pair_keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return (cache_entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_canonical = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(rows):
            boundary_keys = (
                self._tails[left, left_step].astype(np.int64) * self._n_pieces
                + self._heads[right, right_step]
            )
            merge_indices = np.searchsorted(self._borders, boundary_keys)
            boundary_scores = np.where(
                self._borders[merge_indices] == boundary_keys,
                self._border_scores[merge_indices],
                -np.inf,
            )
            left_scores = self._merge_scores[left, left_step]
            right_scores = self._merge_scores[right, right_step]
            # Break score ties in favour of the leftmost merge.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_canonical[rows[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            state = (
                rows,
                left,
                right,
                left_step + (left_scores >= right_scores),
                right_step + (left_scores < right_scores),
            )
            rows, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_canonical


def find_best_path(
    pieces: np.ndarray,
    starts: np.ndarray,
    piece_lengths: np.ndarray,
    n_characters: int,
    rule: UnigramRule | BpeRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces of the best segmentation and their start positions.

    Edges must be sorted by ascending length and cover every character. ``piece_lengths`` is indexed by piece id.
    """
    ends = starts + piece_lengths[pieces]
    max_ends = np.zeros(n_characters, np.int64)
    np.maximum.at(max_ends, starts, ends)
    is_boundary = np.append(
        True, np.maximum.accumulate(max_ends) == np.arange(1, n_characters + 1)
    )
    boundaries = np.flatnonzero(is_boundary)
    relative_ends = ends - np.repeat(boundaries[:-1], np.diff(boundaries))[starts]
    order = np.argsort(
        relative_ends.astype(np.min_scalar_type(relative_ends.max())), kind="stable"
    )
    edges = (pieces[order], starts[order], ends[order], is_boundary[starts[order]])
    step_offsets = sizes_to_offsets(np.bincount(relative_ends)[1:]).tolist()

    last_pieces = np.zeros(n_characters + 1, np.int64)
    rule.relax(
        (
            [column[start:stop] for column in edges]
            for start, stop in zip(step_offsets, step_offsets[1:])
        ),
        last_pieces,
    )

    on_path = np.zeros(n_characters + 1, bool)
    positions = boundaries[1:]
    while len(positions):
        on_path[positions] = True
        positions = positions - piece_lengths[last_pieces[positions]]
        positions = positions[~is_boundary[positions]]
    path_pieces = last_pieces[on_path]
    return path_pieces, np.flatnonzero(on_path) - piece_lengths[path_pieces]
