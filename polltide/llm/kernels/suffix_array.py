"""Multi-pattern matching for short patterns, using binary search over a suffix array."""

import numpy as np

from polltide.llm.kernels.ragged import sizes_to_offsets, concat_ranges


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and start position of every occurrence, ordered by pattern.

    Symbols are small positive integers. ``patterns`` holds one zero-padded pattern per row. In ``text``, 0
    represents any symbol that appears in no pattern.

    Each pass sorts the suffixes by as many symbols as fit in a 64-bit key, then narrows each pattern's suffix range
    with two binary searches. Only ranges whose patterns have symbols left to match are sorted further.
    """
    lengths = np.count_nonzero(patterns, axis=1)
    max_length = patterns.shape[1]
    symbol_bits = int(max(text.max(initial=1), patterns.max(initial=1))).bit_length()
    padded = np.pad(text, (0, max_length))
    suffixes = np.arange(len(text))
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(text))
    depth = 0
    while len(active_patterns := np.flatnonzero((lengths > depth) & (low < high))):
        range_starts, first_indices, range_ids = np.unique(
            low[active_patterns], return_index=True, return_inverse=True
        )
        sizes = high[active_patterns[first_indices]] - range_starts
        suffix_indices = concat_ranges(range_starts, sizes)
        suffix_starts = suffixes[suffix_indices]
        keys = np.repeat(np.arange(len(range_starts)), sizes)
        min_keys, max_keys = range_ids, range_ids
        next_depth = min(
            max_length, depth + (63 - len(range_starts).bit_length()) // symbol_bits
        )
        for column in range(depth, next_depth):
            symbols = patterns[active_patterns, column]
            keys = keys << symbol_bits | padded[column:][suffix_starts]
            min_keys = min_keys << symbol_bits | symbols
            max_keys = max_keys << symbol_bits | np.where(
                symbols > 0, symbols, 2**symbol_bits - 1
            )
        order = np.argsort(keys)
        suffixes[suffix_indices], keys = suffix_starts[order], keys[order]
        index_shifts = (range_starts - sizes_to_offsets(sizes)[:-1])[range_ids]
        low[active_patterns] = np.searchsorted(keys, min_keys, "left") + index_shifts
        high[active_patterns] = np.searchsorted(keys, max_keys, "right") + index_shifts
        depth = next_depth
    return (
        np.repeat(np.arange(len(patterns)), high - low),
        suffixes[concat_ranges(low, high - low)],
    )
