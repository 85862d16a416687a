"""Word tokenisation for batches of texts, and rolling hashes over word sequences."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from polltide.llm.kernels.ragged import (
    character_offsets,
    code_points,
    sizes_to_offsets,
    pack_strings,
    offsets_to_row_indices,
    unpack_strings,
)

# The base must be odd to be invertible modulo 2**64. This is the fractional part of the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch, in text order. Context-independent operations run on ``vocabulary``."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    offsets: np.ndarray  # word offsets delimiting each text
    first_bytes: np.ndarray  # starting byte offset of each word within the batch

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        sums = np.zeros(len(self.counts), values.dtype)
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values[self.codes], self.offsets[:-1][has_words]
        )
        return sums

    def hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit hashes of the vocabulary, deterministic across processes."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), "<u8")
            .reshape(-1, 2)
            .T
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    r"""Split texts into words matching ``[^\x20\x09-\x0D]+``, without normalisation."""
    data, offsets = unpack_strings(texts)
    return _split(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = unpack_strings(pc.ascii_lower(texts))
    return _split(
        data,
        offsets,
        _between(data, "a", "z") | _between(data, "0", "9") | (data >= 0x80),
    )


def split_alphabetic(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters and combining marks in any script."""
    data, offsets = unpack_strings(pc.utf8_lower(texts))
    word_mask = _between(data, "a", "z")
    non_ascii = np.flatnonzero(data >= 0x80)
    points = pa.array(code_points(data[non_ascii])).dictionary_encode()
    is_alpha = np.array(
        [
            unicodedata.category(chr(point))[0] in "LM"
            for point in points.dictionary.to_numpy()
        ],
        bool,
    )
    word_mask[non_ascii] = np.repeat(
        is_alpha[points.indices.to_numpy()], np.diff(character_offsets(data[non_ascii]))
    )
    return _split(data, offsets, word_mask)


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each string in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(strings, vocabulary.cast(strings.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return Rabin-Karp polynomial hashes of ``values[start : start + width]`` modulo 2**64, as signed integers.

    Each hash is computed from a difference of prefix sums, so the cost per window is independent of its width.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(values))[starts]
    return ((prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers).view(
        np.int64
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _split(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    words = pack_strings(
        data[word_mask], sizes_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )
