"""Exact token counts for texts of any length, computed by resynchronising overlapping chunks.

A tokenizer needs over a hundred bytes of memory per input byte, so long texts are encoded in overlapping chunks
with offset tracking. Tokens near a chunk's edges are unreliable, so two chunks are spliced away from the edges,
where both start a pre-token and agree on whole pre-tokens on either side. Such a boundary is stable: the left
chunk is correct up to it, pre-tokenization after it is independent of the preceding text, and no merge crosses
a pre-token boundary. If none is found, the overlap is widened, if necessary until one chunk contains the other.
"""

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from polltide.llm.batches import (
    Columns,
    make_batch_udf,
    broadcast_object,
    select_document_fields,
    sanitise_text,
)
from polltide.llm.kernels.ragged import bounded_slices, sizes_to_offsets
from polltide.llm.kernels.words import split_on_whitespace

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

_MATCHING_PRE_TOKENS = 2  # on each side of a splice
_WIDENING_FACTOR = 4
_MAX_CACHED_CHARS = 6_000_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    drops_blanks: bool = False,
) -> DataFrame:
    """Count tokens per row, returning doc_id, n_bytes (UTF-8), n_tokens and n_chunks (the number of chunks spliced).

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver. The count covers the full text, without
    added special tokens, truncation or padding. Set ``drops_blanks`` if the tokenizer splits on whitespace and
    discards it: each distinct word in single-chunk texts is then encoded only once.

    Null or empty text has zero bytes and zero tokens. Rows are processed independently, so duplicate rows and
    null ids are preserved. Empty input returns no rows.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_encoder = broadcast_object(
        docs.sparkSession,
        ChunkedEncoder(tokenizer_json, chunk_chars, overlap_chars, drops_blanks),
    )
    count_udf = make_batch_udf(
        lambda texts: broadcast_encoder.value.count(texts),
        "n_bytes long, n_tokens long, n_chunks int",
    )
    return select_document_fields(docs, count_udf(sanitise_text()))


class _Chunk(NamedTuple):
    begin: int
    end: int
    tokens: Encoding


class ChunkedEncoder:
    """Encodes texts chunk by chunk inside a task."""

    def __init__(
        self,
        tokenizer_json: str,
        chunk_chars: int,
        overlap_chars: int,
        drops_blanks: bool = False,
    ):
        self._definition = tokenizer_json
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        self._drops_blanks = drops_blanks
        self._word_counts: dict[str, int] = {}
        self._remembered_chars = 0

    def count(self, texts: pa.Array) -> Columns:
        """Return the byte, token and chunk counts of each text."""
        is_single_chunk = pc.utf8_length(texts).to_numpy() <= self._chunk_chars
        n_tokens = np.zeros(len(texts), np.int64)
        n_chunks = np.ones(len(texts), np.int32)
        n_tokens[is_single_chunk] = self._count_single_chunks(
            texts.filter(is_single_chunk)
        )
        for row in np.flatnonzero(~is_single_chunk):
            chunk_sizes = [len(ids) for ids in self.spliced_ids(texts[row].as_py())]
            n_tokens[row], n_chunks[row] = sum(chunk_sizes), len(chunk_sizes)
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": n_tokens,
            "n_chunks": n_chunks,
        }

    def spliced_ids(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of a text, one list per segment between splice points."""
        left = self._encode(text, 0, self._chunk_chars)
        start_token = 0
        overlap = self._overlap_chars
        while left.end < len(text):
            right = self._encode(
                text,
                max(left.end - overlap, left.begin),
                left.end + max(self._chunk_chars, overlap),
            )
            if right.begin == left.begin:
                left, overlap = right, self._overlap_chars
            elif boundary := self._common_boundary(left, right, start_token):
                yield left.tokens.ids[start_token : boundary[0]]
                left = right
                start_token = boundary[1]
                overlap = self._overlap_chars
            else:
                overlap *= _WIDENING_FACTOR
        yield left.tokens.ids[start_token:]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _margin(self) -> int:
        """Characters to skip at a chunk edge, where a split special token can affect more than one pre-token."""
        return 1 + max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def _encode(self, text: str, begin: int, end: int) -> _Chunk:
        return _Chunk(
            begin,
            min(end, len(text)),
            self._tokenizer.encode(text[begin:end], add_special_tokens=False),
        )

    def _common_boundary(
        self, left: _Chunk, right: _Chunk, start_token: int
    ) -> tuple[int, int] | None:
        """Find a stable boundary at or after ``start_token`` in ``left``, as a token index into each chunk."""
        search_range = (right.begin + self._margin, left.end - self._margin)
        left_boundaries = {
            context: index
            for index, context in _iter_pre_token_boundaries(left, *search_range)
            if index >= start_token
        }
        for index, context in _iter_pre_token_boundaries(right, *search_range):
            if context in left_boundaries:
                return left_boundaries[context], index
        return None

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        if not self._drops_blanks:
            return np.array(self._lengths(texts.to_pylist()), np.int64)
        words = split_on_whitespace(texts)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._word_counts.get(word, -1) for word in unique_words], np.int64
        )
        new_words = unique_words[counts < 0].tolist()
        counts[counts < 0] = new_counts = self._lengths(new_words)
        if self._remembered_chars < _MAX_CACHED_CHARS:
            self._word_counts.update(zip(new_words, new_counts))
            self._remembered_chars += sum(map(len, new_words))
        return words.sum_by_text(counts)

    def _lengths(self, texts: list[str]) -> list[int]:
        batches = bounded_slices(
            sizes_to_offsets(np.fromiter(map(len, texts), np.int64)), self._chunk_chars
        )
        encode = self._tokenizer.encode_batch_fast
        return [
            len(tokens)
            for batch in batches
            for tokens in encode(texts[batch], add_special_tokens=False)
        ]


def _iter_pre_token_boundaries(
    chunk: _Chunk, begin: int, end: int
) -> Iterator[tuple[int, tuple]]:
    """Yield the token index of each pre-token start in a text range, with the offsets and ids of nearby pre-tokens."""
    ids = chunk.tokens.ids
    token_to_chars = chunk.tokens.token_to_chars
    # Start the scan one token early to detect a pre-token that straddles ``begin``.
    n_before = bisect_left(
        range(len(ids)), begin - chunk.begin, key=lambda index: token_to_chars(index)[0]
    )
    start_indices, pre_tokens = [], []
    for _, group in groupby(
        range(max(n_before - 1, 0), len(ids)), chunk.tokens.token_to_word
    ):
        indices = list(group)
        start = chunk.begin + token_to_chars(indices[0])[0]
        stop = chunk.begin + token_to_chars(indices[-1])[1]
        if stop > end:
            break
        if start >= begin:
            start_indices.append(indices[0])
            pre_tokens.append((start, stop, *ids[indices[0] : indices[-1] + 1]))
    for i in range(_MATCHING_PRE_TOKENS, len(start_indices) - _MATCHING_PRE_TOKENS + 1):
        yield start_indices[i], tuple(
            pre_tokens[i - _MATCHING_PRE_TOKENS : i + _MATCHING_PRE_TOKENS]
        )
