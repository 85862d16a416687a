"""License notice detection using an exact set-similarity join between text blocks and templates.

A token is a word bigram, a template is a set of tokens, and a block is a sliding window of text 25% longer than
the template. A block matches if it contains the required fraction of the template's tokens.
The filters are from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):

- Prefix: Spark counts template tokens across the corpus. With tokens sorted by ascending frequency, a matching
  block must contain one from the template's prefix, so only occurrences of those tokens are probed.
- Length: the window around a probe must contain enough template tokens in total.
- Position: if the probe is the first token shared by block and template, all other shared tokens rank after it,
  so the window must contain enough later-ranked tokens.

The exact overlap is then computed for all blocks around the remaining probes. Texts are never shuffled.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polltide.llm.batches import (
    Columns,
    make_batch_udf,
    broadcast_object,
    map_slices,
    select_document_fields,
    sanitise_text,
)
from polltide.llm.kernels.ragged import run_start_mask, pack_records
from polltide.llm.kernels.words import Words, lookup_indices, split_alphanumeric
from polltide.llm.license_notices import PHRASES, TEMPLATES

MIN_PERCENT = 80

# Size limit for the broadcast templates and phrases. All commonly used license texts together are well below it.
MAX_NOTICE_CHARS = 16_000_000

_BLOCK_STRETCH = 1.25
_FIELDS = (
    "n_words long, mentions array<struct<label: string, start: long>>, "
    "matches array<struct<label: string, start: long, end: long, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return doc_id, n_words, phrase ``mentions`` and template ``matches`` for each row, with hits in text order.

    Templates and phrases are (label, text) pairs. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased, and word positions are zero-based. A mention is an exact occurrence of a phrase's words. A
    match is a block containing at least ``percent`` of a template's tokens. For each chain of overlapping matches,
    the one with the highest containment is reported, with ties going to the earliest.

    Null or empty texts have no words and no hits. Templates with fewer than two words and phrases with no words
    never match. Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The containment must be above 0 and at most 100 percent")
    if sum(len(text) for _, text in (*templates, *phrases)) > MAX_NOTICE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_NOTICE_CHARS} characters of templates and phrases at a time"
        )
    index = NoticeIndex(templates, phrases, percent)
    index_bc = broadcast_object(docs.sparkSession, index)
    texts = docs.select(sanitise_text().alias("text"))
    counts = map_slices(
        texts,
        lambda batch: index_bc.value.count_tokens(batch["text"]),
        "token long, n long",
    )
    frequencies = np.zeros(index.n_tokens, np.int64)
    for token, n in counts.groupBy("token").sum("n").collect():
        frequencies[token] = n
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    return select_document_fields(
        docs,
        make_batch_udf(lambda batch: index_bc.value.scan(batch, ranks), _FIELDS)(
            sanitise_text()
        ),
    )


class _Template(NamedTuple):
    tokens: np.ndarray
    needed: int  # minimum token overlap for a match
    block: int  # block size in tokens


class _Places(NamedTuple):
    """Occurrences of any template's tokens in a batch, ordered by word position."""

    words: np.ndarray
    ranks: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray

    def only(self, mask: np.ndarray) -> "_Places":
        return _Places(*(column[mask] for column in self))

    def around(
        self, probes: "_Places", block_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range of occurrences that can share a block of ``block_size`` tokens with each probe."""
        return (
            np.searchsorted(
                self.words,
                np.maximum(probes.words - block_size + 1, probes.text_starts),
            ),
            np.searchsorted(
                self.words, np.minimum(probes.words + block_size, probes.text_ends)
            ),
        )


class NoticeIndex:
    """Search index of templates and phrases, encoded as word and token ids."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Sequence[tuple[str, str]],
        percent: int,
    ):
        words = split_alphanumeric(
            pa.array([text for _, text in (*templates, *phrases)], pa.string())
        )
        self._vocabulary = words.vocabulary
        encoded_notices = np.split(words.codes.astype(np.int64), words.offsets[1:])[:-1]
        template_bigrams = [
            _pairs(codes) for codes in encoded_notices[: len(templates)]
        ]
        self._pairs = np.unique(
            np.concatenate([np.zeros(0, np.int64), *template_bigrams])
        )
        self._templates = []
        for bigrams in template_bigrams:
            tokens = np.unique(np.searchsorted(self._pairs, bigrams))
            min_overlap = math.ceil(percent * len(tokens) / 100)
            self._templates.append(
                _Template(tokens, min_overlap, math.ceil(_BLOCK_STRETCH * len(bigrams)))
            )
        self._phrases = encoded_notices[len(templates) :]
        self._template_labels = pa.array([label for label, _ in templates], pa.string())
        self._phrase_labels = pa.array([label for label, _ in phrases], pa.string())

    @property
    def n_tokens(self) -> int:
        """The number of distinct tokens in all templates."""
        return len(self._pairs)

    def count_tokens(self, texts: pa.Array) -> Columns:
        """Count the occurrences of each template token in a batch."""
        tokens, counts = np.unique(
            self._find_tokens(*self._read(texts))[1], return_counts=True
        )
        return {"token": tokens, "n": counts}

    def scan(self, texts: pa.Array, ranks: np.ndarray) -> Columns:
        """Find the mentions and matches in each text. ``ranks`` orders the tokens and only affects performance."""
        words, codes = self._read(texts)
        starts, tokens = self._find_tokens(words, codes)
        text_indices = _find_text_indices(words, starts)
        occurrences = _Places(
            starts,
            ranks[tokens],
            words.offsets[text_indices],
            words.offsets[text_indices + 1],
        )
        matches = [
            (start, template_id, end, overlap / len(template.tokens))
            for template_id, template in enumerate(self._templates)
            for start, end, overlap in _find_best_blocks(
                _filter_candidates(occurrences, template, ranks), template
            )
        ]
        mentions = [
            (start, phrase_id)
            for phrase_id, phrase in enumerate(self._phrases)
            for start in _find_phrase_starts(phrase, words, codes)
        ]
        return {
            "n_words": words.counts,
            "mentions": _group_by_text(mentions, 2, self._phrase_labels, words),
            "matches": _group_by_text(matches, 4, self._template_labels, words),
        }

    def _read(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Split a batch into words and look up their ids in the notice vocabulary, using -1 for unknown words."""
        words = split_alphanumeric(texts)
        return words, lookup_indices(words.vocabulary, self._vocabulary)[words.codes]

    def _find_tokens(
        self, words: Words, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        bigrams = _pairs(codes)[starts]
        is_token = np.isin(bigrams, self._pairs) & ~np.isin(starts + 1, words.offsets)
        return starts[is_token], np.searchsorted(self._pairs, bigrams[is_token])


def _pairs(codes: np.ndarray) -> np.ndarray:
    return codes[:-1] << 32 | codes[1:]


def _find_text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, "right") - 1


def _filter_candidates(
    occurrences: _Places, template: _Template, ranks: np.ndarray
) -> _Places:
    """Return the template's token occurrences in all blocks that pass the prefix, length and position filters."""
    template_ranks = np.sort(ranks[template.tokens])
    prefix = template_ranks[: len(template_ranks) - template.needed + 1]
    probes = occurrences.only(np.isin(occurrences.ranks, prefix))
    start, stop = occurrences.around(probes, template.block)
    is_candidate = stop - start >= template.needed
    for rank in np.unique(probes.ranks[is_candidate]):
        mask = is_candidate & (probes.ranks == rank)
        suffix_start, suffix_stop = occurrences.only(occurrences.ranks > rank).around(
            probes.only(mask), template.block
        )
        is_candidate[mask] = 1 + suffix_stop - suffix_start >= template.needed
    n_starts, n_stops = (
        np.bincount(bounds[is_candidate], minlength=len(occurrences.words) + 1)
        for bounds in (start, stop)
    )
    candidates = occurrences.only(np.cumsum(n_starts - n_stops)[:-1] > 0)
    return candidates.only(np.isin(candidates.ranks, template_ranks))


def _find_best_blocks(
    candidates: _Places, template: _Template
) -> list[tuple[int, int, int]]:
    """Return (start, end, overlap) per match. Only blocks starting at a token are checked, as none overlap more."""
    # An occurrence counts towards the blocks that contain it and start after the same token's previous occurrence.
    by_token = np.argsort(candidates.ranks, kind="stable")
    previous = np.empty_like(candidates.words)
    previous[by_token] = np.where(
        run_start_mask(candidates.ranks[by_token]),
        -1,
        np.roll(candidates.words[by_token], 1),
    )
    min_starts = np.maximum.reduce(
        [previous + 1, candidates.words - template.block + 1, candidates.text_starts]
    )
    overlaps = np.searchsorted(
        np.sort(min_starts), candidates.words, "right"
    ) - np.arange(len(candidates.words))

    is_match = overlaps >= template.needed
    blocks = candidates.only(is_match)
    overlaps = overlaps[is_match]
    ends = candidates.words[candidates.around(blocks, template.block)[1] - 1] + 2
    chain_ids = np.cumsum(blocks.words >= np.roll(ends, 1))
    order = np.lexsort((-overlaps, chain_ids))
    best = order[run_start_mask(chain_ids[order])]
    return list(
        zip(blocks.words[best].tolist(), ends[best].tolist(), overlaps[best].tolist())
    )


def _find_phrase_starts(
    phrase: np.ndarray, words: Words, codes: np.ndarray
) -> list[int]:
    if not len(phrase):
        return []
    starts = np.flatnonzero(codes == phrase[0])
    starts = starts[
        starts + len(phrase) <= words.offsets[_find_text_indices(words, starts) + 1]
    ]
    for offset, code in enumerate(phrase[1:], 1):
        starts = starts[codes[starts + offset] == code]
    return starts.tolist()


def _group_by_text(
    hits: list[tuple], n_fields: int, labels: pa.Array, words: Words
) -> pa.Array:
    """Group (start, notice_id[, end, containment]) hits by text, making word positions relative to each text."""
    columns = np.array(sorted(hits), float).reshape(-1, n_fields).T
    starts, notice_ids = columns[:2].astype(np.int64)
    text_indices = _find_text_indices(words, starts)
    fields = {
        "label": labels.take(notice_ids),
        "start": starts - words.offsets[text_indices],
    }
    if n_fields > 2:
        fields |= {
            "end": columns[2].astype(np.int64) - words.offsets[text_indices],
            "containment": columns[3],
        }
    return pack_records(text_indices, len(words.counts), **fields)
