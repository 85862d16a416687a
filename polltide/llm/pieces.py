"""SentencePiece encoding by suffix-array matching, and decoding.

Each task concatenates the texts of a batch and builds a suffix array over them. Binary search finds the occurrences
of every vocabulary piece. These form lattice edges, which are sorted by position and relaxed (``kernels.lattice``)
to produce the same ids as the sentencepiece library for BPE and unigram models. The library itself is only used to
load the model file and normalise text.

If no piece crosses a word boundary (the usual case), words are deduplicated within each batch before indexing.
"""

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from polltide.llm.batches import (
    Columns,
    make_batch_udf,
    broadcast_object,
    select_document_fields,
    sanitise_text,
)
from polltide.llm.kernels.lattice import UnigramRule, BpeRule, find_best_path
from polltide.llm.kernels.ragged import (
    bounded_slices,
    character_offsets,
    code_points,
    list_offsets,
    sizes_to_offsets,
    pack_lists,
    pack_strings,
    concat_ranges,
    unpack_strings,
)
from polltide.llm.kernels.suffix_array import find_occurrences

SPACE_MARKER = "▁"

_BATCH_BYTES = 4 * 1024**2
_INDEX_BYTES = 2**17
_DECODE_IDS = 2**18
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each document, returning doc_id, piece ``ids``, n_pieces and ``round_trip``.

    ``model_file`` is read on the driver and must not contain user-defined or unused pieces. No BOS or EOS id is
    added. ``round_trip`` is true if the ids decode to the original text. It is false if the model's normalisation
    changes the text, or if the text contains the space marker U+2581.

    Null text is treated as empty and produces no ids. Duplicate rows and null doc_ids are preserved,
    and empty input returns no rows.
    """
    broadcast_codec = broadcast_object(
        docs.sparkSession, PieceCodec(Path(model_file).read_bytes())
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids = broadcast_codec.value.encode(texts)
        return {
            "ids": ids,
            "n_pieces": ids.value_lengths(),
            "round_trip": pc.equal(broadcast_codec.value.decode(ids), texts),
        }

    schema = "ids array<int>, n_pieces long, round_trip boolean"
    return select_document_fields(
        docs, make_batch_udf(encode_batch, schema, _BATCH_BYTES)(sanitise_text())
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row of ``encoded_df`` (doc_id, ids), returning doc_id and ``text``.

    A null or empty list decodes to an empty string. Control ids produce no output, null or out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_codec = broadcast_object(
        encoded_df.sparkSession, PieceCodec(Path(model_file).read_bytes())
    )
    decode_udf = make_batch_udf(
        lambda ids: {"text": broadcast_codec.value.decode(ids)}, "text string"
    )
    return select_document_fields(
        encoded_df, decode_udf(col("ids").cast("array<long>"))
    )


class PieceCodec:
    """Batch encoder and decoder that stores a model's vocabulary as arrays for use inside a task."""

    def __init__(self, model_proto: bytes):
        self._model = model_proto
        processor = SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(all_ids)
        scores = np.array(processor.get_score(all_ids))
        is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        self._unknown_id = processor.unk_id()
        is_text = ~(
            is_byte | self._is_control | np.array(processor.is_unknown(all_ids))
        )
        piece_texts = [
            piece if is_text_piece else ""
            for piece, is_text_piece in zip(pieces, is_text)
        ]
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        self._spells_bytes = is_byte.any()
        self._stays_in_words = not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in piece_texts
        )

        if _is_unigram(processor):
            scores[self._unknown_id] = scores[is_text].min() - _UNKNOWN_PENALTY
            self._rule = UnigramRule(scores)
        else:
            self._rule = BpeRule(piece_texts, scores, self._unknown_id)
        self._lengths = np.array([len(text) or 1 for text in piece_texts])
        search_ids = np.flatnonzero(is_text & self._rule.usable)
        self._searched = search_ids[
            np.argsort(self._lengths[search_ids], kind="stable")
        ]
        char_codes = (
            np.array([piece_texts[piece_id] for piece_id in self._searched])
            .view(np.uint32)
            .reshape(len(search_ids), -1)
        )
        alphabet = np.union1d(char_codes, [0])
        # The last entry is a sentinel for all code points above the alphabet's maximum.
        self._symbols = np.zeros(alphabet[-1] + 2, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet))
        self._patterns = self._symbols[char_codes]

        surfaces = [text.replace(SPACE_MARKER, " ").encode() for text in piece_texts]
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        start_surfaces = [
            surface.removeprefix(b" ") if adds_dummy_prefix else surface
            for surface in surfaces
        ]
        for piece_id in np.flatnonzero(is_byte):
            surfaces[piece_id] = start_surfaces[piece_id] = bytes(
                [int(pieces[piece_id][1:-1], 16)]
            )
        surfaces[self._unknown_id] = start_surfaces[self._unknown_id] = (
            processor.decode([self._unknown_id]).encode()
        )
        # The decoded bytes of every piece, followed by the variants used at the start of a text.
        self._surfaces = pa.array(surfaces + start_surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        data, offsets = unpack_strings(
            pa.array(map(self._normaliser.normalize, raw_texts), pa.large_binary())
        )
        split_offsets = (
            _word_offsets(data, offsets) if self._stays_in_words else np.unique(offsets)
        )
        words = pack_strings(data, split_offsets).dictionary_encode()
        chunks = bounded_slices(unpack_strings(words.dictionary)[1], _INDEX_BYTES)
        ids_by_word = pa.chunked_array(
            [self._segment(words.dictionary[chunk]) for chunk in chunks],
            pa.list_(pa.int32()),
        )
        ordered_ids = ids_by_word.combine_chunks().take(words.indices)
        return pack_lists(
            ordered_ids.values,
            ordered_ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        chunks = bounded_slices(list_offsets(id_lists), _DECODE_IDS)
        return pa.chunked_array(
            [self._spell(id_lists[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _segment(self, words: pa.Array) -> pa.Array:
        """Segment normalised, non-empty strings into piece ids."""
        data, offsets = unpack_strings(words)
        char_offsets = character_offsets(data)
        word_bounds = np.searchsorted(char_offsets, offsets)
        symbols = self._symbols.take(code_points(data), mode="clip")

        pattern_indices, starts = find_occurrences(symbols, self._patterns)
        piece_ids = self._searched[pattern_indices]
        within_word = (
            starts + self._lengths[piece_ids]
            <= np.repeat(word_bounds[1:], np.diff(word_bounds))[starts]
        )
        unknown_starts = np.flatnonzero(
            np.bincount(starts[self._lengths[piece_ids] == 1], minlength=len(symbols))
            == 0
        )
        piece_ids = np.concatenate(
            [np.full(len(unknown_starts), self._unknown_id), piece_ids[within_word]]
        )
        starts = np.concatenate([unknown_starts, starts[within_word]])
        piece_ids, starts = find_best_path(
            piece_ids, starts, self._lengths, len(symbols), self._rule
        )

        # Use byte fallback for unknown characters if the model supports it; otherwise collapse each run to one id.
        is_unknown = piece_ids == self._unknown_id
        n_bytes = np.diff(char_offsets)[starts]
        continues_run = np.roll(is_unknown, 1) & ~np.isin(starts, word_bounds)
        n_ids = np.where(
            is_unknown, n_bytes if self._spells_bytes else ~continues_run, 1
        )
        ids = np.repeat(piece_ids, n_ids).astype(np.int32)
        if self._spells_bytes:
            fallback_bytes = data[
                concat_ranges(char_offsets[starts[is_unknown]], n_bytes[is_unknown])
            ]
            ids[ids == self._unknown_id] = self._byte_ids[fallback_bytes]
        return pack_lists(
            ids, sizes_to_offsets(n_ids)[np.searchsorted(starts, word_bounds)]
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        offsets = list_offsets(id_lists)
        vocab_size = len(self._lengths)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        is_control = self._is_control[ids]
        # A control id interrupts a multi-byte character, so invalidate any continuation byte directly after it.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        ids[after_control[np.isin(ids[after_control], self._byte_ids[0x80:0xC0])]] = (
            self._byte_ids[0xFF]
        )
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        data, piece_offsets = unpack_strings(self._surfaces.take(ids))
        texts = pack_strings(data, piece_offsets[offsets]).view(pa.large_binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
            )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split normalised bytes at text boundaries and before each run of space markers."""
    first, second, third = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(data == first)
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == second) & (data[marker_offsets + 2] == third)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + len(SPACE_MARKER.encode())] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
