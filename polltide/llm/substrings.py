"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

1. Tasks hash every window. Duplicates within a batch are flagged map-side, so a passage that is common across
   the corpus emits only one hash per batch and does not create a hot key.
2. Spark shuffles the windows by hash and counts the earlier documents that contain each hash.
3. Each document's duplicate windows are merged into maximal spans, which are removed from its text.

Windows are identified by a 64-bit hash within a bucket chosen by an independent hash. With a million windows per
shuffle partition, the collision rate is below one window in 10**13.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, rank, size, struct, transform, when

from polltide.core.binding import pushdown_barrier
from polltide.core.joins import broadcast_if_small
from polltide.llm.batches import Columns, make_batch_udf, sanitise_text
from polltide.llm.buckets import bucketed_entries
from polltide.llm.kernels.ragged import (
    list_offsets,
    run_start_mask,
    pack_strings,
    concat_ranges,
    offsets_to_row_indices,
    unpack_strings,
)
from polltide.llm.kernels.words import rolling_hashes, split_on_whitespace
from polltide.llm.shuffles import materialise_with_shuffle_cleanup
from polltide.llm.spans import merge_spans, spans_or_empty, count_covered_words

WINDOW_WORDS = 50


def find_repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains duplicate passages.

    A window of ``width`` words is a duplicate if the same sequence occurs in a document with a smaller id, or
    starts earlier in the same document. Words are split on ASCII whitespace and compared without normalisation.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    # Sort so that a retried task produces the same batches and sends every window to the same bucket.
    texts = texts.sortWithinPartitions("doc_id", "text")
    windows = bucketed_entries(
        texts,
        partial(_hash_windows, width=width),
        "hash long, doc_id long, start int",
        counters=("doc_id", "start"),
    )
    n_earlier = rank().over(Window.partitionBy("hash", "bucket").orderBy("doc_id")) - 1
    duplicates_df = windows.withColumn("n_earlier", n_earlier).filter(
        "hash IS NULL OR n_earlier > 0"
    )
    return merge_spans(
        duplicates_df.select("doc_id", "start", (col("start") + width).alias("end"))
    )


def cut_repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated spans from each row, returning doc_id, ``text``, the original n_words, n_removed and spans.

    Whitespace is preserved unless it follows a removed word. Rows with a null id, or with text that is null, empty
    or shorter than a window, are unchanged. Rows with the same id count as one document: neither precedes the
    other, and word positions removed from any of them are removed from all. Empty input returns no rows.
    """
    n_removed = count_covered_words(col("spans")).alias("n_removed")
    deduplicated_df = _with_deduplicated_text(docs.select("doc_id", "text"), width)
    return deduplicated_df.select("row.doc_id", "text", "n_words", n_removed, "spans")


def deduplicate_substrings(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate text like ``cut_repeated_spans``, keeping all columns and dropping documents that lose every word."""
    deduplicated_df = _with_deduplicated_text(docs, width)
    remaining_df = deduplicated_df.filter(
        (col("n_words") == 0) | (count_covered_words(col("spans")) < col("n_words"))
    )
    return remaining_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(docs: DataFrame, width: int) -> DataFrame:
    """Return each input ``row`` as a struct, along with its deduplicated text, n_words and spans."""
    spans_df = broadcast_if_small(
        materialise_with_shuffle_cleanup(find_repeated_spans(docs, width)),
        size("spans"),
    )
    remove_spans_udf = make_batch_udf(_remove_spans, "text string, n_words long")
    joined_df = docs.select(struct("*").alias("row")).join(
        spans_df, col("row.doc_id") == col("doc_id"), "left"
    )
    joined_df = joined_df.withColumn("spans", spans_or_empty("spans"))
    joined_df = joined_df.withColumn(
        "cut", pushdown_barrier(remove_spans_udf(sanitise_text("row.text"), "spans"))
    )
    n_words = col("cut.n_words")
    clipped_spans = transform(
        F.filter("spans", lambda span: span.start < n_words),
        lambda span: span.withField("end", least(span.end, n_words.cast("int"))),
    )
    text = when(col("row.text").isNotNull(), col("cut.text"))
    return joined_df.select(
        "row", text.alias("text"), n_words, clipped_spans.alias("spans")
    )


def _hash_windows(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, Columns]:
    """Hash the word windows of a batch sorted by id and text, skipping duplicate rows.

    Windows already seen in the batch get a null hash. From each run of these, only the first, the last and every
    ``width``-th window are emitted, since they cover the same words as the full run.
    """
    batch = batch.filter(
        run_start_mask(
            batch["doc_id"].to_numpy(),
            batch["text"].dictionary_encode().indices.to_numpy(),
        )
    )
    words = split_on_whitespace(batch["text"])
    n_windows = np.maximum(words.counts - width + 1, 0)
    positions = concat_ranges(words.offsets[:-1], n_windows)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_windows)
    starts = positions - np.repeat(words.offsets[:-1], n_windows)
    hashes, bucket_keys = (
        rolling_hashes(word_hashes[words.codes], positions, width)
        for word_hashes in words.hashes()
    )

    first_indices = _first_occurrences(hashes)
    is_duplicate = (doc_ids != doc_ids[first_indices]) | (
        starts != starts[first_indices]
    )
    # Known duplicates need not be co-located with matching windows, so distribute them by document instead.
    bucket_keys[is_duplicate] = doc_ids[is_duplicate] * 0x2545F4914F6CDD1D
    emit_mask = np.ones(len(starts), bool)
    inside_run = (
        is_duplicate[:-2] & is_duplicate[1:-1] & is_duplicate[2:] & (starts[2:] > 0)
    )
    emit_mask[1:-1] = ~inside_run | (starts[1:-1] % width == 0)
    return bucket_keys[emit_mask], {
        "hash": pa.array(hashes[emit_mask], mask=is_duplicate[emit_mask]),
        "doc_id": doc_ids[emit_mask],
        "start": starts[emit_mask].astype(np.int32),
    }


def _first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.minimum.reduceat(order, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return first_indices


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    data, offsets = unpack_strings(texts)
    words = split_on_whitespace(texts)
    row_indices = offsets_to_row_indices(list_offsets(spans))
    flat_spans = spans.flatten()
    word_byte_offsets = np.append(words.first_bytes, len(data))

    def get_byte_offsets(field: str) -> np.ndarray:
        word_indices = words.offsets[row_indices] + np.minimum(
            flat_spans.field(field).to_numpy(), words.counts[row_indices]
        )
        return np.minimum(word_byte_offsets[word_indices], offsets[row_indices + 1])

    starts = get_byte_offsets("start")
    removed_indices = concat_ranges(starts, get_byte_offsets("end") - starts)
    remaining_texts = pack_strings(
        np.delete(data, removed_indices),
        offsets - np.searchsorted(removed_indices, offsets),
    )
    return {"text": remaining_texts, "n_words": words.counts}
