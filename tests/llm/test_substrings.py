"""Test hash-based substring deduplication against a brute-force set of previously seen windows."""

from random import Random

import pyarrow as pa
import pytest

from polltide.core import joins
from polltide.llm.substrings import (
    _hash_windows,
    cut_repeated_spans,
    deduplicate_substrings,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support.cluster import get_executed_plan, many_partitions
from tests.support.results import collect_rows, collect_tuples


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        doc_words, removed = (text or "").encode().split(), set()
        for start in range(len(doc_words) - width + 1):
            window = tuple(doc_words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results.append(
            (
                doc_id,
                len(doc_words),
                len(removed),
                [word for i, word in enumerate(doc_words) if i not in removed],
            )
        )
    return results


def summarise_result(result_df) -> list[tuple]:
    rows = collect_tuples(result_df, "doc_id", "n_words", "n_removed", "text")
    return [(*fields, (text or "").encode().split()) for *fields, text in rows]


@pytest.mark.parametrize(("width", "limit"), [(1, 10**6), (4, 0), (20, 10**6)])
def test_removes_later_occurrences_regardless_of_row_order(
    spark, documents, monkeypatch, width, limit
):
    rng = Random(width)
    passages = [words(rng, 60, vocab_size) for vocab_size in (1, 2, 5, 1000, 1000)]
    texts = [
        words(rng, rng.randrange(30)) + apply_random_edits(rng, rng.choice(passages), 3)
        for _ in range(60)
    ]
    rows = [*zip(rng.sample(range(-(2**62), 2**62, 2**40), 60), map(" ".join, texts))]
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", limit)
    with many_partitions(spark):
        assert summarise_result(
            cut_repeated_spans(documents(rows), width)
        ) == brute_force(rows, width)


def test_spans_are_maximal_and_whitespace_is_preserved(documents):
    docs_df = documents([(1, "a b c d"), (2, " x\ta b c b c d\ny\n\nz a b c ")])
    (row,) = collect_rows(cut_repeated_spans(docs_df, 3).filter("doc_id = 2"))
    assert row["spans"] == [{"start": 1, "end": 7}, {"start": 9, "end": 12}]
    assert row["text"] == " x\ty\n\nz "


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_large_positions_and_ids_are_not_truncated(documents, n_tasks):
    rng = Random(n_tasks)
    passage = words(rng, 23)
    prefix_lengths = {
        -65_537: 0,
        -1: 250,
        255: 65_530,
        65_536: 0,
        2**40 + 32_768: 70_001,
    }
    rows = [
        (doc_id, " ".join(words(rng, n_words) + passage))
        for doc_id, n_words in prefix_lengths.items()
    ]
    assert summarise_result(
        cut_repeated_spans(documents(rows).coalesce(n_tasks), 5)
    ) == brute_force(rows, 5)


def test_handles_edge_case_texts_and_their_duplicates(documents):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "la " * 100_000,
                " ".join(words(Random(0), 30_000) * 2),
            ]
        )
    ]
    assert summarise_result(
        cut_repeated_spans(with_conflicting_columns(documents(rows)), 2)
    ) == brute_force(rows, 2)


def test_deduplication_preserves_columns_and_drops_emptied_documents(documents):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "c d a b"),
        (3, "e"),
        (4, None),
        (5, " "),
        (None, "a b"),
    ]
    expected_rows = [
        (1, "a b"),
        (1, "a b"),
        (3, "c d "),
        (3, "e"),
        (4, None),
        (5, " "),
        (None, "a b"),
    ]
    actual_df = deduplicate_substrings(with_conflicting_columns(documents(rows)), 2)
    expected_df = with_conflicting_columns(documents(expected_rows))
    assert (actual_df.columns, collect_tuples(actual_df)) == (
        expected_df.columns,
        collect_tuples(expected_df),
    )


def test_duplicate_rows_do_not_increase_shuffle_size(documents):
    rows = [(1, "a b c"), (2, "x a b c y x a"), (2, "z z")]
    batches = (
        pa.record_batch([*map(list, zip(*sorted(rows * n)))], names=["doc_id", "text"])
        for n in (1, 500)
    )
    without_duplicates, with_duplicates = (
        _hash_windows(batch, 2)[0] for batch in batches
    )
    assert list(with_duplicates) == list(without_duplicates)
    baseline = summarise_result(cut_repeated_spans(documents(rows), 2))
    assert sorted(
        summarise_result(cut_repeated_spans(documents(rows * 500), 2))
    ) == sorted(baseline * 500)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_text_is_unchanged(documents, rows):
    assert collect_tuples(cut_repeated_spans(documents(rows))) == [
        (1, None, 0, 0, [])
    ] * len(rows)


def test_deduplication_evaluates_udf_only_once(documents, capsys):
    assert (
        get_executed_plan(
            deduplicate_substrings(documents([(1, "a a")]), 1), capsys
        ).count("ArrowEvalPython")
        == 1
    )
