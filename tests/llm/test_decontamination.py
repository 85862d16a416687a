"""Test the prefix-filtered join against a brute-force comparison of every window at every position."""

import re
from random import Random

import pytest

from polltide.core import joins
from polltide.llm.decontamination import find_contamination, drop_contaminated
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support.cluster import many_partitions
from tests.support.results import collect_rows, collect_tuples

SCHEMA = "item_id long, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    docs: list[tuple], items: list[tuple], width: int, percent: int
) -> list[tuple]:
    windows = [
        (item_id, item_words[start : start + width])
        for item_id, item_words in ((item_id, split(text)) for item_id, text in items)
        for start in range(max(len(item_words) - width + 1, 1) if item_words else 0)
    ]
    rows = []
    for doc_id, text in docs:
        doc_words, hit_positions, item_ids = split(text), set(), set()
        for item_id, window in windows:
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(doc_words) - len(window) + 1):
                n_matches = sum(
                    doc_words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if 100 * n_matches >= percent * len(offsets):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        rows.append(
            (doc_id, len(doc_words), len(hit_positions), sorted(item_ids - {None}))
        )
    return rows


@pytest.mark.parametrize(
    ("percent", "limit"), [(100, 10**6), (100, 0), (60, 10**6), (30, 0)]
)
def test_finds_all_occurrences_with_and_without_broadcast(
    spark, documents, monkeypatch, percent, limit
):
    rng = Random(percent + limit)
    passages = [words(rng, size, 25) for size in (1, 2, 3, 4, 9, 10, 11, 25, 25)]
    items = [*enumerate(map(" ".join, passages))]
    texts = [
        [
            *words(rng, rng.randrange(9), 25),
            *apply_random_edits(rng, rng.choice(passages[2:]), rng.randrange(3)),
        ]
        * 2
        for _ in range(40)
    ]
    docs = [*enumerate(", ".join(text).upper() for text in texts)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", limit)
    with many_partitions(spark):
        actual = collect_tuples(
            find_contamination(
                documents(docs), spark.createDataFrame(items, SCHEMA), 10, percent
            ),
            *COLUMNS
        )
    assert actual == brute_force(docs, items, 10, percent)


def test_handles_edge_case_rows_in_both_inputs(spark, documents):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "la " * 9000 + "two words"),
        (51, "one"),
        (51, "one"),
        (None, "no id, ÉTÉ"),
    ]
    items = [
        (1, None),
        (2, "!"),
        (3, "One"),
        (3, "One"),
        (4, "one"),
        (None, "two words"),
        (5, "no id"),
        (6, "été"),
    ]
    input_dfs = [
        with_conflicting_columns(df)
        for df in (documents(docs), spark.createDataFrame(items, SCHEMA))
    ]
    assert collect_tuples(find_contamination(*input_dfs), *COLUMNS) == brute_force(
        docs, items, 10, 100
    )
    assert collect_tuples(drop_contaminated(*input_dfs)) == collect_tuples(
        input_dfs[0].filter("doc_id NOT IN (4, 5, 50, 51)")
    )


def test_merges_hits_into_spans(spark, documents):
    benchmark_df = spark.createDataFrame([(7, "a b c d e"), (8, "c")], SCHEMA)
    (row,) = collect_rows(
        find_contamination(
            documents([(1, "x a b c d y z c b c d e")]), benchmark_df, width=4
        )
    )
    assert row["spans"] == [{"start": 1, "end": 5}, {"start": 7, "end": 12}]


def test_handles_empty_inputs(spark, documents):
    assert collect_tuples(
        find_contamination(documents([(1, "a")]), spark.createDataFrame([], SCHEMA))
    ) == [(1, 1, [], 0, [])]
    assert (
        find_contamination(
            documents([]), spark.createDataFrame([(1, "a")], SCHEMA)
        ).collect()
        == []
    )
