"""Test the license scanner's filtered join against brute-force scoring of every block."""

import math
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from polltide.llm.license_notices import TEMPLATES
from polltide.llm.licenses import NoticeIndex, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support.results import collect_rows, collect_tuples


def brute_force(text: list[str], template: list[str], percent: int) -> list[tuple]:
    """Return (start, end, containment) for the highest-containment block in each group of overlapping matches."""
    template_bigrams = set(pairwise(template))
    bigrams = list(pairwise(text))
    block_size = math.ceil(1.25 * (len(template) - 1))
    groups = []
    for start, bigram in enumerate(bigrams):
        shared = {
            bigram: pos
            for pos, bigram in enumerate(bigrams[start : start + block_size], start)
            if bigram in template_bigrams
        }
        if bigram in template_bigrams and 100 * len(shared) >= percent * len(
            template_bigrams
        ):
            if not groups or start >= groups[-1][-1][1]:
                groups.append([])
            groups[-1].append(
                (start, max(shared.values()) + 2, len(shared) / len(template_bigrams))
            )
    return [max(group, key=lambda block: block[2]) for group in groups]


@pytest.mark.parametrize("percent", [20, 60, 80, 100])
def test_scan_matches_brute_force_for_any_token_order(percent):
    rng = Random(percent)
    templates = [words(rng, size, 9) for size in (1, 2, 3, 6, 12, 12, 40)]

    def make_text() -> list[str]:
        notices = (
            apply_random_edits(rng, rng.choice(templates[3:]), rng.randrange(4))
            for _ in range(rng.randrange(4))
        )
        return [
            word
            for notice in notices
            for word in words(rng, rng.randrange(20), 12) + notice
        ]

    texts = [make_text() for _ in range(150)]
    index = NoticeIndex(
        [(str(i), " ".join(template)) for i, template in enumerate(templates)],
        [],
        percent,
    )
    ranks = np.random.default_rng(percent).permutation(index.n_tokens)
    actual = index.scan(pa.array(map(" ".join, texts)), ranks)["matches"].to_pylist()
    assert any(actual)
    for text, matches in zip(texts, actual):
        expected = [
            (str(i), *block)
            for i, template in enumerate(templates)
            for block in brute_force(text, template, percent)
        ]
        assert sorted(tuple(match.values()) for match in matches) == expected


def test_locates_reflowed_and_reworded_notice(documents):
    # Synthetic source file header.
    header = """# Redistribution and use in source and binary forms, with or
                # without modification, are ALLOWED provided that the following conditions are met: MIT-License"""
    (row,) = collect_rows(scan_licenses(documents([(1, "filler " * 50_000 + header)])))
    assert row["matches"] == [
        {"label": "bsd", "start": 50_000, "end": 50_021, "containment": 18 / 20}
    ]
    assert row["mentions"] == [{"label": "mit", "start": 50_021}]


def test_each_default_notice_matches_only_its_own_label(documents):
    actual = collect_tuples(
        scan_licenses(documents(enumerate(text for _, text in TEMPLATES))),
        "doc_id",
        "matches.label",
    )
    assert [labels for _, labels in actual] == [[label] for label, _ in TEMPLATES]


def test_no_matches_in_edge_case_rows_or_across_row_boundaries(documents):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "mit", "license all rights", "reserved"]),
        (50, "a"),
        (50, "a"),
        (None, "b"),
    ]
    docs_df = with_conflicting_columns(documents(rows).coalesce(1))
    assert collect_tuples(scan_licenses(docs_df), "doc_id", "mentions", "matches") == [
        (doc_id, [], []) for doc_id, _ in rows
    ]


def test_handles_empty_inputs_and_notice_lists(documents):
    assert scan_licenses(documents([])).collect() == []
    assert collect_tuples(scan_licenses(documents([(1, None)]))) == [(1, 0, [], [])]
    for notices in ([], [("none", "")]):
        assert collect_tuples(
            scan_licenses(documents([(1, "mit license")]), notices, notices)
        ) == [(1, 2, [], [])]
