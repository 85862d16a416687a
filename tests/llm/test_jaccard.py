"""Test the signature-tree similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from polltide.core import joins
from polltide.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from polltide.llm.kernels import signature_tree
from polltide.llm.kernels.ragged import sizes_to_offsets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support.cluster import many_partitions
from tests.support.results import collect_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    doc_words = (text or "").encode().lower().split()
    return {
        tuple(doc_words[start : start + width])
        for start in range(max(len(doc_words) - width + 1, 1))
    } - {()}


def cluster_labels(sets: list[set], percent: int) -> list[int]:
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force(texts: list[str | None], width: int, percent: int) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    return list(zip(range(len(sets)), map(len, sets), cluster_labels(sets, percent)))


def make_near_duplicates(rng: Random) -> list[str]:
    """Generate chains and dense clusters of near-duplicates above and below any threshold, many sharing a footer."""
    footer, texts = words(rng, 30), []
    for size, n_copies in [(3, 4), (12, 20), (60, 70), (60, 3), (150, 25), (400, 6)]:
        variants = [words(rng, size) + footer * rng.randrange(2)]
        for _ in range(n_copies):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice([variants[0], variants[-1]]) + ["end"],
                    rng.randrange(4),
                )
            )
        texts += variants
    texts += [words(rng, rng.randrange(20)) + footer for _ in range(30)]
    return rng.sample([" ".join(text) for text in texts], len(texts))


@pytest.mark.parametrize("tree_bits", [2**25, 1])
@pytest.mark.parametrize("percent", [30, 70, 85, 100])
def test_tree_traversal_is_exact_despite_bit_collisions(
    monkeypatch, tree_bits, percent
):
    monkeypatch.setattr(signature_tree, "_MAX_TREE_BITS", tree_bits)
    sets = [
        set(map(hash, shingles(text, 3)))
        for text in make_near_duplicates(Random(percent))
    ]
    tokens = np.concatenate([sorted(hashes) for hashes in sets])
    offsets = sizes_to_offsets(np.array([*map(len, sets)]))
    assert list(
        signature_tree.merge_similar_sets(
            tokens, offsets, np.arange(len(sets)), percent
        )
    ) == cluster_labels(sets, percent)


@pytest.mark.parametrize(
    ("width", "percent", "tile_volume"), [(4, 85, 2**19), (5, 80, 2000), (2, 90, 300)]
)
def test_clusters_match_brute_force_for_any_tile_size(
    documents, width, percent, tile_volume
):
    texts = make_near_duplicates(Random(width))
    actual_df = cluster_near_duplicates(
        documents(enumerate(texts)), width, percent, tile_volume
    )
    assert collect_tuples(actual_df) == brute_force(texts, width, percent)


def test_similarity_threshold_is_inclusive(spark, documents, monkeypatch):
    first = words(Random(1), 20)
    second = words(Random(2), 20)
    texts = [" ".join(text) for text in (first, first[:17], second, second[:16])]
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
    with many_partitions(spark):
        actual = collect_tuples(
            cluster_near_duplicates(documents(enumerate(texts)), 1, 85)
        )
    assert actual == [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)]


def test_handles_edge_case_texts_and_their_duplicates(documents):
    long_text = " ".join(words(Random(0), 40_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "ÉTÉ",
        "été",
        long_text,
        f"{long_text} more",
        "la " * 5000,
        "la " * 9,
    ]
    actual_df = cluster_near_duplicates(
        with_conflicting_columns(documents(enumerate(texts)))
    )
    assert collect_tuples(actual_df) == brute_force(texts, 5, 80)


def test_deduplication_keeps_full_rows_of_lowest_id_per_cluster(documents):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (5, None),
        (None, "a"),
    ]
    docs_df = with_conflicting_columns(documents(rows))
    assert collect_tuples(drop_near_duplicates(docs_df)) == collect_tuples(
        docs_df.filter("(doc_id IN (2, 3)) IS NOT TRUE")
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_volume"), [(4, 85, 2**19), (2, 60, 3000)]
)
def test_counts_each_link_once(documents, width, percent, tile_volume):
    texts = [*make_near_duplicates(Random(width)), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    sets = [shingles(text, width) for text in texts]
    n_similar = [
        sum(100 * len(left & right) >= percent * len(left | right) for right in sets)
        for left in sets
    ]
    expected = [
        (doc_id, len(shingle_set), n - 1 if shingle_set else 0)
        for doc_id, (shingle_set, n) in enumerate(zip(sets, n_similar))
    ]
    docs_df = with_conflicting_columns(documents(enumerate(texts)))
    assert collect_tuples(count_links(docs_df, width, percent, tile_volume)) == expected


def test_counts_links_per_row(documents):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "x"),
        (2, "a b c d e"),
        (None, "a b c d"),
    ]
    assert collect_tuples(count_links(documents(rows), 1)) == [
        (1, 1, 0),
        (1, 4, 2),
        (1, 4, 2),
        (2, 5, 2),
        (None, 4, 0),
    ]


@pytest.mark.parametrize("join", [cluster_near_duplicates, count_links])
def test_empty_input_returns_no_rows(documents, join):
    assert join(documents([])).collect() == []
