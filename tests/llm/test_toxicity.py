"""Tests for toxicity scoring: block-max search versus brute force, edge cases, and held-out accuracy."""

from random import Random

import numpy as np
import pytest

from polltide.llm import queries
from polltide.llm.kernels.block_max import BlockMaxIndex, SparseRows
from polltide.llm.kernels.ragged import sizes_to_offsets
from polltide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import collect_rows, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        sizes_to_offsets(np.count_nonzero(matrix, axis=1)),
        np.nonzero(matrix)[1],
        matrix[matrix != 0],
    )


def make_text(rng: Random, n_insults: int) -> str:
    """Generate synthetic text in which words starting with 'grob' represent insults."""
    neutral_words = ["".join(rng.choices("aeilmnt", k=4)) for _ in range(60)]
    return " ".join(
        neutral_words
        + [f"grob{rng.choice(['s', 'ish', 'ling'])}" for _ in range(n_insults)]
    )


@pytest.fixture(scope="module")
def training(spark, documents) -> tuple:
    rng = Random(0)
    texts = [(doc_id, make_text(rng, 3 * (doc_id % 5 == 0))) for doc_id in range(100)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)]
    texts += [
        (100, None),
        (101, "unsure"),
        (None, "no id"),
        texts[0],
        *((doc_id, "copied") for doc_id in range(200, 300)),
    ]
    labels += [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        labels[0],
        *((doc_id, 1) for doc_id in range(200, 300)),
    ]
    return with_conflicting_columns(documents(texts)), with_conflicting_columns(
        spark.createDataFrame(labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(training) -> ToxicityModel:
    return train_toxicity_model(*training)


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_block_max_search_matches_brute_force(block_rows):
    rng = np.random.default_rng(block_rows)
    # Integer weights produce many exact ties.
    matrix = rng.integers(1, 4, (300, 25)) * (rng.random((300, 25)) < 0.1).astype(float)
    top_k = BlockMaxIndex(to_sparse_rows(matrix), 25, block_rows).search(
        to_sparse_rows(matrix), 6, excluded=np.arange(300)
    )
    scores = matrix @ matrix.T * (1 - np.eye(300))
    ranked = np.argsort(-scores, axis=1, kind="stable")[:, :6]
    expected = [
        (query, row, scores[query, row])
        for query in range(300)
        for row in ranked[query]
        if scores[query, row]
    ]
    assert list(zip(*top_k.matches())) == expected


def test_detects_unseen_insult_variants_with_evidence(documents, model):
    docs_df = documents([(1, f"{make_text(Random(1), 0)} GROBBERY, grobbed")])
    (row,) = collect_rows(score_toxicity(docs_df, model))
    cosines = [example["cosine"] for example in row["evidence"]]
    assert (
        row["score"] > 0.9
        and len(cosines) == 15
        and cosines == sorted(cosines, reverse=True)
    )
    assert all(
        example["toxic"] == 1 and example["doc_id"] % 5 == 0
        for example in row["evidence"]
    )


def test_edge_cases_and_heavily_duplicated_example_score_low(documents, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "tame " * 100_000]),
        (50, "copied"),
        (50, "copied"),
        (None, "no id"),
    ]
    actual = collect_tuples(
        score_toxicity(with_conflicting_columns(documents(rows)), model)
    )
    assert [
        (doc_id, 0 < score < 0.05, evidence) for doc_id, score, evidence in actual
    ] == [(doc_id, True, []) for doc_id, _ in rows]


def test_training_respects_max_examples(training):
    assert 0 < len(train_toxicity_model(*training, max_examples=30).doc_ids) <= 30


def test_handles_empty_tables(spark, documents, model):
    empty_model = train_toxicity_model(
        documents([]), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_tuples(score_toxicity(documents([(1, "grobs")]), empty_model)) == [
        (1, 0, [])
    ]
    assert score_toxicity(documents([]), model).collect() == []


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, corpus_dir):
    data_dir = corpus_dir.replace("sf0.01", "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = collect_tuples(
        scored_df.join(queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "score",
    )
    toxic, scores = np.array(rows).T
    assert (
        np.mean(toxic[scores >= 0.5]) > 0.9
        and np.mean(scores[toxic == 1] >= 0.5) > 0.85
    )
    assert scores.mean() == pytest.approx(toxic.mean(), abs=0.02)
