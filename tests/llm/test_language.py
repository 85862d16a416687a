"""Test language identification: backoff on a hand-built model, edge cases, and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from polltide.llm import queries
from polltide.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import collect_rows, collect_tuples

SCHEMA = "doc_id long, text string, lang string"

# Synthetic training data.
LABELLED = [
    (1, "The cat is sleeping and the dog is barking", "en"),
    (2, "Die Katze schläft und die Zeitung liegt", "de"),
    (3, "Кошка спит и собака лает", "ru"),
    (3, "Кошка спит и собака лает", "ru"),
    (4, "unlabelled words", None),
    (5, None, "xx"),
    (None, "1234", "yy"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        with_conflicting_columns(spark.createDataFrame(LABELLED, SCHEMA))
    )


def test_scores_word_at_first_matching_backoff_level():
    levels = [{"ab": (-1, -3)}, {"c": (-1, -2)}, {" a": (-9, -1), "ab": (-5, -1)}]
    features = [pa.array(list(level)) for level in levels]
    frequencies = [[*level.values()] for level in levels]
    toy_model = LanguageModel(
        ["one", "two"], features, [np.array(rows, float).T for rows in frequencies]
    )
    actual = toy_model.predict(pa.array(["AB", "abc", "c", "ab, abc", "z", "7"]))
    margins = [2, (8 + 4) / 2, 1, (6 - 2) / math.sqrt(2), 0]
    assert list(actual["lang_pred"]) == ["one", "two", "one", "two", "one", "und"]
    assert actual["score"] == pytest.approx(
        [*(1 / (1 + math.exp(-margin)) for margin in margins), 0]
    )


def test_training_computes_relative_frequencies(model):
    assert model.languages == ["de", "en", "ru"]
    feature_idx = model.features[0].to_pylist().index("the")
    assert np.exp(model.log_frequencies[0][:, feature_idx]) == pytest.approx(
        [1e-7, 2 / 9, 1e-7], rel=1e-5
    )


def test_unseen_words_back_off_to_character_ngrams(documents, model):
    docs_df = documents(enumerate(["keeping", "Leitung", "собачка"]))
    assert collect_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    ) == [(0, "en"), (1, "de"), (2, "ru")]


def test_only_texts_without_letters_are_undetermined(documents, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "\u0301", "the cat " * 50_000]),
        (50, "die"),
        (50, "die"),
        (None, "is"),
    ]
    actual = collect_tuples(
        identify_languages(with_conflicting_columns(documents(rows)), model)
    )
    assert [(doc_id, lang == "und") for doc_id, lang, _ in actual] == [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert all(0 <= score <= 1 for *_, score in actual)


def test_language_filter_preserves_all_columns(documents, model):
    docs_df = with_conflicting_columns(
        documents(enumerate(["the cat", "漢字", "123", None]))
    )
    assert collect_rows(filter_by_language_score(docs_df, model)) == collect_rows(
        docs_df.filter("doc_id = 0")
    )


def test_handles_empty_training_set_and_empty_input(spark, documents, model):
    empty_model = train_language_model(spark.createDataFrame([], SCHEMA))
    docs_df = documents([(1, "words"), (2, "123")])
    assert collect_tuples(identify_languages(docs_df, empty_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_tuples(filter_by_language_score(docs_df, empty_model)) == [
        (1, "words")
    ]
    assert identify_languages(documents([]), model).collect() == []


def test_small_model_trained_on_small_sample_is_accurate(spark, corpus_dir):
    docs_df = queries.read_corpus_table(spark, corpus_dir, "documents")
    small_model = train_language_model(docs_df, docs_per_language=10, max_cells=2000)
    assert sum(frequencies.size for frequencies in small_model.log_frequencies) == 2000
    assert (
        identify_languages(docs_df, small_model)
        .join(docs_df, "doc_id")
        .filter("lang = lang_pred")
        .count()
        > 0.97 * docs_df.count()
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    docs_df = queries.read_corpus_table(spark, corpus_dir, "documents")
    held_out_df = queries.language_id(spark, corpus_dir).filter("held_out")
    pairs = collect_tuples(held_out_df.join(docs_df, "doc_id"), "lang", "lang_pred")
    assert len(pairs) == pytest.approx(docs_df.count() / 4, rel=0.2)
    assert np.mean([lang == predicted for lang, predicted in pairs]) > 0.98
