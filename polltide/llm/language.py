"""Word-based language identification with backoff to progressively shorter character n-grams.

The method is from Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known n-grams, using the longest n-gram length with a match. Each text is assigned
the language with the highest total score over its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from polltide.core.partitioning import repartition_by_keys
from polltide.core.scratch import materialise, scratch_scope
from polltide.llm.batches import (
    Columns,
    make_batch_udf,
    broadcast_object,
    map_slices,
    select_document_fields,
    sanitise_text,
)
from polltide.llm.kernels.ragged import (
    character_offsets,
    sizes_to_offsets,
    pack_strings,
    concat_ranges,
    unpack_strings,
)
from polltide.llm.kernels.words import lookup_indices, split_alphabetic

UNDETERMINED = "und"

DOCS_PER_LANGUAGE = 5_000
MAX_NGRAM_LENGTH = 5
MIN_SCORE = 0.5

# The model is broadcast, so cap its size (features x languages) by keeping only the most frequent features.
MAX_MODEL_CELLS = 1_000_000
MAX_LANGUAGES = 500

# Smoothing frequency for a feature that was observed only in other languages.
_UNSEEN_FREQUENCY = 1e-7
_WORD_LEVEL = 0


@dataclass(frozen=True)
class LanguageModel:
    """Features and their per-language log frequencies. Level 0 holds words and level n holds character n-grams."""

    languages: list[str]
    features: list[pa.Array]
    log_frequencies: list[np.ndarray]

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language and confidence score for each text."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return {
                "lang_pred": np.repeat(labels, len(texts)),
                "score": np.zeros(len(texts)),
            }
        words = split_alphabetic(texts)
        totals = np.array(
            [
                words.sum_by_text(scores)
                for scores in self._word_scores(words.vocabulary)
            ]
        )
        # Words aren't independent evidence, so the log odds grow only with the square root of the word count.
        odds = np.exp(
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.counts, 1))
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": labels[np.where(has_letter, totals.argmax(axis=0), -1)],
            "score": np.where(has_letter, 1 / odds.sum(axis=0), 0.0),
        }

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a (languages, words) score matrix. A word with no known features scores 0 in every language."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for level in (_WORD_LEVEL, *range(len(self.features) - 1, 0, -1)):
            if not len(unscored):
                break
            features, word_indices = _extract_features(words.take(unscored), level)
            feature_indices = lookup_indices(features, self.features[level])
            feature_indices, word_indices = (
                feature_indices[feature_indices >= 0],
                word_indices[feature_indices >= 0],
            )
            n_known = np.bincount(word_indices, minlength=len(unscored))
            for lang_scores, log_frequencies in zip(
                scores, self.log_frequencies[level]
            ):
                totals = np.bincount(
                    word_indices, log_frequencies[feature_indices], len(unscored)
                )
                lang_scores[unscored] = totals / np.maximum(n_known, 1)
            unscored = unscored[n_known == 0]
        return scores


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    max_cells: int = MAX_MODEL_CELLS,
) -> LanguageModel:
    """Train a model on the ``text`` of documents with a non-null ``lang``.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many by hashing doc_id.
    Word and n-gram counting runs in Spark; only the final model is collected. Languages whose texts contain no
    words are skipped, and the model is empty if no language remains.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "doc_id", col("lang").cast("string"), "text"
    )
    doc_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    labels = [label for label, _ in doc_counts]
    lang_id_col = array_position(lit(labels).cast("array<string>"), col("lang")) - 1
    n_docs = get(
        lit([count for _, count in doc_counts]).cast("array<long>"),
        lang_id_col.cast("int"),
    )
    sample = labelled.filter(pmod(xxhash64("doc_id"), n_docs) < docs_per_language)

    with scratch_scope():
        counts = materialise(
            _count_features(
                sample.select(
                    lang_id_col.alias("language"), sanitise_text().alias("text")
                )
            )
        )
        totals = {
            (level, lang_id): n
            for level, lang_id, n in counts.groupBy("level", "language")
            .sum("n")
            .collect()
        }
        lang_ids = sorted({lang_id for _, lang_id in totals})
        if not lang_ids:
            return LanguageModel([], [], [])
        table = _select_top_features(
            counts, totals, lang_ids, max_cells // len(lang_ids)
        ).toArrow()
    levels = [
        table.filter(pc.field("level") == level)
        for level in range(MAX_NGRAM_LENGTH + 1)
    ]
    return LanguageModel(
        [labels[lang_id] for lang_id in lang_ids],
        [level["feature"].combine_chunks() for level in levels],
        [
            np.log([level[str(lang_id)].to_numpy() for lang_id in lang_ids]).astype(
                np.float32
            )
            for level in levels
        ],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and a confidence ``score`` from 0 to 1 for each row.

    Predictions use the full text and no other column. Texts that are null or have no letters get ``und`` with score
    0, as do all texts if the model is empty. Ties are broken alphabetically by language. Duplicate rows and null
    ids are preserved, and empty input returns no rows.
    """
    return select_document_fields(docs, _predict_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``min_score`` in one of the model's languages, with all columns.

    If the model is empty, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitise_text().rlike(r"\p{L}"))
    score = _predict_language(docs, model).score
    return docs.filter((score > 0) & (score >= min_score))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = broadcast_object(docs.sparkSession, model)
    return make_batch_udf(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )(sanitise_text())


def _count_features(sample: DataFrame) -> DataFrame:
    """Return partial counts ``n`` by level, feature and language, extracting n-grams once per distinct word."""
    word_counts = map_slices(sample, _count_words, "language long, text string, n long")
    word_counts = (
        repartition_by_keys(word_counts, "text")
        .groupBy("language", "text")
        .agg(F.sum("n").alias("n"))
    )
    return map_slices(
        word_counts,
        _count_features_by_level,
        "level int, feature string, language long, n long",
        slice_size=2**18,
    )


def _select_top_features(
    counts: DataFrame, totals: dict, lang_ids: list[int], n_features: int
) -> DataFrame:
    """Return the most frequent features: level, feature and one relative frequency column named by each language id."""

    def relative_frequency(lang_id: int) -> Column:
        total = get(
            lit(
                [
                    float(totals.get((level, lang_id), 1))
                    for level in range(MAX_NGRAM_LENGTH + 1)
                ]
            ),
            "level",
        )
        n = F.sum(when(col("language") == lang_id, col("n")))
        return greatest(n / total, lit(_UNSEEN_FREQUENCY)).alias(str(lang_id))

    features = counts.groupBy("level", "feature").agg(
        *map(relative_frequency, lang_ids)
    )
    max_frequency = array_max(array(*map(str, lang_ids)))
    return features.orderBy(max_frequency.desc(), "level", "feature").limit(n_features)


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = split_alphabetic(batch["text"])
    keys = (
        words.codes.astype(np.int64) * MAX_LANGUAGES
        + batch["language"].to_numpy()[words.texts]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return {
        "language": keys % MAX_LANGUAGES,
        "text": words.vocabulary.take(keys // MAX_LANGUAGES),
        "n": counts,
    }


def _count_features_by_level(words: pa.RecordBatch) -> Columns:
    def count_level(level: int) -> pa.Table:
        features, word_indices = _extract_features(words["text"], level)
        occurrences = pa.table(
            words.select(["language", "n"]).take(word_indices)
        ).append_column("feature", features)
        sums = occurrences.group_by(
            ["feature", "language"], use_threads=False
        ).aggregate([("n", "sum")])
        return sums.rename_columns({"n_sum": "n"}).append_column(
            "level", pa.array(np.full(len(sums), level))
        )

    counts = pa.concat_tables(map(count_level, range(MAX_NGRAM_LENGTH + 1)))
    return {name: counts[name].combine_chunks() for name in counts.column_names}


def _extract_features(words: pa.Array, level: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features at ``level`` and their source word indices. For n-grams, both word ends are space-padded."""
    if level == _WORD_LEVEL:
        return words.cast(pa.large_string()), np.arange(len(words))
    data, offsets = unpack_strings(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = character_offsets(data)
    word_bounds = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(word_bounds) - level + 1, 0)
    starts = concat_ranges(word_bounds[:-1], ngram_counts)
    sizes = char_offsets[starts + level] - char_offsets[starts]
    ngrams = pack_strings(
        data[concat_ranges(char_offsets[starts], sizes)], sizes_to_offsets(sizes)
    )
    return ngrams, np.repeat(np.arange(len(words)), ngram_counts)
