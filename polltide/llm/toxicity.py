"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine search in a block-max inverted index.

Abuse is typically a few words in hundreds, so a search over the full vocabulary would match on topic instead.
Features are therefore limited to terms associated with the toxic label. A term is a whole word or a prefix, which
lets inflected forms match. All other words share one out-of-vocabulary (OOV) feature, so a vector also captures
the density of toxic terms. Neighbours cast a distance-weighted vote, which is calibrated to a probability by a
logistic curve fitted to the training examples' leave-one-out votes.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, pmod, xxhash64

from polltide.core.joins import broadcast_if_small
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
from polltide.llm.kernels.block_max import BlockMaxIndex, SparseRows
from polltide.llm.kernels.ragged import (
    pack_lists,
    pack_records,
    offsets_to_row_indices,
    unpack_lists,
)
from polltide.llm.kernels.top_k import TopK
from polltide.llm.kernels.words import lookup_indices, split_alphabetic

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
N_NEIGHBOURS = 15

_STEM_LENGTHS = range(3, 9)
# Minimum likelihood-ratio statistic for selecting a term (p = 0.0001).
_MIN_EVIDENCE = 15.1
# A neighbour's weight is 1 at cosine distance 0 and about 0.5 at this distance.
_HALF_DISTANCE = 0.1
# Smoothing weight of a non-toxic pseudo-neighbour, so that a few distant examples can't dominate the vote.
_DOUBT = 0.5
_FIELDS = (
    "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
)


@dataclass(frozen=True)
class Vectoriser:
    """TF-IDF vectoriser holding the selected terms, strongest first, and IDF weights with a final OOV entry."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return a unit TF-IDF vector per text, or an empty vector if it contains no selected term."""
        return self.weigh(_count_terms(texts, self.terms))

    def weigh(self, counts: SparseRows) -> SparseRows:
        """Convert term counts to L2-normalised vectors of (1 + log count) * idf."""
        rows = offsets_to_row_indices(counts.offsets)
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        return counts._replace(
            weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN classifier holding the indexed examples, sorted by doc_id, and the calibration intercept and slope."""

    vectoriser: Vectoriser
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    n_neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def votes(self, neighbours: TopK) -> np.ndarray:
        """Return the fraction of each text's neighbours that are toxic, weighted by inverse distance."""
        rows, example_indices, cosines = neighbours.matches()
        weights = cosines / (1 + (1 - cosines) / _HALF_DISTANCE)
        toxic_weights = np.bincount(
            rows, weights * self.toxic[example_indices], len(neighbours.ids)
        )
        return toxic_weights / (
            np.bincount(rows, weights, len(neighbours.ids)) + _DOUBT
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's toxicity score and nearest training examples."""
        neighbours = self.index.search(
            self.vectoriser.vectors(texts), self.n_neighbours
        )
        rows, example_indices, cosines = neighbours.matches()
        evidence = pack_records(
            rows,
            len(texts),
            doc_id=self.doc_ids[example_indices],
            toxic=self.toxic[example_indices],
            cosine=cosines,
        )
        return {
            "score": _logistic(self.curve[0] + self.curve[1] * self.votes(neighbours)),
            "evidence": evidence,
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_neighbours: int = N_NEIGHBOURS,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Samples up to ``max_examples`` documents by a hash of doc_id and selects up to ``max_terms`` terms. These limits
    bound the data collected and broadcast. Null ids and other label values are ignored. Texts are deduplicated so
    that copies can't dominate the vote, and an example is toxic if any of its labels is 1.
    """
    with scratch_scope():
        examples = materialise(_sample_examples(docs, labels, max_examples))
        terms = _select_terms(examples, max_terms)

        def extract_features(texts: pa.Array) -> Columns:
            offsets, term_ids, counts = _count_terms(texts, terms)
            return {
                "numbers": pack_lists(term_ids, offsets),
                "counts": pack_lists(counts, offsets),
            }

        features = make_batch_udf(
            extract_features, "numbers array<long>, counts array<long>"
        )("text").alias("found")
        table = (
            examples.select("doc_id", "toxic", features)
            .select("doc_id", "toxic", "found.*")
            .toArrow()
        )
    table = table.sort_by("doc_id")
    term_ids, offsets = unpack_lists(table["numbers"])
    doc_freq = np.bincount(term_ids, minlength=len(terms) + 1)[:-1]
    vectoriser = Vectoriser(
        terms, np.append(1 + np.log((len(table) + 1) / (doc_freq + 1)), 1)
    )
    vectors = vectoriser.weigh(
        SparseRows(offsets, term_ids, unpack_lists(table["counts"])[0])
    )
    index = BlockMaxIndex(vectors, len(vectoriser.idf))
    model = ToxicityModel(
        vectoriser,
        index,
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        n_neighbours,
    )
    leave_one_out_neighbours = index.search(
        vectors, n_neighbours, excluded=np.arange(len(table))
    )
    return replace(
        model,
        curve=_fit_calibration_curve(
            model.votes(leave_one_out_neighbours), model.toxic
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id, toxicity probability (``score``) and nearest examples (``evidence``).

    The score depends only on the text, which is never truncated. Distance ties are broken by doc_id. A text that is
    null, empty or has no model terms gets no evidence and the baseline score for such texts. A model with no toxic
    examples always scores 0. Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    return select_document_fields(
        docs,
        make_batch_udf(lambda texts: broadcast_model.value.predict(texts), _FIELDS)(
            sanitise_text()
        ),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    # Downsample first to keep the final sort small regardless of the number of labels.
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sampled = (
        valid_labels.filter(hash_bucket < 2 * max_examples)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = broadcast_if_small(
        materialise(sampled.orderBy(hash_bucket, "doc_id").limit(max_examples))
    )
    by_text = (
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(sampled, "doc_id")
        .groupBy("text")
    )
    return repartition_by_keys(
        by_text.agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.max("toxic").alias("toxic")
        ),
        "doc_id",
    )


def _select_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms that occur mostly in toxic examples and are overrepresented there by a likelihood-ratio test."""
    partial_counts = map_slices(
        examples, _count_term_occurrences, "term string, n long, n_toxic long"
    )
    terms = materialise(
        partial_counts.groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
        )
    )
    totals = (
        terms.filter(col("term").endswith(" "))
        .agg(F.sum("n"), F.sum("n_toxic"))
        .first()
    )
    n_total, n_toxic_total = (float(total or 0) for total in totals)
    n, n_toxic = col("n"), col("n_toxic")
    alt_log_likelihood = _log_likelihood(n_toxic, n) + _log_likelihood(
        n_toxic_total - n_toxic, n_total - n
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(lit(n_toxic_total), lit(n_total))
    )
    significant = terms.filter(
        (2 * n_toxic > n)
        & (n_toxic * n_total > n * n_toxic_total)
        & (g_statistic >= _MIN_EVIDENCE)
    )
    return (
        significant.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _log_likelihood(n_toxic: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n`` labels at their observed toxic rate."""
    toxic_term, clean_term, total_term = (
        count * log(greatest(count, lit(1))) for count in (n_toxic, n - n_toxic, n)
    )
    return toxic_term + clean_term - total_term


def _count_term_occurrences(examples: pa.RecordBatch) -> Columns:
    """Count the words matching each term, overall and in toxic examples. Each word counts once per text."""
    words = split_alphabetic(examples["text"])
    rows, word_codes, _ = _count_pairs(words.texts, words.codes)
    terms, word_indices = _extract_terms(words.vocabulary)
    terms = terms.dictionary_encode()

    def count_by_term(codes: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(codes, minlength=len(words.vocabulary))
        return np.bincount(terms.indices.to_numpy(), word_counts[word_indices]).astype(
            np.int64
        )

    is_toxic = examples["toxic"].to_numpy()[rows] == 1
    return {
        "term": terms.dictionary,
        "n": count_by_term(word_codes),
        "n_toxic": count_by_term(word_codes[is_toxic]),
    }


def _extract_terms(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms (whole words with a trailing space, and prefixes) and each term's source word index."""
    vocabulary = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    terms = [pc.binary_join_element_wise(vocabulary, "", " ")]
    word_indices = [np.arange(len(vocabulary))]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        terms.append(
            pc.utf8_slice_codeunits(vocabulary.take(word_indices[-1]), 0, length)
        )
    return pa.concat_arrays(terms), np.concatenate(word_indices)


def _count_terms(texts: pa.Array, selected_terms: pa.Array) -> SparseRows:
    """Count terms per text, mapping each word to its highest-ranked term or else to the final OOV index."""
    words = split_alphabetic(texts)
    terms, word_indices = _extract_terms(words.vocabulary)
    term_ids = lookup_indices(terms, selected_terms)
    best_term_ids = np.full(len(words.vocabulary), len(selected_terms))
    np.minimum.at(best_term_ids, word_indices[term_ids >= 0], term_ids[term_ids >= 0])
    rows, columns, counts = _count_pairs(words.texts, best_term_ids[words.codes])
    has_term = np.isin(rows, rows[columns < len(selected_terms)])
    return SparseRows(
        np.searchsorted(rows[has_term], np.arange(len(texts) + 1)),
        columns[has_term],
        counts[has_term],
    )


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(rows << 32 | columns, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _fit_calibration_curve(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of labels on votes, using Platt's smoothed targets to keep the fit finite."""
    n_toxic = int(labels.sum())
    if not n_toxic:
        return -np.inf, 0.0
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design = np.column_stack([np.ones(len(votes)), votes])
    # The curvature is at most 1/4, so every step improves the fit (Böhning and Lindsay, 1988).
    step_matrix = 4 * np.linalg.pinv(design)
    coefficients = np.zeros(2)
    while (
        np.abs(
            design
            @ (step := step_matrix @ (targets - _logistic(design @ coefficients)))
        ).max()
        > 1e-5
    ):
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
