"""Queries that run the corpus operators with production settings on full tables in an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from polltide.llm.batches import sanitise_text
from polltide.llm.decontamination import find_contamination
from polltide.llm.jaccard import cluster_near_duplicates
from polltide.llm.language import identify_languages, train_language_model
from polltide.llm.licenses import scan_licenses
from polltide.llm.neighbours import build_index
from polltide.llm.pieces import encode_documents
from polltide.llm.substrings import cut_repeated_spans
from polltide.llm.token_counts import count_tokens
from polltide.llm.toxicity import score_toxicity, train_toxicity_model
from polltide.llm.url_filter import ALLOW, BLOCK, classify_urls

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), drops_blanks=True
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether decoding restores its text."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, returning each document's removed word count and a hash of its remaining words."""
    deduplicated_df = cut_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), width=20
    )
    normalised_text = trim(
        regexp_replace(sanitise_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest example. A fifth of the labels are held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = _fold(5) == 0
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        get("evidence", 0).doc_id.alias("nearest_example"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document names or quotes. Score 1 for a mention, else the highest containment, else 0."""
    mention_starts = col("mentions.start")
    mention_labels = col("mentions.label")
    score = when(size("mentions") > 0, 1.0).otherwise(
        coalesce(array_max("matches.containment"), lit(0.0))
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min(mention_starts).alias("first_word"),
        array_max(mention_starts).alias("last_word"),
        _listed(mention_labels).alias("base_labels"),
        _listed(concat(mention_labels, "matches.label")).alias("labels"),
        score.alias("score"),
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _listed(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")
