"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a session, the previous stage's documents, and the input table directory. All stages but the
last preserve the input columns. See each operator's docstring for how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from polltide.core.scratch import resolve_output_folder, scratch_scope
from polltide.llm.decontamination import drop_contaminated
from polltide.llm.jaccard import drop_near_duplicates
from polltide.llm.language import filter_by_language_score, train_language_model
from polltide.llm.pieces import encode_documents
from polltide.llm.queries import PIECE_MODEL, read_corpus_table, tokenizer_path
from polltide.llm.substrings import deduplicate_substrings
from polltide.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't identified as any of the corpus's labelled languages."""
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of every passage of 50 words or more, and recompute ``n_chars`` if present."""
    deduped_df = deduplicate_substrings(docs, width=50)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), width=10
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    return encode_documents(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to a new folder named after the stage, under ``output_dir`` or a
    scratch folder, and then read back. A stage's scratch tables are deleted as soon as its output is written.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="folder of the tables documents and benchmark")
    parser.add_argument(
        "output_dir", help="folder in which each stage gets a new subfolder"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
