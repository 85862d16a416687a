"""Test the five-stage pipeline end to end on a corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from polltide.llm import queries
from polltide.llm.pieces import decode_documents
from tests.llm.samples import with_conflicting_columns
from tests.support.results import ExpectedResults, collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts: list[str | None], items: list[str]) -> str:
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def passages(corpus_dir) -> list[str]:
    """Return synthetic 60-word passages with disjoint vocabularies."""
    sql = "SELECT DISTINCT unnest(regexp_extract_all(text, '[a-z]+')) AS word FROM documents ORDER BY hash(word)"
    vocabulary = [row["word"] for row in ExpectedResults(corpus_dir).query(sql)]
    return [" ".join(vocabulary[start : start + 60]) for start in range(0, 360, 60)]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, passages):
    first, second, third, fourth, contaminated, clean = passages
    texts = [
        f"{first}\n{second}",
        "1234 5678",
        None,
        f"{first} {second} more",
        f"{second} {third}",
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*texts, f"{fourth} {contaminated}", clean], [contaminated]
    )
    encoded_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_tuples(df, "doc_id")] for df in stage_dfs
    ]
    assert ids_by_stage == [[0, 3, 4, 5, 6], [0, 4, 5, 6], [0, 4, 5, 6], [0, 4, 6]]
    assert all(
        df.dtypes == queries.read_corpus_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs
    )
    assert collect_tuples(stage_dfs[-1], "doc_id", "n_chars") == [
        (0, len(texts[0])),
        (4, len(third)),
        (6, len(clean)),
    ]
    decoded_df = decode_documents(
        encoded_df, queries.tokenizer_path(queries.PIECE_MODEL)
    )
    assert collect_tuples(decoded_df) == [(0, texts[0]), (4, third), (6, clean)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
