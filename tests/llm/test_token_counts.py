"""Test that chunked tokenisation produces exactly the same tokens as encoding the whole text."""

from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from polltide.llm import queries
from polltide.llm.token_counts import ChunkedEncoder, count_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import ExpectedResults, collect_tuples

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic fragments that naive chunking would tokenise differently.
FRAGMENTS = [
    "the",
    "unbelievably",
    " ",
    "   ",
    "\n\n",
    "'s",
    "'",
    "'ll",
    "2024",
    "!!!",
    "<|endoftext|>",
    "<|",
    "İ",
    "Σ",
    "e\u0301",
    "\u0301" * 9,
    "漢字",
    "👩‍👧",
    "\u1100\u1161\u11a8",
    "a" * 150,
    " " * 120,
]


def whole(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (50, 8), (200, 64)])
def test_chunked_encoding_matches_whole_text_encoding(name, chunk, overlap):
    rng = Random(chunk)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(25)]
    encoder = ChunkedEncoder(
        Path(queries.tokenizer_path(name)).read_text(encoding="utf-8"), chunk, overlap
    )
    chunked_ids = [list(encoder.spliced_ids(text)) for text in texts]
    assert [sum(chunks, []) for chunks in chunked_ids] == whole(name, texts)
    assert max(map(len, chunked_ids)) > 1


@pytest.mark.parametrize(("name", "drops_blanks"), [*zip(TOKENIZERS, (True, False))])
def test_counts_tokens_for_each_edge_case_row(documents, name, drops_blanks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "many words " * 20_000),
        (51, "twice"),
        (51, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(rows))
    counts_df = count_tokens(
        docs_df,
        queries.tokenizer_path(name),
        chunk_chars=1000,
        drops_blanks=drops_blanks,
    )
    ids_by_doc = whole(name, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, ids_by_doc)
    ]
    assert collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_invalid_utf8_counts_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    counts_df = count_tokens(docs_df, queries.tokenizer_path(TOKENIZERS[0]))
    assert collect_tuples(counts_df, "n_bytes", "n_tokens") == [
        (5, len(whole(TOKENIZERS[0], ["a\ufffdb"])[0]))
    ]


def test_empty_input_returns_no_rows(documents):
    assert (
        count_tokens(documents([]), queries.tokenizer_path(TOKENIZERS[0])).collect()
        == []
    )


def test_query_counts_tokens_for_every_document(spark, corpus_dir):
    docs = ExpectedResults(corpus_dir).query(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    ids_by_doc = whole(queries.WORD_TOKENIZER, [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], len(token_ids), len(token_ids) > 2048)
        for doc, token_ids in zip(docs, ids_by_doc)
    ]
    assert (
        collect_tuples(
            queries.token_counts(spark, corpus_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )
