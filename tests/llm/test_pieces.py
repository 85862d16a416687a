"""Test suffix-array encoding against the sentencepiece library, and the encode/decode round trip."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from polltide.llm import queries
from polltide.llm.kernels.suffix_array import find_occurrences
from polltide.llm.pieces import PieceCodec, decode_documents, encode_documents
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import ExpectedResults, collect_tuples


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def make_texts_from_pieces(processor: SentencePieceProcessor, count: int) -> list[str]:
    """Concatenate random pieces into synthetic texts that have many possible segmentations."""
    rng = Random(0)
    limits = rng.choices([400, 2000, len(processor)], k=count)
    return [
        "".join(processor.id_to_piece(rng.choices(range(259, limit), k=12))).replace(
            "▁", " "
        )
        for limit in limits
    ]


@pytest.mark.parametrize("n_symbols", [2, 5, 60_000])
def test_suffix_array_finds_all_occurrences(n_symbols):
    rng = np.random.default_rng(n_symbols)
    text = np.tile(rng.integers(0, n_symbols + 1, 150), 3)
    spans = zip(rng.integers(0, 400, 300), rng.integers(1, 20, 300))
    patterns = sorted(
        {tuple(np.maximum(text[start : start + length], 1)) for start, length in spans}
    )
    padded_patterns = np.array(
        [np.pad(pattern, (0, 20 - len(pattern))) for pattern in patterns]
    )
    expected = [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if tuple(text[start : start + len(pattern)]) == pattern
    ]
    assert sorted(zip(*find_occurrences(text, padded_patterns))) == expected


def test_bpe_ids_match_sentencepiece(model_file, library):
    repetitive_texts = [
        f"a{unit * count}b"
        for unit in (" ", "-", "=", "a", "ab", "\n", ". ")
        for count in (*range(40), 700)
    ]
    texts = make_texts_from_pieces(library, 4000) + repetitive_texts
    assert PieceCodec(Path(model_file).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_unigram_segmentation_scores_match_sentencepiece(model_file):
    # Repeating a field in a serialised protobuf overrides it. These bytes select a unigram model with no dummy prefix,
    # since the whitespace piece's huge penalty would mask all other scores in sentencepiece's float32 arithmetic.
    model = Path(model_file).read_bytes() + b"\x12\x02\x18\x01" + b"\x1a\x02\x18\x00"
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        f"the{''.join(text.split())}"
        for text in make_texts_from_pieces(processor, 1000)
    ]
    actual = PieceCodec(model).encode(pa.array(texts)).to_pylist()
    expected = processor.encode(texts)
    assert processor.decode(actual) == texts
    assert [sum(processor.get_score(ids)) for ids in actual] == [
        sum(processor.get_score(ids)) for ids in expected
    ]


def test_round_trips_edge_case_rows(documents, model_file, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "many words " * 20_000),
        (51, "twice"),
        (51, "twice"),
        (None, "no id"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents([*rows, (-1, "a▁b")])), model_file
    )
    expected = [(doc_id, library.encode(text or ""), True) for doc_id, text in rows]
    assert collect_tuples(encoded_df, "doc_id", "ids", "round_trip") == [
        (-1, library.encode("a▁b"), False),
        *expected,
    ]
    assert collect_tuples(decode_documents(encoded_df, model_file)) == [
        (-1, "a b"),
        *((doc_id, text or "") for doc_id, text in rows),
    ]


def test_decodes_arbitrary_id_lists(spark, model_file, library):
    rng = Random(1)
    valid_id_lists = [
        rng.choices([0, 1, 2, 35, 132, 153, 200, 229, 259, 264, 28705], k=i % 7)
        for i in range(300)
    ]
    rows = [*enumerate([*valid_id_lists, None, [None, -5, 10**6]])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_file
    )
    expected = [
        *(library.decode(ids) if ids else "" for ids in valid_id_lists),
        "",
        library.decode([0, 0, 0]),
    ]
    assert collect_tuples(decoded_df) == [*enumerate(expected)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_text_returns_no_ids(documents, model_file, rows):
    assert collect_tuples(encode_documents(documents(rows), model_file)) == [
        (1, [], 0, True)
    ] * len(rows)


def test_query_encodes_every_document(spark, corpus_dir, library):
    docs = ExpectedResults(corpus_dir).query(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    expected = [(doc["doc_id"], library.encode(doc["text"]), True) for doc in docs]
    assert (
        collect_tuples(
            queries.piece_encoding(spark, corpus_dir), "doc_id", "ids", "round_trip"
        )
        == expected
    )
