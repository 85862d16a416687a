"""Test that queries expressible in SQL return exactly the same rows as their reference SQL."""

import pytest

from polltide.llm import queries, statements
from tests.support.results import ExpectedResults, assert_same_rows, only, collect_rows

SQL_BY_QUERY = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION,
    queries.url_verdicts: statements.URL_VERDICTS,
    queries.jaccard_classes: statements.JACCARD_CLASSES,
    queries.substring_dedup: statements.SUBSTRING_DEDUP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_rows(
        collect_rows(query(spark, corpus_dir)),
        ExpectedResults(corpus_dir).query(SQL_BY_QUERY[query]),
    )


def test_license_scan_returns_superset_of_exact_mentions(spark, corpus_dir):
    rows = collect_rows(queries.license_scan(spark, corpus_dir))
    mentions = ExpectedResults(corpus_dir).query(statements.LICENSE_MENTIONS)
    assert_same_rows(only(rows, *mentions[0]), mentions)
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in rows
    )
    assert all(
        (row["score"] >= 0.8) if row["labels"] else (row["score"] == 0) for row in rows
    )
    assert any(row["labels"] != row["base_labels"] for row in rows)
