"""Test projection-based nearest-neighbour search against brute force on synthetic vectors."""

import math

import numpy as np
import pytest

from polltide.llm import queries
from polltide.llm.kernels.kd_tree import KdTree, split_into_leaves
from polltide.llm.neighbours import build_index, chi_square_quantile
from tests.llm.samples import with_conflicting_columns
from tests.support.results import ExpectedResults, collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    ("level", "degrees", "value"),
    [(0.95, 1, 3.8415), (0.95, 12, 21.026), (0.5, 6, 5.3481)],
)
def test_chi_square_quantiles_match_reference_values(level, degrees, value):
    assert chi_square_quantile(level, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_ring_search_is_exact():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1001, 3))
    centres = rng.normal(size=(20, 3))
    order, offsets = split_into_leaves(points, 16)
    inner = np.full(20, 0.1)
    outer = rng.uniform(0.2, 1, 20)
    actual = np.zeros((20, 1001), bool)
    for leaf, query_indices, in_ring in KdTree(points[order], offsets).rings(
        centres, inner, outer, np.arange(20)
    ):
        actual[query_indices, leaf] = in_ring
    sq_distances = np.sum((centres[:, None] - points[order]) ** 2, axis=2)
    assert np.array_equal(
        actual, (sq_distances > inner[:, None]) & (sq_distances <= outer[:, None])
    )


@pytest.mark.parametrize("shard_values", [10**6, 10_000])
def test_meets_recall_target_with_varying_norms_and_shard_counts(spark, shard_values):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(12, 24))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 24)
    )
    vectors = dict(enumerate((clustered * rng.lognormal(0, 0.4, (1500, 1))).tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    actual_df = build_index(vectors_df, shard_values=shard_values).search(
        vectors_df.filter("vec_id % 20 = 0"), 10, block_values=700
    )
    assert (
        recall(
            collect_tuples(actual_df), brute_force(vectors, [*range(0, 1500, 20)], 10)
        )
        >= 0.9
    )


def test_breaks_ties_between_identical_vectors_by_id(spark):
    rng = np.random.default_rng(2)
    repeated_vector = rng.normal(size=9) * 3
    vectors = {
        vec_id: (repeated_vector if vec_id % 3 == 0 else rng.normal(size=9)).tolist()
        for vec_id in range(900)
    }
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    actual_df = build_index(vectors_df, shard_values=3000).search(
        vectors_df.filter("vec_id = 6"), 4
    )
    assert collect_tuples(actual_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_duplicate_rows_and_hot_keys_do_not_skew_shards(spark):
    rows = [(1, [1.0, 2.0])] * 400 + [(2, [float(x), 1.0]) for x in range(400)]
    leaves_df = build_index(
        spark.createDataFrame(rows, SCHEMA), shard_values=200
    ).leaves
    shard_sizes_df = (
        leaves_df.selectExpr("shard", "size(vec_ids) AS n").groupBy("shard").sum("n")
    )
    sizes = [size for _, size in shard_sizes_df.collect()]
    assert sum(sizes) == 401 and max(sizes) <= 100


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0, 5.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert collect_tuples(
        build_index(vectors_df, shard_values=2).search(vectors_df, 5)
    ) == [
        (1, 1, 2, 3),
        (1, 2, 3, -1),
        (2, 1, 1, 3),
        (2, 2, 3, -3),
        (3, 1, 1, -1),
        (3, 2, 2, -3),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert build_index(vectors_df).search(queries_df, 3).collect() == []


def test_query_meets_recall_target(spark, corpus_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in ExpectedResults(corpus_dir).query("FROM embeddings")
    }
    expected = brute_force(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
    assert (
        recall(collect_tuples(queries.nearest_neighbours(spark, corpus_dir)), expected)
        >= 0.9
    )
