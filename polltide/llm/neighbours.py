"""Approximate maximum inner product search using stable random projections, kd-trees and chi-square early stopping.

The search is from Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean
Space with a Tiny Index" (2014). Vectors are first mapped onto a sphere with one extra dimension, as in Neyshabur and
Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search" (2015), so closer means a larger inner product.

Under m Gaussian projections, a pair's squared distance is multiplied by a chi-square variable with m degrees of
freedom. Each query scans its projected neighbours in expanding rings and scores them on the original vectors. It
stops once any vector closer than its k-th best match would have been found with the required confidence.

Spark hash-partitions the vectors into shards and the queries into blocks, both of bounded size. Each task searches
one shard's tree for one block, and a window function selects each query's top k across all shards.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from polltide.core.partitioning import repartition_by_keys
from polltide.core.scratch import materialise
from polltide.llm.kernels.kd_tree import KdTree, split_into_leaves
from polltide.llm.kernels.ragged import pack_lists, unpack_lists
from polltide.llm.kernels.top_k import TopK

N_PROJECTIONS = 12
CONFIDENCE = 0.95

# Number of vector components per shard and per query block. Together they bound a task's memory usage.
SHARD_VALUES = 2**20
BLOCK_VALUES = 2**18

_LEAF_ROWS = 256
_FIRST_RING, _RING_GROWTH = 0.3, 3.0  # in squared projected distance
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProjectionIndex:
    """A DataFrame of kd-tree leaves containing all valid vectors, plus the parameters needed to search it."""

    leaves: DataFrame
    n_shards: int
    n_projections: int
    seed: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = CONFIDENCE,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as query_id, rank (starting at 1), vec_id and score.

        ``queries`` must have vec_id and embedding columns. A query never matches its own id. The score is the exact
        inner product in double precision; ties go to the smaller vec_id. Each true neighbour is found with a
        probability of at least ``confidence``. Invalid queries are dropped by the same rules as in ``build_index``,
        and queries that share an id are deduplicated by keeping the lexicographically largest vector.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and the confidence between 0 and 1")
        queries = materialise(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        n_blocks = _count_partitions(queries, block_values)
        trees = self.leaves.withColumn("block", _explode_partition_ids(n_blocks))
        blocks = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
            "shard", _explode_partition_ids(self.n_shards)
        )
        search = partial(
            _search_shard,
            k=k,
            confidence=confidence,
            n_projections=self.n_projections,
            seed=self.seed,
        )
        trees, blocks = (
            repartition_by_keys(df, "shard", "block").groupBy("shard", "block")
            for df in (trees, blocks)
        )
        candidates = trees.cogroup(blocks).applyInArrow(
            lambda leaves, block: search(leaves, block),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def build_index(
    embeddings: DataFrame,
    n_projections: int = N_PROJECTIONS,
    shard_values: int = SHARD_VALUES,
    seed: int = 0,
) -> ProjectionIndex:
    """Build an index over all of ``embeddings`` (vec_id, embedding). No training or sampling is needed.

    Rows with a null id are dropped, as are vectors that are null, all zeros or have a null or non-finite component.
    Shorter vectors are treated as zero-padded. Duplicate rows are indexed once, and an empty index returns no matches.
    """
    vectors = _filter_valid_vectors(embeddings)
    n_shards = _count_partitions(vectors, shard_values)
    # Deduplicate first to avoid skew, since identical rows all hash to the same shard.
    sharded = vectors.distinct().withColumn("shard", _hash_partition_id(n_shards))
    leaves = (
        repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_leaves(shard, n_projections, seed),
            "shard int, leaf long, vec_ids array<long>, vectors array<double>, projections array<double>",
        )
    )
    return ProjectionIndex(materialise(leaves), n_shards, n_projections, seed)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the quantile (inverse CDF) of the chi-square distribution with ``dof`` degrees of freedom."""
    grid = np.linspace(0, math.sqrt(dof) + 10, 20_001)
    midpoints = (grid[1:] + grid[:-1]) / 2
    # Integrate the density of the square root (chi distribution), which has no singularity for any ``dof``.
    log_density = (dof - 1) * np.log(midpoints) - midpoints**2 / 2
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.interp(probability, cumulative_mass / cumulative_mass[-1], grid[1:]) ** 2
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so the min and max are enough to check that all components are finite.
    max_abs = greatest(F.abs(array_max("vector")), F.abs(array_min("vector")))
    has_no_nulls = ~exists("vector", lambda component: component.isNull())
    return vectors.filter(
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _count_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(size("vector"))).first()[0] or 1) / values_per_partition
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _build_shard_leaves(shard: pa.Table, n_projections: int, seed: int) -> pa.Table:
    """Build the kd-tree leaves for one shard."""
    vectors = _to_matrix(shard["vector"])
    norms = _norms(vectors)
    augmented = np.column_stack(
        [np.sqrt(1 - (norms / norms.max()) ** 2), vectors / norms.max()]
    )
    projections = _project(augmented, n_projections, seed)
    order, offsets = split_into_leaves(projections, _LEAF_ROWS)
    return pa.table(
        {
            "shard": shard["shard"][: len(offsets) - 1],
            "leaf": np.arange(len(offsets) - 1),
            "vec_ids": pack_lists(shard["vec_id"].to_numpy()[order], offsets),
            "vectors": pack_lists(vectors[order].ravel(), offsets * vectors.shape[1]),
            "projections": pack_lists(
                projections[order].ravel(), offsets * n_projections
            ),
        }
    )


def _search_shard(
    leaves: pa.Table,
    block: pa.Table,
    k: int,
    confidence: float,
    n_projections: int,
    seed: int,
) -> pa.Table:
    """Return the top ``k`` matches within one shard for each query in a block."""
    query_ids = block["vec_id"].to_numpy()
    top_k = TopK(len(query_ids), k)
    if len(leaves) and len(block):
        leaves = leaves.sort_by("leaf")
        vec_ids, offsets = unpack_lists(leaves["vec_ids"])
        vectors = unpack_lists(leaves["vectors"])[0].reshape(len(vec_ids), -1)
        tree = KdTree(
            unpack_lists(leaves["projections"])[0].reshape(len(vec_ids), -1), offsets
        )
        queries = _to_matrix(block["vector"], vectors.shape[1])
        query_norms = _norms(queries)
        queries = queries[:, : vectors.shape[1]]
        centres = _project(
            np.pad(queries / query_norms[:, None], ((0, 0), (1, 0))),
            n_projections,
            seed,
        )
        max_scores = query_norms * _norms(vectors).max()
        quantile = chi_square_quantile(confidence, n_projections)

        inner = np.full(len(queries), -1.0)
        outer = np.full(len(queries), _FIRST_RING)
        active = np.arange(len(queries))
        while len(active):
            for leaf, query_indices, in_ring in tree.rings(
                centres,
                inner - _ROUNDING_TOLERANCE,
                outer + _ROUNDING_TOLERANCE,
                active,
            ):
                # Use the matrix product only as a fast prefilter, since it may round identical vectors differently.
                thresholds = (
                    top_k.to_beat[query_indices]
                    - _ROUNDING_TOLERANCE * max_scores[query_indices]
                )
                is_candidate = in_ring & (
                    queries[query_indices] @ vectors[leaf].T >= thresholds[:, None]
                )
                rows, columns = np.nonzero(
                    is_candidate & (query_ids[query_indices, None] != vec_ids[leaf])
                )
                rows = query_indices[rows]
                columns = leaf.start + columns
                top_k.offer(
                    rows,
                    vec_ids[columns],
                    _inner_products(queries, rows, vectors, columns),
                )
            stop_radius = quantile * (2 - 2 * top_k.to_beat / max_scores)
            active = active[
                (outer[active] < stop_radius[active])
                & (outer[active] < tree.farthest(centres[active]))
            ]
            inner = outer
            outer = np.minimum(outer * _RING_GROWTH, stop_radius)
    matched_queries, ids, scores = top_k.matches()
    return pa.table(
        {"query_id": query_ids[matched_queries], "vec_id": ids, "score": scores}
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    values, offsets = unpack_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling to avoid overflow and underflow on extreme components."""
    scales = np.abs(vectors).max(axis=1)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


def _project(points: np.ndarray, n_projections: int, seed: int) -> np.ndarray:
    return points @ np.random.default_rng(seed).standard_normal(
        (points.shape[1], n_projections)
    )


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so identical vectors tie exactly regardless of position."""
    total = np.zeros(len(left_rows))
    for left_column, right_column in zip(left.T, right.T):
        total += left_column[left_rows] * right_column[right_rows]
    return total
