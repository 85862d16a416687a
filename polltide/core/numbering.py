"""Distributed row numbering within groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from polltide.core.joins import broadcast_lookup_if_small, join_lookup
from polltide.core.partitioning import get_shuffle_partitions
from polltide.core.scratch import materialise


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group as ``output_col``, ordered by ``order_cols`` ascending, nulls last.

    A ``row_number`` window would sort a whole group in one task. Instead, rows are split into range partitions
    of similar size, so a large group spans many tasks. Each task numbers its own partition, and an offset table
    with one row per group and partition converts those numbers to group-wide ones. Range boundaries are sampled,
    so the partitions are materialised once before any rows are counted.

    ``pre_aggregate`` may aggregate by ``group_cols`` and ``order_cols`` before rows are numbered. Equal keys
    already share a partition, so this needs no extra shuffle. It must not join or repartition.
    """
    sort_keys = [asc_nulls_last(column) for column in (*group_cols, *order_cols)]
    if pre_aggregate:
        # Aggregation needs far more memory than the compressed size suggests, so prevent partition coalescing.
        partitioned_df = pre_aggregate(
            df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *sort_keys)
        )
    else:
        partitioned_df = df.repartitionByRange(*sort_keys)
    indexed_df = materialise(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    stats = indexed_df.groupBy(*group_cols, "_range").agg(
        F.min("_position").alias("_first"), count("*").alias("_size")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_size")
    offsets = stats.select(
        *group_cols, "_range", (rows_before - col("_first") + 1).alias("_shift")
    )
    return (
        join_lookup(
            indexed_df, broadcast_lookup_if_small(offsets), [*group_cols, "_range"]
        )
        .withColumn(output_col, col("_position") + col("_shift"))
        .drop("_range", "_position", "_shift")
    )
