"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    last,
    lit,
    spark_partition_id,
    struct,
)

MAX_BROADCAST_VALUES = 1_000_000
_PUSHDOWN_RANGES = 32


def fits_broadcast(df: DataFrame, values_per_row: Column | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast, given ``values_per_row`` small values per row (default 1).

    This triggers a Spark job, so ``df`` should be cheap to read, such as a scratch table.
    """
    total = df.agg(
        count("*") if values_per_row is None else F.sum(values_per_row)
    ).first()[0]
    return (total or 0) <= MAX_BROADCAST_VALUES


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast` is true; larger tables use a shuffle join."""
    return broadcast(df) if fits_broadcast(df, values_per_row) else df


def can_broadcast_lookup(lookup: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and a lookup table of small values passes :func:`fits_broadcast`."""
    broadcast_disabled = lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and fits_broadcast(lookup, lit(len(lookup.columns)))


def broadcast_lookup_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if :func:`can_broadcast_lookup` is true.

    Spark estimates a filtered or projected table's size from all its files, and only learns the actual size
    after it has shuffled the fact table.
    """
    return broadcast(lookup) if can_broadcast_lookup(lookup) else lookup


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key, using null-safe equality.

    No broadcast is forced, because lookups grow with the data: Spark broadcasts one that is under its size
    threshold, and otherwise splits the skewed partitions of ``facts``. Skew join optimisation requires both
    inputs to come directly from a shuffle. A plain join to a ``groupBy(keys)`` result reuses the aggregation's
    partitioning and so stays skewed; null-safe join keys always trigger a separate shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_matches(facts: DataFrame, lookup: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows matching ``lookup`` on all of its columns."""
    flagged_keys = lookup.distinct().withColumn(flag_col, lit(True))
    return join_lookup(facts, flagged_keys, lookup.columns, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, using range predicates for file skipping.

    The first key column, which must not be null, is summarised as a fixed number of min/max ranges. These are
    pushed down to the scan, so only the relevant files are read from a table clustered by that column.
    """
    key_col = keys.columns[0]
    groups = (
        keys.select(key_col)
        .repartitionByRange(_PUSHDOWN_RANGES, key_col)
        .groupBy(spark_partition_id())
    )
    predicates = [
        col(key_col).between(lo, hi)
        for _, lo, hi in groups.agg(F.min(key_col), F.max(key_col)).collect()
    ]
    return join_lookup(
        rows.filter(reduce(or_, predicates, lit(False))),
        keys,
        keys.columns,
        "left_semi",
    )


def keep_latest(rows: DataFrame, keys: Sequence[str], version: Column) -> DataFrame:
    """Return the rows with the highest ``version`` per key. Ties are kept; rows with a null version are dropped."""
    latest_versions = rows.groupBy(*keys).agg(F.max(version).alias("_stamp"))
    return (
        join_lookup(rows, latest_versions, keys)
        .filter(version == col("_stamp"))
        .drop("_stamp")
    )


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    fact_date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Join each fact to the latest ``history`` row for its key on or before its date, or nulls if there is none.

    ``history`` must have one row per key and date. It is unioned with only the facts' distinct keys and dates,
    so the window processes at most two rows per key and calendar day, regardless of the number of facts.
    """
    value_cols = [name for name in history.columns if name not in keys]
    events = history.select(
        *keys,
        col(history_date_col).alias(fact_date_col),
        struct(*value_cols).alias("_reading"),
    )
    timeline = events.unionByName(
        facts.select(*keys, fact_date_col).distinct(), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy(*keys).orderBy(fact_date_col)
    as_of_lookup = (
        timeline.withColumn(
            "_latest", last("_reading", ignorenulls=True).over(as_of_window)
        )
        .filter(col("_reading").isNull())
        .select(*keys, fact_date_col, "_latest.*")
    )
    return join_lookup(facts, as_of_lookup, [*keys, fact_date_col], "left")
