"""Tests for query plans on large, skewed data: scan pruning, hot key splitting and result correctness."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id
from polltide.core.joins import join_lookup, filter_by_keys
from polltide.core.numbering import number_rows
from polltide.core.partitioning import cluster_by_keys
from polltide.core.scratch import materialise
from polltide.operators import draws
from polltide.operators.sheet import select_race_rows
from polltide.sources.sampler import SamplerDump
from polltide.sources.workbook import Workbook
from tests.support.cluster import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    get_executed_plan,
    many_partitions,
    session_settings,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half the rows have key 0."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "xxhash64(id) AS x"
    )


def test_lookup_join_splits_hot_key_when_joining_to_own_aggregate(
    spark, lopsided, capsys
):
    with many_partitions(spark), session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        key_counts_df = lopsided.groupBy("key").count()
        assert "skew=true" not in get_executed_plan(
            lopsided.join(key_counts_df, "key"), capsys
        )
        assert "skew=true" in get_executed_plan(
            join_lookup(lopsided, key_counts_df, ["key"]), capsys
        )


def test_number_rows_distributes_hot_key_across_tasks(spark, lopsided):
    def add_partition_id(df):
        return df.withColumn("task", spark_partition_id())

    with many_partitions(spark):
        numbered_df = number_rows(lopsided, ["key"], ["x"], "place", add_partition_id)
        partition_sizes = [
            row["count"] for row in numbered_df.groupBy("task").count().collect()
        ]
        assert numbered_df.filter("key = 0").agg(
            F.max("place"), count_distinct("place")
        ).first() == (30_000, 30_000)
    assert max(partition_sizes) < 15_000


def test_clustering_colocates_rows_by_key_but_splits_hot_key(spark, lopsided):
    with many_partitions(spark):
        clustered_df = cluster_by_keys(lopsided, "key").withColumn(
            "task", spark_partition_id()
        )
        partitions_per_key = dict(
            clustered_df.groupBy("key").agg(count_distinct("task")).collect()
        )
    assert partitions_per_key.pop(0) >= 3
    assert max(partitions_per_key.values()) <= 2


def test_sheet_scan_prunes_free_text_columns_and_pushes_down_filters(
    spark, sample_dir, capsys
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            select_race_rows(Workbook.read(spark, sample_dir).only_races([1])), capsys
        )
    (scan,) = (line for line in plan.splitlines() if "poll_sheet.parquet" in line)
    assert "EqualTo(sheet,Nacional)" in scan and "IsNotNull(poll_id)" in scan
    assert "notes" not in scan and "source_url" not in scan


def test_key_filter_is_pushed_down_to_scan(spark, capsys):
    df = materialise(spark.range(1000))
    keys_df = spark.range(0, 1000, 7)
    assert filter_by_keys(df, keys_df).count() == keys_df.count()
    assert filter_by_keys(df, keys_df.limit(0)).isEmpty()
    plan = get_executed_plan(filter_by_keys(df, spark.range(7, 8)), capsys)
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,7)" in plan


@pytest.mark.parametrize(
    "step", [draws.compute_node_means, draws.count_wins, draws.get_sampled_options]
)
def test_full_draw_arrays_are_not_sorted_or_shuffled(step, spark, sample_dir, capsys):
    dump = SamplerDump.read(spark, sample_dir)
    step(dump, materialise(draws.decode_nodes(dump.runs))).explain("formatted")
    operators = [
        text for text in capsys.readouterr().out.split("\n\n") if "thetas#" in text
    ]
    operator_types = {text.split()[1] for text in operators}
    assert "Scan" in operator_types and operator_types <= {
        "Scan",
        "Filter",
        "Project",
        "BroadcastHashJoin",
        "Generate",
    }
    assert ("Generate" in operator_types) == (step is draws.compute_node_means)
