"""Helpers for reproducing and inspecting large-scale query plans on small test data."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession

from polltide.core import scratch

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def many_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable automatic broadcast joins and partition coalescing so that groups span multiple tasks."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(spark, settings)


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def record_working_table_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that captures the executed plan of each working table written after this call."""
    plans = []
    original_write = scratch._write_and_read

    def explain_and_write(df: DataFrame, *args) -> DataFrame:
        df.collect()
        with redirect_stdout(StringIO()) as plan_buffer:
            df.explain()
        plans.append(plan_buffer.getvalue())
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write_and_read", explain_and_write)
    return plans
