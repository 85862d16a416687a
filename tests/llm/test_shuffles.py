"""Test that shuffle files are deleted as soon as the intermediate table is materialised."""

import time

from pyspark.sql import SparkSession

from polltide.llm.shuffles import (
    _SHUFFLE_CLEANUP_CONF,
    materialise_with_shuffle_cleanup,
)


def list_shuffle_files(spark: SparkSession) -> set[str]:
    files = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return {path for path in files.mkString("\n").splitlines() if "/shuffle_" in path}


def test_deletes_shuffle_files_and_preserves_data(spark):
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    df = materialise_with_shuffle_cleanup(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert sorted(row.id for row in df.collect()) == list(range(1000))
    assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == conf_before
