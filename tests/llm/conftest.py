"""Fixtures for the corpus operators."""

import os
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(3)
