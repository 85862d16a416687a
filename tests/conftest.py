"""Fixtures shared by all tests."""

import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from polltide.cli import discover_jobs
from polltide.session import build_session
from polltide.sources.schemas import SCHEMAS
from tests.support.odd_rows import make_edge_case_tables
from tests.support.results import ExpectedResults, Rows, collect_rows
from tests.support.runs import memoise_runs
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Mexico_City",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest test dataset, with edge-case rows added to each table."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_tables(data_dir, **make_edge_case_tables(seed=1))
    for table in SCHEMAS:
        shutil.copy(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table}.parquet"),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def expected(sample_dir: str) -> ExpectedResults:
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def result(
    spark: SparkSession, sample_dir: str, request: pytest.FixtureRequest
) -> Callable[[str], Rows]:
    """Return a function that collects a job's output on the sample tables, memoised so each job runs once."""
    return memoise_runs(
        request,
        list(discover_jobs()),
        lambda name: collect_rows(discover_jobs()[name](spark, sample_dir)),
    )
