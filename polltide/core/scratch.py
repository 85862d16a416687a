"""Scratch tables for intermediate results, stored in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from polltide.core.files import TemporaryFolder
from polltide.core.partitioning import is_local_mode

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder shared by all executors, deleted when the active scratch scope or the application exits."""
    return _create_temp_folder(spark).location


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder for a dry run."""
    return output_dir or create_scratch_folder(spark)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they don't accumulate in long-running streams."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialise(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back using ``spark`` or the DataFrame's own session.

    This truncates the lineage and survives executor loss. Unlike ``DataFrame.checkpoint``, it allows column
    pruning in later steps and gives Spark an accurate size for broadcast decisions.
    """
    spark = spark or frame.sparkSession
    return _write_and_read(frame, spark, create_scratch_folder(spark))


class IterationTable:
    """A scratch table for iterative algorithms that retains only its latest version."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialise the next version, which may depend on the previous one, and then delete the previous one."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            frame.sparkSession
        )
        latest_df = _write_and_read(frame, frame.sparkSession, self._folder.location)
        if previous_folder:
            previous_folder.remove()
        return latest_df


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_read(frame: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    frame.write.mode("append").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="polltide-"))
    return sc.getCheckpointDir()
