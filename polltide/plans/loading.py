"""Input loaders shared by several jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from polltide.core.scratch import materialise
from polltide.model.inputs import ModelInput, build_model_input
from polltide.operators.polls import from_long, prepare_polls
from polltide.sources.capture import Capture
from polltide.sources.store import Store
from polltide.sources.workbook import Workbook


def read_polls(spark: SparkSession, data_dir: str, clean_dir: str | None) -> DataFrame:
    """Return one row per prepared poll, read from ``clean_dir`` if given, otherwise built from the raw workbook."""
    if clean_dir:
        return from_long(Store(spark, clean_dir).read("polls_clean"))
    return prepare_polls(Workbook.read(spark, data_dir))


def load_polls(spark: SparkSession, data_dir: str, clean_dir: str | None) -> DataFrame:
    """Materialise the result of :func:`read_polls`, for steps that read the polls more than once."""
    return materialise(read_polls(spark, data_dir, clean_dir))


def load_model_input(
    spark: SparkSession, data_dir: str, as_of: date, clean_dir: str | None
) -> ModelInput:
    """Build the model input for every race, with the report date as the horizon."""
    return build_model_input(load_polls(spark, data_dir, clean_dir), as_of)


def read_capture(spark: SparkSession, data_dir: str, jdbc_url: str | None) -> Capture:
    """Read the capture tables from the database at ``jdbc_url`` if given, otherwise from their extracts."""
    return (
        Capture.read_jdbc(spark, jdbc_url, {})
        if jdbc_url
        else Capture.read(spark, data_dir)
    )
