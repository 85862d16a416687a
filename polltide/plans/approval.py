"""Approval ratings of the national and local leaders."""

from pyspark.sql import DataFrame, SparkSession

from polltide.operators import approval
from polltide.plans.loading import read_polls
from polltide.sources.store import Table, publish
from polltide.sources.tables import read_table, read_tables


def approval_leaders_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each territory's approval sheet as one labelled chart series per leader."""
    series = approval.leader_series(read_table(spark, data_dir, "approval_sheet"))
    return publish(
        spark, output_dir, series=Table(series, ["sheet", "leader", "survey_date"])
    ).read("series")


def approval_single_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the national leader's approval as one ordered, labelled chart series per territory."""
    series = approval.national_series(read_table(spark, data_dir, "approval_sheet"))
    return publish(spark, output_dir, series=Table(series, ["sheet", "point_no"])).read(
        "series"
    )


def approval_at_poll_date(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Join each poll's lead to the national leader's approval in the same territory as of the poll date."""
    races, ratings = read_tables(spark, data_dir, "races", "approval_sheet")
    return approval.join_leads_with_approval(
        read_polls(spark, data_dir, clean_dir), races, ratings
    )
