"""Data quality checks on the raw sheets and the prepared polls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from polltide.core.scratch import materialise
from polltide.operators import quality, sheet_profile
from polltide.operators.audit import find_duplicate_entries
from polltide.operators.polls import POLL_NO_KEY, to_long
from polltide.operators.sheet import select_race_rows, parse_sheet
from polltide.plans.loading import read_polls
from polltide.settings import AS_OF
from polltide.sources.store import Table, publish
from polltide.sources.tables import read_table
from polltide.sources.workbook import Workbook


def poll_totals_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clean_dir: str | None = None
) -> DataFrame:
    """Sum each poll's shares, and publish polls that don't total 100 as proposals for the deny list."""
    totals = materialise(
        quality.compute_poll_totals(read_polls(spark, data_dir, clean_dir))
    )
    publish(
        spark,
        output_dir,
        deny_proposals=Table(quality.deny_proposals(totals), POLL_NO_KEY),
    )
    return totals


def option_row_counts(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Count the prepared polls that include each option, per race, most frequent first."""
    return quality.count_polls_by_option(read_polls(spark, data_dir, clean_dir))


def unmapped_options(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Find options that are not covered by the grouping rules or have no colour."""
    return quality.find_unmapped_options(
        read_polls(spark, data_dir, clean_dir), read_table(spark, data_dir, "races")
    )


def missingness_profile(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Count the nulls per column in each race's prepared polls."""
    return quality.count_nulls(
        to_long(read_polls(spark, data_dir, clean_dir)), "race_id"
    )


def future_dates_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None
) -> DataFrame:
    """Find prepared polls with a fieldwork or publication date after the report date."""
    return quality.find_future_dates(read_polls(spark, data_dir, clean_dir), as_of)


def field_days_ranking(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Rank each race's polls by fieldwork length, to help detect mistyped dates."""
    return quality.rank_by_fieldwork_length(read_polls(spark, data_dir, clean_dir))


def field_days_histogram(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Compute the distribution of fieldwork lengths in each race."""
    return quality.count_fieldwork_lengths(read_polls(spark, data_dir, clean_dir))


def polls_by_start_date(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Count each race's polls per start date, to help choose a cutoff."""
    return quality.count_polls_by_start_date(read_polls(spark, data_dir, clean_dir))


def mode_quality_counts(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Count each race's polls by survey mode and quality."""
    return quality.count_by_survey_mode(read_polls(spark, data_dir, clean_dir))


def duplicate_poll_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls with duplicate options or multiple publication dates."""
    return find_duplicate_entries(select_race_rows(Workbook.read(spark, data_dir)))


def poll_id_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's poll IDs, and flag those reused across fieldwork periods."""
    return sheet_profile.build_poll_id_inventory(_read_typed_sheet(spark, data_dir))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in the sheets' numeric columns that fail to parse, with their counts."""
    return sheet_profile.find_unparseable_cells(
        read_table(spark, data_dir, "poll_sheet")
    )


def poll_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct poll and house counts per sheet and month, with totals, for a coverage dashboard."""
    return sheet_profile.compute_monthly_coverage(_read_typed_sheet(spark, data_dir))


def republished_poll_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group poll IDs that are duplicate entries of the same poll, to propose deny rules."""
    return sheet_profile.group_republished_polls(_read_typed_sheet(spark, data_dir))


def _read_typed_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sheet(read_table(spark, data_dir, "poll_sheet"))
