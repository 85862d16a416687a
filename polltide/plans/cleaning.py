"""Jobs that clean each race's polls and audit the intermediate steps."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from polltide.core.concurrency import run_concurrently
from polltide.operators import audit
from polltide.operators.options import get_harmonised_spellings
from polltide.operators.points import build_chart_points
from polltide.operators.polls import (
    POLL_NO_KEY,
    assess_polls,
    identify_polls,
    filter_valid_polls,
    prepare_polls,
    to_long,
)
from polltide.operators.race_settings import find_setting_issues
from polltide.operators.sheet import RACE_ROW_COLUMNS, select_race_rows
from polltide.operators.spelling import get_known_names, suggest_aliases
from polltide.plans.loading import read_polls
from polltide.settings import AS_OF, PARTY_KIND, PREVIOUS_REPORT
from polltide.sources.store import Table, publish
from polltide.sources.tables import read_table
from polltide.sources.workbook import Workbook


def polls_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned polls used by every check, model and report, with one row per poll and option.

    Polls with conflicting publication dates are written to a quarantine table instead.
    """
    assessed = assess_polls(Workbook.read(spark, data_dir))
    quarantined = assessed.filter("fate = 'pub_dates'").select(
        *POLL_NO_KEY, "poll_id", "house", "pub_date", "last_pub_date"
    )
    clean_table = Table(
        to_long(filter_valid_polls(assessed)),
        POLL_NO_KEY,
        unique=[*POLL_NO_KEY, "option"],
    )
    return publish(
        spark,
        output_dir,
        polls_clean=clean_table,
        quarantine=Table(quarantined, POLL_NO_KEY),
    ).read("polls_clean")


def polls_clean_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare party polls with their raw text values, ignoring null shares instead of invalidating the option."""
    book = Workbook.read(spark, data_dir).races_where(col("kind") == PARTY_KIND)
    return to_long(prepare_polls(book, verbatim=True))


def race_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each race's rows from its sheet by question, cutoff and deny lists."""
    return select_race_rows(Workbook.read(spark, data_dir)).select(*RACE_ROW_COLUMNS)


def poll_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each race's distinct polls and number them consecutively."""
    return identify_polls(select_race_rows(Workbook.read(spark, data_dir)))


def options_harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every published spelling to its modelled option and colour."""
    return get_harmonised_spellings(Workbook.read(spark, data_dir))


def contender_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll covers all of its race's contenders, and which are missing."""
    return audit.audit_contender_coverage(Workbook.read(spark, data_dir))


def coalition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each poll's party shares by coalition, and identify the leading member party."""
    return audit.coalition_totals(Workbook.read(spark, data_dir))


def field_dates_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each poll's fieldwork dates are repaired, and which polls are dropped for invalid dates."""
    return audit.audit_date_repairs(poll_numbers(spark, data_dir))


def poll_points(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Build a chart point for every cleaned poll and every option in its race."""
    return build_chart_points(
        read_polls(spark, data_dir, clean_dir), read_table(spark, data_dir, "races")
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every dropped row with its reason, and count each race's rows by outcome."""
    book = Workbook.read(spark, data_dir)
    assessed = assess_polls(book)
    store = publish(
        spark,
        output_dir,
        dropped_rows=Table(audit.dropped_rows(book, assessed), ["race_id"]),
    )
    return audit.count_row_outcomes(assessed, store.read("dropped_rows"))


def poll_changes_between_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    previous: date = PREVIOUS_REPORT,
    as_of: date = AS_OF
) -> DataFrame:
    """Report the polls added, removed or changed between two report dates, including those only renumbered."""
    if previous > as_of:
        raise ValueError("The previous report can't be dated after the current one")
    book = Workbook.read(spark, data_dir)
    assessment_tasks = (
        partial(assess_polls, book.entered_by(report_date))
        for report_date in (previous, as_of)
    )
    return audit.diff_poll_assessments(*run_concurrently(spark, *assessment_tasks))


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matched by each rule, to find unused or overly broad rules."""
    return audit.count_rule_hits(Workbook.read(spark, data_dir))


def race_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate races and rules: find unmatched sheets, rules that interfere with a contender and conflicting rules."""
    return find_setting_issues(Workbook.read(spark, data_dir))


def alias_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest known name by edit distance for each misspelt option."""
    book = Workbook.read(spark, data_dir)
    return suggest_aliases(
        get_harmonised_spellings(book),
        get_known_names(book.races, book.rules),
        max_distance,
    )
