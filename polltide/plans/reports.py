"""Jobs that build the individual tables of a race's report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from polltide.core.scratch import materialise, resolve_output_folder
from polltide.model import forecast
from polltide.model.inputs import build_model_input
from polltide.model.posterior import explode_options, summarise_states
from polltide.model.walk import compute_daily_states
from polltide.operators import charts, report
from polltide.operators.points import build_chart_points
from polltide.operators.polls import prepare_polls
from polltide.plans.loading import load_polls, read_polls
from polltide.settings import AS_OF, MARKER_DATE, PREVIOUS_REPORT
from polltide.sources.reports import (
    ReportArchive,
    partition_by_kind_and_race,
    read_report_settings,
)
from polltide.sources.store import Table, publish
from polltide.sources.tables import read_table, read_tables
from polltide.sources.wide_csv import WideCsvTable, read_wide_csv
from polltide.sources.workbook import Workbook

# Last week's report, then the current one and its rerun.
RECENT_RUN_DATES = (PREVIOUS_REPORT, AS_OF, AS_OF)


def report_poll_table(
    spark: SparkSession, data_dir: str, *, clean_dir: str | None = None
) -> DataFrame:
    """Format each race's poll table: option shares, lead, end date, sample size, margin of error and survey mode."""
    return report.poll_table(
        *_read_numbered_polls_and_races(spark, data_dir, clean_dir)
    )


def report_wide_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clean_dir: str | None = None,
) -> DataFrame:
    """Publish each race's poll table as a CSV file with one column per option, and return the exported cells."""
    return _export_wide_csv(
        spark,
        output_dir,
        report.build_wide_poll_table(
            *_read_numbered_polls_and_races(spark, data_dir, clean_dir)
        ),
    )


def report_wide_annex(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    omitted_options: Sequence[str] = (),
    clean_dir: str | None = None,
) -> DataFrame:
    """Publish each race's full annex (polls and result row) as a CSV file, excluding hidden options."""
    numbered_polls, races = _read_numbered_polls_and_races(spark, data_dir, clean_dir)
    settings = read_report_settings(spark, data_dir)
    annex = report.build_full_annex(
        numbered_polls,
        _estimate_means(numbered_polls, as_of),
        races,
        settings,
        omitted_options,
    )
    cells = _export_wide_csv(
        spark,
        output_dir,
        annex.selectExpr("race_id", "position AS row_no", "labels", "cells"),
    )
    return cells.select(
        "race_id", report.page_of(col("row_no")), "row_no", "position", "label", "cell"
    )


def report_annex_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    """Publish each race's polls and the model's result row, numbered and paginated."""
    numbered_polls, races = _read_numbered_polls_and_races(spark, data_dir, clean_dir)
    annex = Table(
        report.build_annex_pages(
            numbered_polls, _estimate_means(numbered_polls, as_of), races
        ),
        ["race_id", "position"],
    )
    return publish(spark, output_dir, annex=annex).read("annex")


def report_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    """Return each report's headline metrics and Spanish date labels."""
    polls = read_polls(spark, data_dir, clean_dir)
    races = read_table(spark, data_dir, "races")
    return report.headlines(polls, races, as_of).drop(*report.SLIDE_TEXT_COLUMNS)


def chart_poll_of_polls(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None,
    marker_date: date = MARKER_DATE,
) -> DataFrame:
    """Build each race's main chart data as one table: estimate lines and bands, poll points and the date marker."""
    polls = load_polls(spark, data_dir, clean_dir)
    estimate = summarise_states(
        compute_daily_states(build_model_input(polls, as_of))
    ).withColumn("run_date", lit(as_of))
    lines = materialise(charts.build_estimate_lines(estimate, "race_id"))
    points = build_chart_points(polls, read_table(spark, data_dir, "races"))
    return charts.combine_chart_layers(
        lines, points, read_report_settings(spark, data_dir), marker_date
    )


def chart_election_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    """Build each race's outlook chart data: forecast uncertainty bands from the report date to election day."""
    races, rules = read_tables(spark, data_dir, "races", "race_rules")
    horizons = forecast.race_horizons(races, election=True)
    inputs = forecast.build_input_for_horizons(
        load_polls(spark, data_dir, clean_dir), horizons
    )
    estimate = summarise_states(
        compute_daily_states(inputs).filter(col("est_date") >= as_of)
    )
    return charts.build_outlook_bands(
        estimate.withColumn("run_date", lit(as_of)), rules, "race_id"
    )


def report_folder_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_dates: Sequence[date] = RECENT_RUN_DATES,
) -> DataFrame:
    """Publish point-in-time poll tables for each of ``run_dates`` in order, and return a summary of the archive.

    Rerunning a date overwrites its poll tables; other tables and dates are unaffected.
    """
    book = Workbook.read(spark, data_dir)
    archive = ReportArchive(spark, resolve_output_folder(spark, output_dir))
    for as_of in run_dates:
        table = report.poll_table(
            report.with_poll_row_number(prepare_polls(book.entered_by(as_of))),
            book.races,
        )
        archive.on(as_of).replace_all(
            {"poll_table": partition_by_kind_and_race(table, book.races, "row_no")}
        )
    reports = archive.read("poll_table").groupBy("as_of", "race_id", "sheet", "kind")
    return reports.agg(
        count("*").alias("n_rows"), count_distinct("house").alias("n_houses")
    )


def _read_numbered_polls_and_races(
    spark: SparkSession, data_dir: str, clean_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    return report.with_poll_row_number(
        read_polls(spark, data_dir, clean_dir)
    ), read_table(spark, data_dir, "races")


def _estimate_means(polls: DataFrame, as_of: date) -> DataFrame:
    return explode_options(
        compute_daily_states(build_model_input(polls, as_of), last_day_only=True)
    )


def _export_wide_csv(
    spark: SparkSession, output_dir: str | None, df: DataFrame
) -> DataFrame:
    (folder,) = publish(spark, output_dir, csv=WideCsvTable(df)).folders("csv")
    return read_wide_csv(spark, folder)
