"""End-to-end pipelines from raw sheets to a dated report folder, for any number of races in one job.

All tables in a run are committed atomically: readers see the previous report or the new one, never a mix. A job
overwrites only the tables it writes, and within those only the races it processes.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from polltide.core.concurrency import run_concurrently
from polltide.core.joins import join_lookup
from polltide.core.scratch import materialise, resolve_output_folder
from polltide.model import forecast
from polltide.model.inputs import RUN_KEYS, polls_left_out
from polltide.model.posterior import ESTIMATE_COLUMNS, summarise_states
from polltide.model.walk import compute_daily_states
from polltide.operators import audit, charts, deck, quality, report
from polltide.operators.points import build_chart_points
from polltide.operators.polls import (
    POLL_NO_KEY,
    assess_polls,
    filter_valid_polls,
    prepare_polls,
    to_long,
)
from polltide.plans.loading import read_polls
from polltide.settings import AS_OF, PARTY_KIND
from polltide.sources.reports import (
    ReportArchive,
    partition_by_kind_and_race,
    read_report_settings,
)
from polltide.sources.store import Store, Table, Tables
from polltide.sources.workbook import Workbook

_HEADLINE_COLUMNS = ["race_id", "option", "sheet", "colour", "n_polls", "last_poll"]
_SHARE_COLUMNS = ["pct", "pct_low", "pct_high"]

# Tables partitioned by race, mapped to their row number column (None if the table doesn't grow with the poll count).
_PAGINATION_COLUMNS = {
    "annex": "position",
    "chart_estimate": "poll_no",
    "chart_win_probability": None,
    "headlines": None,
}


def all_races_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    race_ids: Sequence[int] | None = None,
    poll_store: str | None = None,
) -> DataFrame:
    """Publish the full daily report for all races, or only ``race_ids``, and return one status row per race."""
    book = Workbook.read(spark, data_dir, poll_store).only_races(race_ids)
    store = ReportArchive(spark, resolve_output_folder(spark, output_dir)).on(as_of)
    tables = build_report_tables(
        book, read_report_settings(spark, data_dir), as_of, election=True
    )
    if race_ids is None:
        store.replace_all(tables)
    else:
        store.replace(book.races, tables)
    return _build_race_status(store, book.races)


def party_race_deliverable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    race_ids: Sequence[int] | None = None,
    poll_store: str | None = None,
) -> DataFrame:
    """Publish the reports for party races, which have no forecast, and return the shares on the report date."""
    book = (
        Workbook.read(spark, data_dir, poll_store)
        .only_races(race_ids)
        .races_where(col("kind") == PARTY_KIND)
    )
    store = ReportArchive(spark, resolve_output_folder(spark, output_dir)).on(as_of)
    store.replace(
        book.races,
        build_report_tables(
            book, read_report_settings(spark, data_dir), as_of, election=False
        ),
    )
    option_counts = store.read("check_option_counts").selectExpr(
        "race_id", "option", "n_rows AS n_asked"
    )
    shares = _read_published_shares(store, book.races).join(
        option_counts, ["race_id", "option"]
    )
    return shares.select(*_HEADLINE_COLUMNS, "n_asked", *_SHARE_COLUMNS)


def candidate_race_deliverable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    race_ids: Sequence[int] | None = None,
    poll_store: str | None = None,
) -> DataFrame:
    """Publish the reports for candidate races, and return report-date shares with election-day win probabilities."""
    book = (
        Workbook.read(spark, data_dir, poll_store)
        .only_races(race_ids)
        .races_where(col("kind") != PARTY_KIND)
    )
    store = ReportArchive(spark, resolve_output_folder(spark, output_dir)).on(as_of)
    store.replace(
        book.races,
        build_report_tables(
            book, read_report_settings(spark, data_dir), as_of, election=True
        ),
    )
    win_probs = store.read("election_win_table").selectExpr(
        "race_id", "option", "prob AS win_prob"
    )
    shares = _read_published_shares(store, book.races).join(
        win_probs, ["race_id", "option"], "left"
    )
    return shares.select(*_HEADLINE_COLUMNS, *_SHARE_COLUMNS, "win_prob")


def report_deck(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    race_ids: Sequence[int] | None = None,
    poll_store: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Publish ordered slides, chart data and an annex for each race with an estimate, and return the slides."""
    book = Workbook.read(spark, data_dir, poll_store).only_races(race_ids)
    polls = (
        _filter_by_races(read_polls(spark, data_dir, clean_dir), book.races)
        if clean_dir
        else prepare_polls(book)
    )
    polls = materialise(polls)
    forecast_races = book.races.filter(col("kind") != PARTY_KIND)
    results = _build_model_results(
        polls, book.races, read_report_settings(spark, data_dir), as_of, forecast_races
    )

    races = materialise(_filter_by_races(book.races, results["estimate"]))
    names = ("chart_estimate", "chart_win_probability", "annex")
    deck_dfs = run_concurrently(
        spark,
        *(
            partial(materialise, _filter_by_races(results[name], races))
            for name in names
        ),
    )
    tables = {
        f"deck_{name}": _partition_by_race(df) for name, df in zip(names, deck_dfs)
    }
    slides = deck.build_slides(races, report.headlines(polls, races, as_of), *deck_dfs)
    store = ReportArchive(spark, resolve_output_folder(spark, output_dir)).on(as_of)
    store.replace(
        book.races, {"deck_slides": Table(slides, ["race_id", "slide_no"]), **tables}
    )
    return _filter_by_races(store.read("deck_slides"), book.races)


def build_report_tables(
    book: Workbook, settings: DataFrame, as_of: date, election: bool
) -> Tables:
    """Return builders for all report tables, including the election-day forecast if ``election`` is true.

    The tables are split into three groups so the polls and quality checks are written while the model is running.
    """
    assessed = assess_polls(book)
    polls = materialise(filter_valid_polls(assessed))

    def build_partitioned_tables(
        build_results: Callable[..., dict[str, DataFrame]], *args
    ) -> dict[str, Table]:
        return {
            name: (
                partition_by_kind_and_race(df, book.races, _PAGINATION_COLUMNS[name])
                if name in _PAGINATION_COLUMNS
                else _partition_by_race(df)
            )
            for name, df in build_results(polls, *args).items()
        }

    return [
        partial(
            build_partitioned_tables,
            _build_model_results,
            book.races,
            settings,
            as_of,
            book.races if election else None,
        ),
        partial(
            build_partitioned_tables, _build_cleaning_results, assessed, book, as_of
        ),
        partial(build_partitioned_tables, _build_check_results, book.races, as_of),
    ]


def _build_model_results(
    polls: DataFrame,
    races: DataFrame,
    settings: DataFrame,
    as_of: date,
    forecast_races: DataFrame | None,
) -> dict[str, DataFrame]:
    """Build all model-derived tables from a single model run, so the charts and the annex are consistent."""
    horizons = forecast.race_horizons(races, as_of)
    if forecast_races is not None:
        horizons = horizons.unionByName(
            forecast.race_horizons(forecast_races, election=True)
        )
    inputs = forecast.build_input_for_horizons(polls, horizons)
    summary = summarise_states(
        compute_daily_states(inputs).join(horizons, RUN_KEYS)
    ).select("run", "horizon", *ESTIMATE_COLUMNS, "prob")
    estimates, numbered_polls = run_concurrently(
        polls.sparkSession,
        partial(materialise, summary),
        partial(report.with_poll_row_number, polls),
    )
    current_estimate, election_estimate = (
        estimates.filter(col("run") == run).drop("run")
        for run in (forecast.TODAY, forecast.ELECTION)
    )
    lines = charts.build_estimate_lines(
        current_estimate.withColumn("run_date", lit(as_of)),
        "race_id",
        last_date=lit(as_of),
    )
    results = {
        "annex": report.build_full_annex(
            numbered_polls,
            current_estimate.filter("est_date = horizon"),
            races,
            settings,
        ),
        "chart_estimate": charts.combine_chart_layers(
            lines, build_chart_points(polls, races), settings
        ),
        "annex_lengths": report.annex_lengths(polls, current_estimate),
        "estimate": current_estimate,
        "polls_left_out": polls_left_out(polls, inputs, as_of),
    }
    if forecast_races is not None:
        win_probs = forecast.compute_win_probabilities(election_estimate, polls, races)
        results["chart_win_probability"] = charts.build_win_bars(win_probs, "race_id")
        results |= {
            "election_estimate": election_estimate,
            "election_win_table": win_probs,
        }
    return results


def _build_cleaning_results(
    polls: DataFrame, assessed: DataFrame, book: Workbook, as_of: date
) -> dict[str, DataFrame]:
    return {
        "headlines": report.headlines(polls, book.races, as_of),
        "dropped_rows": audit.dropped_rows(book, assessed),
        "polls_clean": to_long(polls),
    }


def _build_check_results(
    polls: DataFrame, races: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    return {
        "check_totals": quality.compute_poll_totals(polls),
        "check_option_counts": quality.count_polls_by_option(polls),
        "check_stray_options": quality.find_unmapped_options(polls, races),
        "check_missing_cells": quality.count_nulls(to_long(polls), "race_id"),
        "check_future_dates": quality.find_future_dates(polls, as_of),
        "check_longest_fieldwork": quality.rank_by_fieldwork_length(polls),
        "check_fieldwork_lengths": quality.count_fieldwork_lengths(polls),
        "check_start_dates": quality.count_polls_by_start_date(polls),
        "check_modes": quality.count_by_survey_mode(polls),
    }


def _partition_by_race(df: DataFrame) -> Table:
    return Table(df, ["race_id"])


def _filter_by_races(df: DataFrame, races: DataFrame) -> DataFrame:
    return join_lookup(df, races.select("race_id").distinct(), ["race_id"], "left_semi")


def _read_poll_summaries(store: Store) -> DataFrame:
    return report.summarise_polls(
        store.read("polls_clean")
        .select(*POLL_NO_KEY, "start_date", "end_date")
        .distinct()
    )


def _read_published_shares(store: Store, races: DataFrame) -> DataFrame:
    """Read the published report-date estimates for the given races, as percentages."""
    percentages = {
        name: col(share) * 100
        for name, share in zip(_SHARE_COLUMNS, ("mean", "q025", "q975"))
    }
    return (
        store.read("estimate")
        .filter("est_date = horizon")
        .join(races.select("race_id", "sheet"), "race_id")
        .join(_read_poll_summaries(store), "race_id")
        .withColumns(percentages)
    )


def _build_race_status(store: Store, races: DataFrame) -> DataFrame:
    """Summarise the published tables as one row per race, with a status and counts."""
    dfs_to_count = {
        "n_not_100": store.read("check_totals").filter("status IN ('over', 'under')"),
        "n_estimates": store.read("estimate"),
        "n_win_rows": store.read("election_win_table"),
    }
    counts = [
        df.groupBy("race_id").agg(count("*").alias(name))
        for name, df in dfs_to_count.items()
    ]
    metrics = [_read_poll_summaries(store), *counts, store.read("annex_lengths")]
    race_metrics = reduce(
        lambda left, right: left.join(right, "race_id", "left"), metrics, races
    )
    status = (
        when(col("n_polls") == 0, "no_polls")
        .when(col("n_estimates") == 0, "no_model")
        .otherwise("ok")
    )
    return race_metrics.fillna(0, ["n_polls", *dfs_to_count, "n_pages"]).select(
        "race_id",
        "sheet",
        "kind",
        status.alias("status"),
        "n_polls",
        "last_poll",
        *dfs_to_count,
        "n_pages",
    )
