"""Summaries, diagnostics and chart data for raw dumps from an external sampler."""

from pyspark.sql import DataFrame, SparkSession

from polltide.core.scratch import materialise
from polltide.operators import charts, draws
from polltide.operators.report import SHARE_TEXT_COLUMNS, build_result_rows
from polltide.sources.sampler import SamplerDump
from polltide.sources.store import Table, publish
from polltide.sources.tables import read_table

NODE_KEY = ["run_id", "day", "option"]


def draws_labelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the draws in long format with day, date, option and colour, plus a table of wrong-length draws."""
    dump, nodes = _read(spark, data_dir)
    labelled = Table(draws.extract_labelled_values(dump, nodes))
    malformed = Table(draws.find_malformed_draws(dump))
    return publish(spark, output_dir, draws=labelled, misshapen=malformed).read("draws")


def draws_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the draws into each option's daily mean and exact 95% interval."""
    summaries = draws.summarise_nodes(*_read(spark, data_dir))
    return summaries.select(
        *NODE_KEY, "est_date", "colour", "n_draws", "mean", "q025", "q975"
    )


def draws_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily median and 95% interval in one pass with bounded memory, for large numbers of draws."""
    return draws.summarise_nodes_approx(*_read(spark, data_dir)).select(
        *NODE_KEY, "n_draws", "mean", "q025", "q500", "q975"
    )


def draws_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option's daily win probability by counting the draws in which it ranks first."""
    return draws.count_wins(*_read(spark, data_dir)).select(
        *NODE_KEY, "est_date", "colour", "n_wins", "prob"
    )


def draws_lead_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily lead between the two main contenders, with its 95% interval."""
    leads = draws.summarise_leads(
        *_read(spark, data_dir), read_table(spark, data_dir, "races")
    )
    return leads.select(
        "run_id",
        "day",
        "est_date",
        "n_draws",
        "lead_mean",
        "lead_low",
        "lead_high",
        "prob_ahead",
    )


def draws_convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's autocorrelation and effective sample size, as a check before publishing its intervals."""
    diagnostics = draws.compute_mixing_diagnostics(*_read(spark, data_dir))
    return diagnostics.select(
        *NODE_KEY, "n_draws", "autocorrelation", "effective_draws"
    )


def estimate_change_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each option's headline estimate between consecutive report dates."""
    means = materialise(
        draws.compute_node_means(
            *_read(spark, data_dir, "est_date = run_date AND horizon = run_date")
        )
    )
    return draws.compute_headline_changes(means).select(
        "run_id",
        "option",
        "race_id",
        "run_date",
        "pct",
        "previous_run_id",
        "previous_pct",
        "change",
    )


def report_model_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's headline estimate as the result row of its report."""
    means = draws.compute_node_means(*_read(spark, data_dir, "est_date = run_date"))
    result_rows = build_result_rows(
        means, read_table(spark, data_dir, "races"), ["run_id", "run_date"]
    )
    return result_rows.select(
        "run_id", "race_id", "run_date", "house", *SHARE_TEXT_COLUMNS
    )


def chart_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's main chart data: lines, bands and end labels up to the run date."""
    return charts.build_estimate_lines(
        draws.summarise_nodes(*_read(spark, data_dir, "est_date <= run_date")), "run_id"
    )


def chart_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's outlook chart data: bands from the run date to the horizon, labelled with short names."""
    summaries = draws.summarise_nodes(*_read(spark, data_dir, "est_date >= run_date"))
    return charts.build_outlook_bands(
        summaries, read_table(spark, data_dir, "race_rules"), "run_id"
    )


def chart_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's ordered win-probability bars at its horizon, including contenders with no wins."""
    dump, nodes = _read(spark, data_dir)
    wins = draws.count_wins(dump, nodes.filter("est_date = horizon"))
    colours = draws.get_sampled_options(dump, nodes)
    win_probs = charts.get_contender_win_probabilities(
        wins, read_table(spark, data_dir, "races"), colours, "run_id"
    )
    return charts.build_win_bars(win_probs, "run_id")


def _read(
    spark: SparkSession, data_dir: str, node_filter: str = "true"
) -> tuple[SamplerDump, DataFrame]:
    """Return the sampler dump and its decoded nodes that match the SQL predicate ``node_filter``."""
    dump = SamplerDump.read(spark, data_dir)
    return dump, materialise(draws.decode_nodes(dump.runs).filter(node_filter))
