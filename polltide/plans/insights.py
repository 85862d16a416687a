"""Model validation jobs, and analyses of polling houses and candidates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from polltide.core.scratch import materialise
from polltide.model import evaluation, houses, influence
from polltide.model.walk import compute_daily_states
from polltide.operators.sheet import parse_sheet
from polltide.operators.sheet_profile import compute_candidate_premiums
from polltide.plans.loading import load_model_input, load_polls, read_polls
from polltide.settings import AS_OF
from polltide.sources.store import Table, publish
from polltide.sources.tables import read_table

CANDIDATE_CONCENTRATIONS = (500, 1500, 5000, 15000, 50000)


def rolling_poll_average(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    window_days: int = 14,
    clean_dir: str | None = None,
) -> DataFrame:
    """Compute a moving average of each race's polls, weighted by sample size, as a cross-check on the model."""
    return evaluation.compute_rolling_average(
        load_model_input(spark, data_dir, as_of, clean_dir), window_days
    ).drop("horizon")


def poll_residuals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    """Compare each poll with the estimate for its fieldwork period, and flag outliers for the deny list."""
    return evaluation.compute_residuals(
        load_model_input(spark, data_dir, as_of, clean_dir)
    )


def lead_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    """Group each race's daily estimates into streaks with the same leader."""
    return evaluation.find_leader_streaks(
        compute_daily_states(load_model_input(spark, data_dir, as_of, clean_dir))
    ).drop("horizon")


def concentration_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    candidates: Sequence[int] = CANDIDATE_CONCENTRATIONS,
    clean_dir: str | None = None,
) -> DataFrame:
    """Publish the concentration that best predicts each race's polls, and return the scores of all values tried."""
    raw_scores = evaluation.score_concentrations(
        load_model_input(spark, data_dir, as_of, clean_dir), candidates
    )
    scores = materialise(
        raw_scores.selectExpr(
            "race_id", "concentration AS alpha", "n_polls AS n_scored", "mse", "chosen"
        )
    )
    publish(
        spark,
        output_dir,
        concentration=Table(scores.filter("chosen").drop("chosen"), ["race_id"]),
    )
    return scores


def estimate_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    n_weeks: int = 7,
    clean_dir: str | None = None,
) -> DataFrame:
    """Backtest the model as of Monday in each of the previous ``n_weeks`` weeks, against that week's polls."""
    this_monday = as_of - timedelta(days=as_of.weekday())
    mondays = [
        this_monday - timedelta(weeks=weeks_ago) for weeks_ago in range(1, n_weeks + 1)
    ]
    return evaluation.run_backtest(
        load_polls(spark, data_dir, clean_dir), mondays, test_days=7
    )


def house_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 10.0,
    tolerance: float = 0.009,
    clean_dir: str | None = None,
) -> DataFrame:
    """Publish each house's bias towards the first contender in percentage points, and each race's adjusted lead."""
    house_leads = houses.aggregate_house_leads(
        read_polls(spark, data_dir, clean_dir), read_table(spark, data_dir, "races")
    )
    effects = houses.fit_house_effects(house_leads, penalty, tolerance)
    adjusted_leads = Table(
        houses.compute_adjusted_race_leads(house_leads, effects), ["race_id"]
    )
    return publish(
        spark,
        output_dir,
        house_effects=Table(effects, ["house"]),
        race_levels=adjusted_leads,
    ).read("house_effects")


def house_influence(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    """Measure how excluding each house changes a race's estimate and leader, to inform deny list decisions."""
    return influence.leave_one_house_out(load_polls(spark, data_dir, clean_dir), as_of)


def party_candidate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between candidate and party shares in polls that asked both questions."""
    return compute_candidate_premiums(
        parse_sheet(read_table(spark, data_dir, "poll_sheet"))
    )
