"""Model runs for the report-date and election-day horizons."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from polltide.core.joins import join_lookup
from polltide.model.inputs import RUN_KEYS, ModelInput, build_model_input
from polltide.operators.charts import get_contender_win_probabilities
from polltide.operators.points import get_option_colours

TODAY, ELECTION = "today", "election"


def race_horizons(
    races: DataFrame, as_of: date | None = None, election: bool = False
) -> DataFrame:
    """Return each race's run horizons: 'today' at ``as_of`` if given, and 'election' if requested."""
    runs: list[Column] = []
    if as_of:
        runs.append(struct(lit(TODAY).alias("run"), lit(as_of).alias("horizon")))
    if election:
        runs.append(
            struct(lit(ELECTION).alias("run"), col("election_date").alias("horizon"))
        )
    return races.select("race_id", inline(array(*runs)))


def build_input_for_horizons(polls: DataFrame, horizons: DataFrame) -> ModelInput:
    """Build a single model input for all runs, deduplicated by race and horizon."""
    return build_model_input(
        join_lookup(polls, horizons.select(*RUN_KEYS).distinct(), ["race_id"]),
        col("horizon"),
    )


def compute_win_probabilities(
    estimate: DataFrame, polls: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each contender's win probability from an estimate whose horizon is election day."""
    return get_contender_win_probabilities(
        estimate.filter("est_date = horizon"),
        races,
        get_option_colours(polls),
        "race_id",
    )
