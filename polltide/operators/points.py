"""Build chart points for every poll and every option in its race, including options the poll didn't ask about."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from polltide.core.joins import join_lookup
from polltide.operators.polls import POLL_NO_KEY, explode_answers, pct_of


def get_option_colours(polls: DataFrame) -> DataFrame:
    """Return the distinct options in each race's polls, with their colours."""
    return explode_answers(polls).select("race_id", "option", "colour").distinct()


def build_race_ballots(polls: DataFrame, races: DataFrame) -> DataFrame:
    """Return ``contenders``, ``zero_fill`` and ``ballot`` (an option-to-colour map) for each race with polls."""
    ballot = map_from_entries(collect_list(struct("option", "colour")))
    ballots = get_option_colours(polls).groupBy("race_id").agg(ballot.alias("ballot"))
    return ballots.join(races.select("race_id", "contenders", "zero_fill"), "race_id")


def with_ballot(polls: DataFrame, races: DataFrame) -> DataFrame:
    """Join each race's ballot columns to its polls."""
    return join_lookup(polls, build_race_ballots(polls, races), ["race_id"])


def point_pct(option: Column) -> Column:
    """Return a poll's share for an option on its ballot, defaulting to 0 if the race has ``zero_fill`` set."""
    return coalesce(
        pct_of(option), when(col("zero_fill") & map_contains_key("ballot", option), 0.0)
    )


def build_chart_points(polls: DataFrame, races: DataFrame) -> DataFrame:
    """Return one chart point per poll and option in its race."""
    is_polled = map_contains_key("answers", col("option"))
    points = with_ballot(polls, races).select(
        "*", explode("ballot").alias("option", "colour")
    )
    return points.select(
        *POLL_NO_KEY,
        "option",
        col("end_date").alias("point_date"),
        is_polled.alias("polled"),
        point_pct(col("option")).alias("pct"),
        when(is_polled | col("zero_fill"), col("colour")).alias("colour"),
        "quality",
    )
