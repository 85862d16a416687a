"""Data quality checks that analysts review before using a race's prepared polls.

Each check takes one row per poll. Windows only run over aggregates, with one row per option or calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    grouping,
    lit,
    map_keys,
    map_values,
    posexplode,
    row_number,
    size,
    when,
)

from polltide.core.joins import join_lookup
from polltide.core.numbering import number_rows
from polltide.functions.numbers import to_decimal, total_status
from polltide.operators.polls import POLL_NO_KEY, explode_answers
from polltide.operators.sheet import required_names
from polltide.settings import CATCH_ALL

POLL_DATES = ["start_date", "end_date", "pub_date"]

# Analysts estimate poll counts from row counts by assuming this many options per poll.
NOMINAL_OPTIONS = 4


def compute_poll_totals(polls: DataFrame) -> DataFrame:
    """Compute each poll's exact sum of shares and check whether it is 100."""
    total = aggregate(
        map_values("answers"),
        to_decimal(lit(0)),
        lambda acc, answer: to_decimal(acc + to_decimal(answer["pct"])),
    )
    return polls.withColumn("total", total).select(
        *POLL_NO_KEY,
        "poll_id",
        "house",
        size("answers").cast("bigint").alias("n_options"),
        col("total").cast("double"),
        total_status(col("total")).alias("status"),
    )


def deny_proposals(totals: DataFrame) -> DataFrame:
    """Propose a deny rule for each poll that doesn't sum to 100, by poll id if present and otherwise by number."""
    return totals.filter("status IN ('over', 'under')").withColumns(
        {
            "rule_kind": when(col("poll_id").isNull(), "deny_number").otherwise(
                "deny_poll"
            ),
            "match_text": coalesce("poll_id", col("poll_no").cast("string")),
        }
    )


def count_polls_by_option(polls: DataFrame) -> DataFrame:
    """Count the polls that include each option per race, ranked by descending frequency."""
    race_window = Window.partitionBy("race_id")
    # Every poll has exactly one answer at index 0, so the same pass also counts the polls.
    counts = (
        polls.select(
            "race_id", posexplode(map_keys("answers")).alias("index", "option")
        )
        .groupBy("race_id", "option")
        .agg(count("*").alias("n_rows"), count_if(col("index") == 0).alias("n_first"))
        .withColumn("n_polls", F.sum("n_first").over(race_window))
    )
    return counts.drop("n_first").withColumns(
        {
            "coverage": col("n_rows") / col("n_polls"),
            "place": row_number().over(race_window.orderBy(desc("n_rows"), "option")),
        }
    )


def find_unmapped_options(polls: DataFrame, races: DataFrame) -> DataFrame:
    """Return the options that are neither a contender nor a catch-all, or that have no colour."""
    options = (
        explode_answers(polls)
        .groupBy("race_id", "option", col("colour").isNull().alias("no_colour"))
        .agg(
            count("*").alias("n_polls"),
            F.min("end_date").alias("first_seen"),
            F.max("end_date").alias("last_seen"),
            F.max("pct").alias("max_pct"),
        )
    )
    is_expected = array_contains(required_names(), col("option")) | col("option").isin(
        *CATCH_ALL
    )
    return (
        join_lookup(options, races.select("race_id", "contenders"), ["race_id"])
        .withColumn("unexpected", ~is_expected)
        .filter("unexpected OR no_colour")
        .select(
            "race_id",
            "option",
            "unexpected",
            "no_colour",
            "n_polls",
            "first_seen",
            "last_seen",
            "max_pct",
        )
    )


def count_nulls(df: DataFrame, group_col: str) -> DataFrame:
    """Group any DataFrame by ``group_col`` and count the nulls in each remaining column."""
    profiled_cols = [name for name in df.columns if name != group_col]
    non_null_counts = df.groupBy(group_col).agg(
        count("*").alias("n_rows"), *(count(c).alias(c) for c in profiled_cols)
    )
    n_null = col("n_rows") - col("n_filled")
    return non_null_counts.unpivot(
        [group_col, "n_rows"], profiled_cols, "column_name", "n_filled"
    ).select(
        group_col,
        "column_name",
        "n_rows",
        n_null.alias("n_null"),
        (n_null / col("n_rows")).alias("null_share"),
    )


def find_future_dates(polls: DataFrame, as_of: date) -> DataFrame:
    """Return the combinations of fieldwork and publication dates that include a date after ``as_of``."""
    days_ahead = datediff(greatest(*POLL_DATES), lit(as_of))
    future_dates = (
        polls.filter(days_ahead > 0)
        .groupBy("race_id", *POLL_DATES)
        .agg(count("*").alias("n_polls"))
    )
    return future_dates.withColumn("days_ahead", days_ahead)


def rank_by_fieldwork_length(polls: DataFrame) -> DataFrame:
    """Rank each race's polls by descending fieldwork length."""
    lengths = polls.select(
        *POLL_NO_KEY, *POLL_DATES, "field_days", (-col("field_days")).alias("shortness")
    )
    return number_rows(lengths, ["race_id"], ["shortness", "poll_no"], "place").drop(
        "shortness"
    )


def count_fieldwork_lengths(polls: DataFrame) -> DataFrame:
    """Count polls and distinct fieldwork periods per race and fieldwork length."""
    periods = polls.groupBy("race_id", "field_days", *POLL_DATES).agg(
        count("*").alias("n_polls")
    )
    lengths = periods.groupBy("race_id", "field_days").agg(
        count("*").alias("n_periods"), F.sum("n_polls").alias("n_polls")
    )
    total_periods = F.sum("n_periods").over(Window.partitionBy("race_id"))
    return lengths.withColumn("share", col("n_periods") / total_periods)


def count_polls_by_start_date(polls: DataFrame) -> DataFrame:
    """Count polls per race and start date, ranked both by date and by count."""
    race_window = Window.partitionBy("race_id")
    counts = polls.groupBy("race_id", "start_date").agg(count("*").alias("n_polls"))
    return counts.withColumns(
        {
            "date_place": row_number().over(race_window.orderBy("start_date")),
            "count_place": row_number().over(
                race_window.orderBy(desc("n_polls"), "start_date")
            ),
        }
    )


def count_by_survey_mode(polls: DataFrame) -> DataFrame:
    """Count each race's rows and polls by quality and survey mode, with a subtotal per quality."""
    by_mode = ["race_id", "quality", "survey_mode"]
    by_quality = ["race_id", "quality"]
    counts = polls.groupingSets([by_mode, by_quality], *by_mode).agg(
        when(grouping("survey_mode") == 1, "total").otherwise("mode").alias("level"),
        F.sum(size("answers")).alias("n_rows"),
        count("*").alias("n_polls"),
    )
    nominal_polls = (col("n_rows") / NOMINAL_OPTIONS).alias("nominal_polls")
    return counts.select(
        "race_id", "level", "quality", "survey_mode", "n_rows", nominal_polls, "n_polls"
    )
