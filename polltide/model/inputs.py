"""Build the model's day axis, share vectors and daily evidence from prepared polls."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    map_keys,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from polltide.core.joins import flag_matches, join_lookup
from polltide.core.numbering import number_rows
from polltide.core.partitioning import repartition_by_keys
from polltide.core.scratch import materialise
from polltide.functions.numbers import to_decimal, rounded_mean
from polltide.operators.polls import POLL_NO_KEY, pct_of

RUN_KEYS = ["race_id", "horizon"]
FIELD_WINDOW = ["end_day", "field_days"]

# A Dirichlet share can't be zero, so a published 0 is replaced with this many percentage points.
ZERO_FLOOR = 0.1


@dataclass(frozen=True)
class ModelInput:
    """Input DataFrames for any number of model runs.

    ``runs`` has one row per run: ``first_start``, ``n_days``, ``n_polls`` and the parallel arrays ``options``
    and ``colours``. An option's index in these arrays is its *slot*. ``polls`` has one row per run and poll, with
    the run's columns, ``end_day``, the sample size ``n`` and ``pcts``, its shares by slot after imputation.
    """

    runs: DataFrame
    polls: DataFrame


def build_model_input(polls: DataFrame, horizon: date | Column) -> ModelInput:
    """Build one run per race and horizon from the polls that end before that horizon.

    ``horizon`` is a single date, or a column if it varies by race or a poll is listed for several horizons.
    """
    eligible_polls = polls.withColumn("horizon", lit(horizon)).filter(
        "end_date < horizon"
    )
    runs = materialise(describe_runs(aggregate_by_option(eligible_polls)))
    return ModelInput(runs, align_and_impute_polls(eligible_polls, runs))


def align_and_impute_polls(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Align each run's polls to its day axis and impute missing sample sizes and shares."""

    def impute_pct(option: Column, mean_pct: Column) -> Column:
        return apply_zero_floor(coalesce(valid_pct(pct_of(option)), mean_pct))

    return join_lookup(polls, runs, RUN_KEYS).withColumns(
        {
            # Clamp end_day to at least the longest fieldwork duration, so no field window starts before day 1.
            "end_day": greatest(
                datediff("end_date", "first_start") + 1, "longest_field"
            ),
            "n": coalesce(valid_sample_size(), "mean_size"),
            "n_imputed": valid_sample_size().isNull(),
            "pcts": zip_with("options", "mean_pcts", impute_pct),
        }
    )


def valid_sample_size() -> Column:
    """Return the poll's sample size, or null if it is missing or less than 1."""
    return when(col("n_resp") >= 1, col("n_resp"))


def valid_pct(pct: Column) -> Column:
    """Return the share, or null if it is negative."""
    return when(pct >= 0, pct)


def apply_zero_floor(pct: Column) -> Column:
    """Replace a share of 0 with ``ZERO_FLOOR``."""
    return when(pct == 0, ZERO_FLOOR).otherwise(pct)


def aggregate_by_option(polls: DataFrame, *keys: str) -> DataFrame:
    """Compute the aggregates for :func:`describe_runs` in a single pass, by run, option and any extra keys."""
    pct = valid_pct(col("answer.pct"))
    return (
        polls.select("*", posexplode("answers").alias("index", "option", "answer"))
        .groupBy(*RUN_KEYS, *keys, "option", col("answer.colour").alias("colour"))
        .agg(
            F.min("start_date").alias("first_start"),
            F.max("field_days").alias("longest_field"),
            count_if(col("index") == 0).alias("n_polls"),
            F.sum(valid_sample_size()).alias("size_sum"),
            count(valid_sample_size()).alias("n_sizes"),
            F.sum(to_decimal(pct)).alias("pct_sum"),
            count(pct).alias("n_pcts"),
        )
    )


def describe_runs(option_stats: DataFrame) -> DataFrame:
    """Roll up per-option aggregates to one row per run, dropping runs with no valid sample size."""
    options = option_stats.withColumn(
        "mean_pct", rounded_mean(col("pct_sum"), col("n_pcts"), places=1).cast("double")
    )
    modelled_option = when(
        col("mean_pct").isNotNull(), struct("option", "colour", "mean_pct")
    )
    runs = options.groupBy(*RUN_KEYS).agg(
        F.min("first_start").alias("first_start"),
        F.max("longest_field").alias("longest_field"),
        F.sum("n_polls").alias("n_polls"),
        rounded_mean(F.sum("size_sum"), F.sum("n_sizes"), places=0)
        .cast("int")
        .alias("mean_size"),
        sort_array(collect_list(modelled_option)).alias("ballot"),
    )
    derived_columns = {
        "n_days": datediff("horizon", "first_start"),
        "options": col("ballot.option"),
        "colours": col("ballot.colour"),
        "mean_pcts": col("ballot.mean_pct"),
    }
    return (
        runs.filter("mean_size IS NOT NULL").withColumns(derived_columns).drop("ballot")
    )


def polls_left_out(polls: DataFrame, inputs: ModelInput, horizon: date) -> DataFrame:
    """Return the prepared polls excluded from the runs for ``horizon``, with the exclusion reason."""
    runs = inputs.runs.filter(col("horizon") == horizon).select("race_id")
    reason = when(col("end_date") >= horizon, "ends_on_or_after_horizon").when(
        ~col("has_run"), "race_states_no_sample_size"
    )
    flagged_polls = flag_matches(polls, runs, "has_run")
    return flagged_polls.select(
        *POLL_NO_KEY, "end_date", reason.alias("reason")
    ).filter("reason IS NOT NULL")


def poll_shares(inputs: ModelInput) -> DataFrame:
    """Return one row per run, poll and option, with its ``pct``, ``imputed`` flag and normalised ``share``."""
    total = aggregate("pcts", lit(0.0), lambda acc, pct: acc + pct)
    pct = get("pcts", "slot")
    return (
        inputs.polls.withColumn("total", total)
        .select("*", posexplode("options").alias("slot", "option"))
        .withColumns(
            {
                "pct": pct,
                "imputed": valid_pct(pct_of(col("option"))).isNull(),
                "share": pct / col("total"),
            }
        )
    )


def explode_field_days() -> Column:
    """Return a generator expression that explodes a field window into one row per ``day``."""
    return explode(sequence(col("end_day") - col("field_days") + 1, "end_day")).alias(
        "day"
    )


def est_date() -> Column:
    """Convert a run's ``day`` to a date. Day 1 is the day after ``first_start``, so the last day is the horizon."""
    return date_add("first_start", col("day")).alias("est_date")


def daily_evidence(inputs: ModelInput) -> DataFrame:
    """Compute ``respondents`` per run and option for every day covered by a poll.

    Polls with the same field window are aggregated before the window is exploded into days. After that, a run's
    row count depends on its days and options rather than its poll count, and the run stays in one partition.
    Sums use decimals, so downstream results are bit-for-bit identical regardless of row order.
    """
    field_windows = (
        poll_shares(inputs)
        .groupBy(*RUN_KEYS, "n_days", *FIELD_WINDOW, "slot")
        .agg(
            F.sum(to_decimal(col("n") / col("field_days") * col("share"))).alias(
                "respondents"
            )
        )
    )
    return (
        repartition_by_keys(field_windows, *RUN_KEYS)
        .select("*", explode_field_days())
        .groupBy(*RUN_KEYS, "n_days", "day", "slot")
        .agg(F.sum("respondents").cast("double").alias("respondents"))
    )


def build_evidence_grid(inputs: ModelInput) -> DataFrame:
    """Densify :func:`daily_evidence` to every day and option of each run, with 0 where no poll was in the field."""
    grid = _explode_run_days(inputs).select(
        *RUN_KEYS, "day", posexplode("options").alias("slot", "option")
    )
    return grid.join(daily_evidence(inputs), [*RUN_KEYS, "day", "slot"], "left").fillna(
        0.0, ["respondents"]
    )


def day_coverage(inputs: ModelInput) -> DataFrame:
    """Return the number of polls in the field and their prorated interviews for every day of each run."""
    field_windows = inputs.polls.groupBy(*RUN_KEYS, *FIELD_WINDOW).agg(
        count("*").alias("polls"), F.sum("n").alias("n")
    )
    daily_totals = (
        field_windows.select("*", explode_field_days())
        .groupBy(*RUN_KEYS, "day")
        .agg(
            F.sum("polls").alias("n_polls"),
            F.sum(col("n") / col("field_days")).alias("interviews"),
        )
    )
    grid = _explode_run_days(inputs).select(*RUN_KEYS, "day", est_date())
    return grid.join(daily_totals, [*RUN_KEYS, "day"], "left").fillna(
        0, ["n_polls", "interviews"]
    )


def _explode_run_days(inputs: ModelInput) -> DataFrame:
    return inputs.runs.withColumn("day", explode(sequence(lit(1), "n_days")))


def build_poll_matrix(inputs: ModelInput) -> DataFrame:
    """Return each run's polls as numbered matrix rows, with options ordered by first appearance.

    This is the input format for an external sampler; the built-in model doesn't depend on it.
    """
    polls = inputs.polls.filter("size(options) > 0").select(
        *RUN_KEYS,
        "poll_no",
        "end_date",
        *FIELD_WINDOW,
        "n",
        "n_days",
        "pcts",
        map_keys("answers").alias("asked"),
    )
    numbered_polls = number_rows(polls, RUN_KEYS, ["end_date", "poll_no"], "row_no")
    first_appearances = (
        numbered_polls.select(*RUN_KEYS, "row_no", explode("asked").alias("option"))
        .groupBy(*RUN_KEYS, "option")
        .agg(F.min("row_no").alias("debut"))
    )
    matrix_column = struct(
        "debut", "option", "slot", get("colours", "slot").alias("colour")
    )
    layouts = (
        inputs.runs.select(
            *RUN_KEYS, "colours", posexplode("options").alias("slot", "option")
        )
        .join(first_appearances, [*RUN_KEYS, "option"])
        .groupBy(*RUN_KEYS)
        .agg(sort_array(collect_list(matrix_column)).alias("layout"))
    )
    return join_lookup(numbered_polls, layouts, RUN_KEYS).select(
        *RUN_KEYS,
        "poll_no",
        "row_no",
        *FIELD_WINDOW,
        "n",
        "n_days",
        col("layout.option").alias("options"),
        transform("layout", lambda entry: get("pcts", entry["slot"])).alias("pcts"),
        col("layout.colour").alias("colours"),
    )
