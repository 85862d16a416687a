"""Model evaluation against polls: rolling averages, residuals, forecast errors and backtests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from polltide.core.joins import join_lookup
from polltide.model.inputs import (
    FIELD_WINDOW,
    RUN_KEYS,
    ModelInput,
    explode_field_days,
    build_model_input,
    poll_shares,
)
from polltide.model.posterior import explode_options
from polltide.model.walk import compute_daily_states
from polltide.operators.polls import POLL_NO_KEY, explode_answers
from polltide.settings import CATCH_ALL

# A poll more than this many standard errors from the estimate is an outlier.
OUTLIER_Z = 3
# Floating-point tolerances for treating means and forecast errors as tied.
_MEAN_TIE = 1e-9
_ERROR_TIE = 1e-12


def compute_rolling_average(inputs: ModelInput, window_days: int) -> DataFrame:
    """Compute each date's mean share, weighted by sample size, over polls that ended in the last ``window_days``."""
    daily_totals = (
        poll_shares(inputs)
        .groupBy(*RUN_KEYS, "option", "end_date")
        .agg(
            count("*").alias("polls"),
            F.sum("n").alias("n"),
            expr("sum(n * share)").alias("respondents"),
        )
    )
    # Extend each date range to the next poll's end date so that dates without polls still get a row.
    next_end = lead("end_date").over(
        Window.partitionBy(*RUN_KEYS, "option").orderBy("end_date")
    )
    range_end = greatest(
        date_add("end_date", window_days - 1), coalesce(next_end, "horizon")
    )
    in_window = datediff("avg_date", "end_date") < window_days
    n_polls, n, respondents = (
        F.sum(when(in_window, col(name))) for name in ("polls", "n", "respondents")
    )
    return (
        daily_totals.withColumn("reach", least(range_end, "horizon"))
        .withColumn("age", explode(sequence(lit(0), datediff("reach", "end_date"))))
        .withColumn("avg_date", date_add("end_date", col("age")))
        .groupBy(*RUN_KEYS, "avg_date", "option")
        .agg(
            coalesce(n_polls, lit(0)).alias("n_polls"),
            (100 * respondents / n).alias("pct"),
        )
    )


def compute_residuals(inputs: ModelInput) -> DataFrame:
    """Compute each published share's standardised residual against the estimate for its poll's field days."""
    expected = (
        inputs.polls.select(*RUN_KEYS, *FIELD_WINDOW)
        .distinct()
        .select("*", explode_field_days())
        .join(
            explode_options(compute_daily_states(inputs)).select(
                *RUN_KEYS, "day", "slot", "mean"
            ),
            [*RUN_KEYS, "day"],
        )
        .groupBy(*RUN_KEYS, *FIELD_WINDOW, "slot")
        .agg(avg("mean").alias("expected"))
    )
    standard_error = sqrt(col("expected") * (1 - col("expected")) / (col("n") + 1.0))
    return (
        join_lookup(
            poll_shares(inputs).filter("NOT imputed"),
            expected,
            [*RUN_KEYS, *FIELD_WINDOW, "slot"],
        )
        .withColumn("z", try_divide(col("share") - col("expected"), standard_error))
        .withColumn("outlier", coalesce(F.abs("z") > OUTLIER_Z, lit(False)))
        .select(*POLL_NO_KEY, "option", "house", "share", "expected", "z", "outlier")
    )


def get_daily_leaders(states: DataFrame) -> DataFrame:
    """Return the leading option and its mean per run and day, excluding catch-alls and breaking ties by name."""
    day_window = Window.partitionBy(*RUN_KEYS, "day")
    return (
        explode_options(states.repartition(*RUN_KEYS))
        .filter(~col("option").isin(*CATCH_ALL))
        .withColumn("top", F.max("mean").over(day_window))
        .filter(col("top") - col("mean") <= _MEAN_TIE)
        .groupBy(*RUN_KEYS, "day", "est_date")
        .agg(F.min("option").alias("leader"), min_by("mean", "option").alias("mean"))
    )


def find_leader_streaks(states: DataFrame) -> DataFrame:
    """Group each run's consecutive days with the same leader into streaks."""
    run_window = Window.partitionBy(*RUN_KEYS).orderBy("day")
    return (
        get_daily_leaders(states)
        .withColumn(
            "takes_over", ~lag("leader").over(run_window).eqNullSafe(col("leader"))
        )
        .withColumn("spell_no", count_if("takes_over").over(run_window).cast("int"))
        .groupBy(*RUN_KEYS, "spell_no", "leader")
        .agg(
            F.min("est_date").alias("from_date"),
            F.max("est_date").alias("to_date"),
            count("*").cast("int").alias("n_days"),
            F.max("mean").alias("peak_mean"),
        )
    )


def score_concentrations(inputs: ModelInput, candidates: Sequence[int]) -> DataFrame:
    """Compute each concentration's MSE when forecasting a run's polls from the day before their fieldwork.

    Polls that share a forecast are pre-aggregated to their mean and variance, which is sufficient to compute
    their squared error. The smallest concentration with the lowest error is flagged as ``chosen``.
    """
    targets = (
        poll_shares(inputs)
        .groupBy(*RUN_KEYS, (col("end_day") - col("field_days")).alias("day"), "slot")
        .agg(
            count("*").alias("n"),
            avg("share").alias("share"),
            var_pop("share").alias("variance"),
        )
    )
    forecasts = explode_options(
        compute_daily_states(inputs, explode(lit(sorted(set(candidates))))), "forward"
    )
    scores = (
        forecasts.join(targets, [*RUN_KEYS, "day", "slot"])
        .groupBy(*RUN_KEYS, "concentration", "n_polls")
        .agg(expr("sum(n * (variance + pow(share - mean, 2))) / sum(n)").alias("mse"))
    )
    run_window = Window.partitionBy(*RUN_KEYS)
    best_candidate = when(
        col("mse") - F.min("mse").over(run_window) <= _ERROR_TIE, col("concentration")
    )
    is_chosen = col("concentration") == F.min("best").over(run_window)
    return (
        scores.withColumn("best", best_candidate)
        .withColumn("chosen", is_chosen)
        .drop("best")
    )


def run_backtest(
    polls: DataFrame, as_of_dates: Sequence[date], test_days: int
) -> DataFrame:
    """Estimate each race from the polls published by each as-of date and compare with subsequent polls."""
    polls_by_horizon = polls.withColumn(
        "horizon", explode(lit(sorted(set(as_of_dates))))
    )
    inputs = build_model_input(
        polls_by_horizon.filter("pub_date <= horizon"), col("horizon")
    )
    test_polls = polls_by_horizon.filter(
        datediff("end_date", "horizon").between(0, test_days - 1)
    )
    observed = (
        explode_answers(test_polls)
        .filter("pct BETWEEN 0 AND 100")
        .groupBy(*RUN_KEYS, "option")
        .agg(count("*").alias("n_test"), (avg("pct") / 100).alias("observed"))
    )
    comparison = explode_options(compute_daily_states(inputs, last_day_only=True)).join(
        observed, [*RUN_KEYS, "option"], "left"
    )
    return comparison.selectExpr(
        "race_id",
        "horizon AS as_of",
        "option",
        "n_polls AS n_used",
        "mean",
        "coalesce(n_test, 0) AS n_test",
        "observed",
        "abs(mean - observed) AS abs_error",
    )
