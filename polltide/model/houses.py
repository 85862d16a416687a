"""House effects: each polling house's bias towards the first contender, estimated jointly across all races.

A poll's lead is modelled as its race's level plus its house's effect, fitted by least squares with a ridge penalty
on the effects. Levels are eliminated analytically, leaving a linear system with one unknown per house. The numbers
of houses and races both grow with the data, so the system is solved by matrix-free conjugate gradients. Each
matrix-vector product takes two joins, and only a few aggregates per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from polltide.core.joins import join_lookup
from polltide.core.scratch import IterationTable, materialise
from polltide.operators.polls import contender_at, pct_of


def aggregate_house_leads(polls: DataFrame, races: DataFrame) -> DataFrame:
    """Return the count ``n`` of polls with a valid lead and their mean ``lead`` in points, per race and house."""
    valid_polls = (
        join_lookup(polls, races.select("race_id", "contenders"), ["race_id"])
        .withColumns(
            {"first": pct_of(contender_at(1)), "second": pct_of(contender_at(2))}
        )
        .filter(
            "house IS NOT NULL AND first BETWEEN 0 AND 100 AND second BETWEEN 0 AND 100"
        )
    )
    aggregates = count("*").alias("n"), avg(col("first") - col("second")).alias("lead")
    return materialise(valid_polls.groupBy("race_id", "house").agg(*aggregates))


def fit_house_effects(
    house_leads: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Fit each house's ``effect`` in points, to within ``tolerance`` of the exact minimiser.

    Each matrix row sums to ``penalty`` and only the diagonal is positive. The error in any effect is therefore
    bounded by the largest absolute residual divided by ``penalty``, which gives the convergence criterion.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    table = IterationTable()
    houses = table.advance(
        _with_race_mean_deviation(house_leads, "lead")
        .groupBy("house")
        .agg(
            F.sum("n").alias("n_polls"),
            count("*").alias("n_races"),
            F.sum("excess").alias("residual"),
            (expr("sum(n * (1 - n / n_race))") + penalty).alias("diagonal"),
        )
    ).withColumns(dict.fromkeys(["effect", "direction", "image"], lit(0.0)))

    # The Chronopoulos and Gear (1989) recurrence computes all of an iteration's inner products in one pass.
    previous_rho = step_size = float("inf")
    while True:
        preconditioned = houses.withColumn("trial", expr("residual / diagonal"))
        houses = table.advance(
            _with_matrix_product(preconditioned, house_leads, penalty)
        )
        max_residual, rho, curvature = houses.selectExpr(
            "max(abs(residual))", "sum(trial * residual)", "sum(trial * response)"
        ).first()
        if max_residual is None or max_residual <= penalty * tolerance:
            return houses.select("house", "n_polls", "n_races", "effect")
        beta = rho / previous_rho
        step_size = rho / (curvature - beta * rho / step_size)
        previous_rho = rho
        direction = col("trial") + beta * col("direction")
        matrix_times_direction = col("response") + beta * col("image")
        houses = houses.withColumns(
            {
                "direction": direction,
                "image": matrix_times_direction,
                "effect": col("effect") + step_size * direction,
                "residual": col("residual") - step_size * matrix_times_direction,
            }
        ).drop("response")


def compute_adjusted_race_leads(
    house_leads: DataFrame, effects: DataFrame
) -> DataFrame:
    """Compute each race's mean lead after subtracting house effects."""
    with_effects = join_lookup(
        house_leads, effects.select("house", "effect"), ["house"]
    )
    return with_effects.groupBy("race_id").agg(
        expr("sum(n * (lead - effect)) / sum(n)").alias("level")
    )


def _with_race_mean_deviation(house_leads: DataFrame, value_col: str) -> DataFrame:
    """Add the race's poll count (``n_race``) and ``n`` times each row's deviation from the race mean (``excess``)."""
    race_means = house_leads.groupBy("race_id").agg(
        F.sum("n").alias("n_race"),
        expr(f"sum(n * {value_col}) / sum(n)").alias("race_mean"),
    )
    return join_lookup(house_leads, race_means, ["race_id"]).withColumn(
        "excess", expr(f"n * ({value_col} - race_mean)")
    )


def _with_matrix_product(
    houses: DataFrame, house_leads: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``trial`` vector."""
    with_trial = join_lookup(house_leads, houses.select("house", "trial"), ["house"])
    deviations = (
        _with_race_mean_deviation(with_trial, "trial")
        .groupBy("house")
        .agg(F.sum("excess").alias("response"))
    )
    return houses.join(deviations, "house").withColumn(
        "response", col("response") + penalty * col("trial")
    )
