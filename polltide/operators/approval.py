"""Build chart series from approval ratings and join the ratings to polls by date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, spark_partition_id

from polltide.core.joins import join_as_of, join_lookup
from polltide.core.numbering import number_rows
from polltide.functions.labels import format_integer, with_percent_sign
from polltide.functions.numbers import to_decimal, finite_or_null
from polltide.operators.polls import POLL_NO_KEY, contender_at, pct_of

# Maps each approval sheet column to the leader it rates.
LEADER_BY_COLUMN = {
    "approval": "national",
    "approval_governor": "governor",
    "approval_mayor": "mayor",
}

# Lower bound of each chart's y-axis; the upper bound is 100% for both.
LEADERS_CHART_FLOOR = 0.0
NATIONAL_CHART_FLOOR = 0.5


def leader_series(approval: DataFrame) -> DataFrame:
    """Return one chart point per dated row and leader, for leaders with at least one rating in the row's sheet."""
    ratings = (
        approval.filter("survey_date IS NOT NULL")
        .withColumnsRenamed(LEADER_BY_COLUMN)
        .unpivot(
            ["sheet", "survey_date"],
            list(LEADER_BY_COLUMN.values()),
            "leader",
            "rating",
        )
        .withColumn("rating", finite_or_null(col("rating")))
    )
    rated_leaders = (
        ratings.filter("rating IS NOT NULL").select("sheet", "leader").distinct()
    )
    points = join_lookup(ratings, rated_leaders, ["sheet", "leader"], "left_semi")
    return points.select(
        "sheet", "survey_date", "leader", *_chart_point_columns(LEADERS_CHART_FLOOR)
    )


def national_series(approval: DataFrame) -> DataFrame:
    """Return the national leader's ratings as chart points, numbered by date within each sheet."""
    # Duplicate rows are interchangeable; breaking ties by source partition lets many duplicates span several tasks.
    ratings = approval.filter("survey_date IS NOT NULL").select(
        "sheet",
        "survey_date",
        finite_or_null(col("approval")).alias("rating"),
        spark_partition_id().alias("origin"),
    )
    points = number_rows(
        ratings, ["sheet"], ["survey_date", "rating", "origin"], "point_no"
    )
    return points.select(
        "sheet", "point_no", "survey_date", *_chart_point_columns(NATIONAL_CHART_FLOOR)
    )


def join_leads_with_approval(
    polls: DataFrame, races: DataFrame, approval: DataFrame
) -> DataFrame:
    """Join each poll's lead to the latest national approval rating in its territory as of the poll's end date."""
    daily_approval = (
        approval.filter("survey_date IS NOT NULL AND approval BETWEEN 0 AND 100")
        .groupBy("sheet", col("survey_date").alias("approval_date"))
        .agg(avg("approval").alias("approval"))
    )
    lead = to_decimal(pct_of(contender_at(1))) - to_decimal(pct_of(contender_at(2)))
    leads = join_lookup(
        polls, races.select("race_id", "sheet", "contenders"), ["race_id"]
    ).select(*POLL_NO_KEY, "sheet", "end_date", lead.cast("double").alias("lead_pts"))
    return join_as_of(
        leads, daily_approval, ["sheet"], "end_date", "approval_date"
    ).drop("sheet")


def _chart_point_columns(y_min: float) -> list[Column]:
    share = col("rating") / 100
    return [
        share.alias("share"),
        with_percent_sign(format_integer(col("rating"))).alias("label"),
        coalesce(share.between(y_min, 1.0), lit(False)).alias("on_chart"),
    ]
