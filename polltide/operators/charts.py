"""Build report chart data from the estimates of the built-in model or an external sampler.

``key`` names the column that identifies a chart. An estimate has one row per chart, ``est_date``
and option, with ``run_date``, ``colour``, ``mean``, ``q025`` and ``q975``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from polltide.core.joins import join_lookup
from polltide.functions.labels import format_one_decimal, with_percent_sign
from polltide.functions.numbers import to_whole_percent
from polltide.functions.text import wrap_words
from polltide.operators.options import get_first_rule_values
from polltide.operators.sheet import required_names
from polltide.settings import CATCH_ALL, MARKER_DATE, MARKER_LABEL

# Wrap width, in characters, of the labels at the end of a chart's lines.
LABEL_WIDTH = 10
# Vertical position of the marker's label, as a multiple of the chart's highest mean.
MARKER_HEIGHT = 1.4


def build_estimate_lines(
    estimate: DataFrame, key: str, last_date: Column | None = None
) -> DataFrame:
    """Build the main chart's lines and bands in percent up to the run date, labelling the end of each line.

    Pass each chart's ``last_date``, if known, to avoid the shuffle needed to compute it.
    """
    if last_date is None:
        last_date = F.max("est_date").over(Window.partitionBy(key))
    is_last = col("est_date") == last_date
    lines = estimate.filter("est_date <= run_date").select(
        key,
        "est_date",
        "option",
        "colour",
        (col("mean") * 100).alias("pct"),
        (col("q025") * 100).alias("pct_low"),
        (col("q975") * 100).alias("pct_high"),
        to_whole_percent(col("mean")).alias("pct_round"),
        to_whole_percent(col("q025")).alias("low_round"),
        to_whole_percent(col("q975")).alias("high_round"),
    )
    label = when(is_last, concat(col("pct_round").cast("string"), lit("% "), "option"))
    return lines.withColumn("label", label).withColumn(
        "label_wrapped", wrap_words(col("label"), LABEL_WIDTH)
    )


def combine_chart_layers(
    lines: DataFrame,
    points: DataFrame,
    settings: DataFrame,
    marker_date: date = MARKER_DATE,
) -> DataFrame:
    """Union each race's estimate lines, poll points and marker into one DataFrame, tagged by ``layer``.

    The marker is a labelled vertical line, added for races with an estimate whose report ``settings`` enable it.
    """
    estimate_layer = lines.selectExpr(
        "race_id",
        "'estimate' AS layer",
        "est_date AS chart_date",
        "option",
        "colour",
        "pct",
        "pct_low",
        "pct_high",
        "label_wrapped AS label",
    )
    poll_layer = points.selectExpr(
        "race_id",
        "'poll' AS layer",
        "point_date AS chart_date",
        "option",
        "colour",
        "pct",
        "poll_no",
    )
    marker_columns = {
        "layer": lit("marker"),
        "chart_date": lit(marker_date),
        "label": lit(MARKER_LABEL),
    }
    marker_heights = lines.groupBy("race_id").agg(
        (F.max("pct") * MARKER_HEIGHT).alias("pct")
    )
    marker_layer = marker_heights.join(
        settings.filter("show_marker"), "race_id", "left_semi"
    ).withColumns(marker_columns)
    return estimate_layer.unionByName(poll_layer, allowMissingColumns=True).unionByName(
        marker_layer, allowMissingColumns=True
    )


def build_outlook_bands(estimate: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Build the outlook chart's bands from the run date onwards, using short names and labelling the first day."""
    forecast = estimate.filter("est_date >= run_date")
    short_name = coalesce("short_name", "option")
    label = concat(to_whole_percent(col("mean")).cast("string"), lit(" % "), short_name)
    short_names = get_first_rule_values(
        rules.filter("new_text IS NOT NULL"), "short_name"
    )
    return join_lookup(forecast, short_names, ["race_id", "option"], "left").select(
        key,
        "est_date",
        "option",
        short_name.alias("short_name"),
        "colour",
        "mean",
        "q025",
        "q975",
        when(col("est_date") == col("run_date"), label).alias("label"),
    )


def get_contender_win_probabilities(
    wins: DataFrame, races: DataFrame, colours: DataFrame, key: str
) -> DataFrame:
    """Return every contender's win probability at one ``horizon`` per chart, excluding catch-all options.

    Contenders missing from ``wins`` default to 0. Probabilities aren't renormalised after dropping catch-alls.
    """
    prob_entry = struct(col("option"), col("prob"))
    charts = wins.groupBy(*dict.fromkeys([key, "race_id"]), "horizon").agg(
        collect_list(prob_entry).alias("wins")
    )
    options = coalesce(array_union("wins.option", required_names()), "wins.option")
    probabilities = (
        join_lookup(charts, races.select("race_id", "contenders"), ["race_id"], "left")
        .select(
            key,
            "horizon",
            map_from_entries("wins").alias("probs"),
            explode(options).alias("option"),
        )
        .filter(~col("option").isin(*CATCH_ALL))
        .withColumn("prob", coalesce(try_element_at("probs", "option"), lit(0.0)))
    )
    return probabilities.join(colours, [key, "option"], "left").select(
        key, "option", "horizon", "colour", "prob"
    )


def build_win_bars(probabilities: DataFrame, key: str) -> DataFrame:
    """Build labelled bars from :func:`get_contender_win_probabilities`; ``place`` ranks by descending probability."""
    rank = row_number().over(Window.partitionBy(key).orderBy(desc("prob"), "option"))
    return probabilities.withColumns(
        {
            "place": rank,
            "label": with_percent_sign(format_one_decimal(col("prob") * 100)),
        }
    )
