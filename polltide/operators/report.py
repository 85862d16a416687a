"""Report tables for each race: formatted polls, the model result row, the annex and the headlines.

Options vary by race, so the tables come in two formats. The *common* format has five share columns with the
same meaning in every race. The *wide* format has a column per option, stored as ``labels`` and ``cells`` arrays.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    upper,
    year,
)

from polltide.core.joins import join_lookup
from polltide.core.numbering import number_rows
from polltide.functions.dates import (
    format_cover_date,
    format_long_date,
    format_short_date,
    format_spoken_date,
)
from polltide.functions.labels import (
    format_one_decimal,
    format_thousands,
    with_percent_sign,
)
from polltide.functions.numbers import to_decimal, to_whole_percent
from polltide.operators.points import point_pct, build_race_ballots, with_ballot
from polltide.operators.polls import POLL_NO_KEY, contender_at
from polltide.settings import OTHER, UNDECIDED

PAGE_ROWS = 10

# Placeholder for the polling house in the model result row.
RESULT_HOUSE = "RESULTADO"

SHARE_TEXT_COLUMNS = [
    "first_share",
    "second_share",
    "lead_text",
    "third_share",
    "undecided_share",
    "other_share",
]
DETAIL_TEXT_COLUMNS = ["end_text", "n_text", "error_text", "survey_mode"]
ANNEX_COLUMNS = [
    "race_id",
    "position",
    "page",
    "number_text",
    "house",
    *SHARE_TEXT_COLUMNS,
    *DETAIL_TEXT_COLUMNS,
]
SLIDE_TEXT_COLUMNS = ["chart_heading", "chart_subheading", "win_chart_title"]

# Headings for the fixed columns of the wide format.
HEADINGS = {
    "number_text": "N°",
    "house": "Casa Encuestadora",
    "lead_text": "Diferencia ventaja (puntos)",
    "end_text": "Fecha de término",
    "n_text": "Total de entrevistas",
    "error_text": "Error",
    "survey_mode": "Tipo de levantamiento",
}


def with_poll_row_number(polls: DataFrame) -> DataFrame:
    """Add ``row_no``, numbering the polls within each race from oldest to newest."""
    return number_rows(polls, ["race_id"], ["end_date", "poll_no"], "row_no")


def poll_table(polls: DataFrame, races: DataFrame) -> DataFrame:
    """Return row-numbered polls as display rows in the common format."""
    return _format_polls(polls, races).select(
        *POLL_NO_KEY, "row_no", "house", *SHARE_TEXT_COLUMNS, *DETAIL_TEXT_COLUMNS
    )


def build_wide_poll_table(polls: DataFrame, races: DataFrame) -> DataFrame:
    """Return row-numbered polls as display rows in the wide format."""
    return _to_wide(_format_polls(polls, races), ["house"], array()).select(
        "race_id", "row_no", "labels", "cells"
    )


def build_result_rows(
    means: DataFrame, races: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Format each estimate's option means as one row of whole percentages, computing the lead after rounding.

    An estimate is identified by ``race_id`` and any additional ``keys``.
    """
    rows = _format_results(means, races.select("race_id", "contenders"), keys)
    return rows.select("race_id", *keys, "house", *SHARE_TEXT_COLUMNS)


def build_annex_pages(
    polls: DataFrame, means: DataFrame, races: DataFrame
) -> DataFrame:
    """Build each race's paginated annex: its row-numbered polls, then an unnumbered result row from ``means``."""
    return _stack(
        polls, races, _format_results(means, races.select("race_id", "contenders"))
    ).select(*ANNEX_COLUMNS)


def build_full_annex(
    polls: DataFrame,
    means: DataFrame,
    races: DataFrame,
    settings: DataFrame,
    omitted: Sequence[str] = (),
) -> DataFrame:
    """Extend :func:`build_annex_pages` with the wide format, which excludes ``hidden_options`` and ``omitted``."""
    annex = _stack(
        polls, races, _format_results(means, build_race_ballots(polls, races))
    )
    annex = join_lookup(
        annex, settings.select("race_id", "hidden_options"), ["race_id"], "left"
    )
    hidden_options = concat(coalesce("hidden_options", array()), lit(list(omitted)))
    return _to_wide(annex, ["number_text", "house"], hidden_options).select(
        *ANNEX_COLUMNS, "labels", "cells"
    )


def annex_lengths(polls: DataFrame, means: DataFrame) -> DataFrame:
    """Count the rows and pages of each race's annex without reading the annex itself."""
    rows = polls.select("race_id").unionByName(means.select("race_id").distinct())
    return rows.groupBy("race_id").agg(
        count("*").alias("n_rows"), page_of(count("*")).alias("n_pages")
    )


def page_of(row_no: Column) -> Column:
    """Return the annex page number for a row number."""
    return ceil(row_no / PAGE_ROWS).alias("page")


def summarise_polls(polls: DataFrame) -> DataFrame:
    """Return the poll count, earliest fieldwork start and latest fieldwork end for each race with polls."""
    return polls.groupBy("race_id").agg(
        count("*").alias("n_polls"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_poll"),
    )


def headlines(polls: DataFrame, races: DataFrame, as_of: date) -> DataFrame:
    """Build the summary statistics and Spanish text for every race's report cover and headings."""
    n_polls = coalesce("n_polls", lit(0))
    last_poll_text = format_long_date(col("last_poll"))
    election_day = format_spoken_date(col("election_date"))
    return races.join(summarise_polls(polls), "race_id", "left").select(
        "race_id",
        n_polls.alias("n_polls"),
        "first_start",
        "last_poll",
        last_poll_text.alias("last_poll_text"),
        format_cover_date(lit(as_of)).alias("cover_date"),
        concat_ws(" ", lit("ENCUESTAS"), upper("sheet"), year("election_date")).alias(
            "title"
        ),
        concat_ws(" ", lit("Análisis general:"), n_polls, lit("encuestas")).alias(
            "chart_heading"
        ),
        concat(lit("Última encuesta:  "), last_poll_text).alias("chart_subheading"),
        concat(lit("Pronóstico de probabilidad de triunfo\n"), election_day).alias(
            "win_chart_title"
        ),
    )


def _format_share_columns(
    options_col: str,
    get_share: Callable[[Column], Column],
    formatter: Callable[[Column], Column],
) -> dict[str, Column]:
    """Build the common share columns, the lead, and ``share_texts`` for every key of the ``options_col`` map."""

    def format_share(option: Column) -> Column:
        return with_percent_sign(formatter(get_share(option)))

    return {
        "first_share": format_share(contender_at(1)),
        "second_share": format_share(contender_at(2)),
        "third_share": format_share(contender_at(3)),
        "undecided_share": format_share(lit(UNDECIDED)),
        "other_share": format_share(lit(OTHER)),
        "lead_text": formatter(get_share(contender_at(1)) - get_share(contender_at(2))),
        "share_texts": transform_values(
            options_col, lambda option, _: format_share(option)
        ),
    }


def _format_polls(polls: DataFrame, races: DataFrame) -> DataFrame:
    return with_ballot(polls, races).withColumns(
        {
            **_format_share_columns(
                "ballot",
                lambda option: to_decimal(point_pct(option)),
                format_one_decimal,
            ),
            "number_text": col("row_no").cast("string"),
            "end_text": format_short_date(col("end_date")),
            "n_text": format_thousands(col("n_resp")),
            "error_text": with_percent_sign(format_one_decimal(col("margin_error"))),
        }
    )


def _format_results(
    means: DataFrame, race_attributes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    pct_by_option = map_from_entries(
        collect_list(struct("option", to_whole_percent(col("mean"))))
    )
    estimates = means.groupBy("race_id", *keys).agg(pct_by_option.alias("figures"))
    return join_lookup(estimates, race_attributes, ["race_id"]).withColumns(
        {
            **_format_share_columns(
                "figures",
                lambda option: try_element_at("figures", option),
                lambda n: n.cast("string"),
            ),
            **dict.fromkeys(["number_text", *DETAIL_TEXT_COLUMNS], lit("")),
            "house": lit(RESULT_HOUSE),
        }
    )


def _stack(polls: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Append each race's result row to its formatted polls, and add ``position`` and ``page``."""
    result_positions = polls.groupBy("race_id").agg((count("*") + 1).alias("row_no"))
    rows = _format_polls(polls, races).unionByName(
        results.join(result_positions, "race_id"), allowMissingColumns=True
    )
    return rows.withColumns({"position": col("row_no"), "page": page_of(col("row_no"))})


def _to_wide(
    rows: DataFrame, leading_cols: Sequence[str], hidden_options: Column
) -> DataFrame:
    """Add ``labels`` and ``cells``, with the lead after the two favourites and unexpected options last."""
    options = array_except(map_keys("ballot"), hidden_options.cast("array<string>"))
    favourites = array_intersect(F.slice("contenders", 1, 2), options)
    expected = array_intersect(concat("contenders", lit([UNDECIDED, OTHER])), options)
    with_option_groups = rows.withColumns(
        {
            "favourites": favourites,
            "runners_up": array_except(expected, favourites),
            "strays": sort_array(array_except(options, expected)),
        }
    )

    def build_ordered_array(
        fixed_expr: Callable[[str], Column], options_expr: Callable[[str], Column]
    ) -> Column:
        return concat(
            array(*map(fixed_expr, leading_cols)),
            options_expr("favourites"),
            array(fixed_expr("lead_text")),
            options_expr("runners_up"),
            array(*map(fixed_expr, DETAIL_TEXT_COLUMNS)),
            options_expr("strays"),
        )

    labels = build_ordered_array(lambda name: lit(HEADINGS[name]), col)
    cells = build_ordered_array(
        col,
        lambda names: transform(
            names, lambda name: try_element_at("share_texts", name)
        ),
    )
    return with_option_groups.withColumns({"labels": labels, "cells": cells})
