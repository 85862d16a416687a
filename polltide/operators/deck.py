"""Build each race's report as ordered slides: the cover, the main chart, the win chart and the annex pages."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from polltide.core.joins import join_lookup
from polltide.settings import PARTY_KIND

ANNEX_TITLE = "Encuestas usadas como insumo"
SLIDE_COLUMNS = [
    "race_id",
    "slide_no",
    "slide_kind",
    "page",
    "title",
    "subtitle",
    "chart_title",
    "n_items",
]


def build_slides(
    races: DataFrame,
    headlines: DataFrame,
    main_chart: DataFrame,
    win_chart: DataFrame,
    annex: DataFrame,
) -> DataFrame:
    """Return one row per race and slide, with its headings and its count of chart rows or annex cells.

    Party races have no forecast, so they have no win slide.
    """

    def count_rows_by_race(chart: DataFrame, count_col: str) -> DataFrame:
        return chart.groupBy("race_id").agg(count("*").alias(count_col))

    decks = (
        races.select("race_id", (col("kind") != PARTY_KIND).alias("has_forecast"))
        .join(headlines, "race_id")
        .join(count_rows_by_race(main_chart, "n_points"), "race_id")
        .join(count_rows_by_race(win_chart, "n_bars"), "race_id", "left")
    )
    chart_slides = decks.withColumns(
        {"title": col("chart_heading"), "subtitle": col("chart_subheading")}
    )
    pages = annex.groupBy("race_id", "page").agg(F.sum(size("cells")).alias("n_cells"))
    pages = join_lookup(pages, decks.select("race_id", "has_forecast"), ["race_id"])
    slides_by_kind = {
        "cover": decks.selectExpr(
            "race_id",
            "1L AS slide_no",
            "title",
            "cover_date AS subtitle",
            "0L AS n_items",
        ),
        "estimate": chart_slides.selectExpr(
            "race_id", "2 AS slide_no", "title", "subtitle", "n_points AS n_items"
        ),
        "win": chart_slides.filter("has_forecast").selectExpr(
            "race_id",
            "3 AS slide_no",
            "title",
            "subtitle",
            "win_chart_title AS chart_title",
            "zeroifnull(n_bars) AS n_items",
        ),
        "annex": pages.withColumn("title", lit(ANNEX_TITLE)).selectExpr(
            "race_id",
            "page + if(has_forecast, 3, 2) AS slide_no",
            "page",
            "title",
            "n_cells AS n_items",
        ),
    }
    slide_dfs = (
        df.withColumn("slide_kind", lit(kind)) for kind, df in slides_by_kind.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), slide_dfs
    ).select(*SLIDE_COLUMNS)
