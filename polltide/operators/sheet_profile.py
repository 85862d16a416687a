"""Data profiling for the sheets, before any race settings are applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    replace,
    struct,
    to_json,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from polltide.core.components import connected_components
from polltide.core.joins import join_lookup
from polltide.core.scratch import materialise
from polltide.functions.numbers import parse_number

NUMERIC_COLUMNS = ["n_resp", "margin_error", "pct_party", "pct_candidate"]
_FIELDWORK_KEY = ["house", "start_date", "end_date"]

# Sentinel entered in a numeric cell when the polling house didn't report the value.
NOT_STATED = "NE"

# HyperLogLog sketches with 2^14 registers have about 0.8% error on large counts and are nearly exact on small ones.
_SKETCH_BITS = 14


def build_poll_id_inventory(parsed_rows: DataFrame) -> DataFrame:
    """Count the rows, questions and distinct fieldwork keys per sheet and poll id, flagging reused ids."""
    id_usage = parsed_rows.groupBy(
        "sheet", "poll_id", "question", struct(*_FIELDWORK_KEY).alias("fieldwork")
    ).agg(
        count("*").alias("n_rows"),
        F.min("entered_at").alias("first"),
        F.max("entered_at").alias("last"),
    )
    return id_usage.groupBy("sheet", "poll_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("question").alias("n_questions"),
        count_distinct("fieldwork").alias("n_fieldworks"),
        (count_distinct("fieldwork") > 1).alias("reused"),
        F.min("first").alias("first_entered"),
        F.max("last").alias("last_entered"),
    )


def find_unparseable_cells(sheet: DataFrame) -> DataFrame:
    """Return the unparseable values in the raw sheets' numeric columns, with their frequencies."""
    cells = sheet.filter("poll_id IS NOT NULL").unpivot(
        "sheet", NUMERIC_COLUMNS, "column_name", "cell"
    )
    return (
        cells.filter(col("cell").isNotNull() & parse_number(col("cell")).isNull())
        .groupBy("column_name", "cell", (col("cell") == NOT_STATED).alias("sentinel"))
        .agg(count("*").alias("n_rows"), count_distinct("sheet").alias("n_sheets"))
    )


def compute_monthly_coverage(parsed_rows: DataFrame) -> DataFrame:
    """Estimate distinct polls and houses per sheet and month, with subtotals for each and a grand total.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    sketches = (
        parsed_rows.filter("end_date IS NOT NULL")
        .groupBy("sheet", trunc("end_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("sheet", "poll_id"), _SKETCH_BITS).alias("polls"),
            # Hash first, because sketches ignore empty strings.
            hll_sketch_agg(
                when(col("house").isNotNull(), xxhash64("house")), _SKETCH_BITS
            ).alias("houses"),
        )
    )
    level = get(
        lit(["sheet_month", "sheet", "month", "all"]), grouping_id().cast("int")
    )
    totals = sketches.cube("sheet", "month_start").agg(
        level.alias("level"),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("polls")).alias("approx_polls"),
        hll_sketch_estimate(hll_union_agg("houses")).alias("approx_houses"),
    )
    return totals.select(
        "level", "sheet", "month_start", "n_rows", "approx_polls", "approx_houses"
    )


def compute_candidate_premiums(parsed_rows: DataFrame) -> DataFrame:
    """Compute each candidate's average share minus their party's, over the polls that report both."""
    party_window = Window.partitionBy("sheet", "poll_id", "party")
    return (
        parsed_rows.filter("party IS NOT NULL")
        .groupBy(
            "sheet",
            "poll_id",
            replace("party", lit("_"), lit("-")).alias("party"),
            "candidate",
        )
        .agg(
            avg("pct_candidate").alias("candidate_pct"),
            F.sum("pct_party").alias("party_sum"),
            count("pct_party").alias("party_rows"),
        )
        .withColumn(
            "party_pct",
            try_divide(
                *(
                    F.sum(name).over(party_window)
                    for name in ("party_sum", "party_rows")
                )
            ),
        )
        .dropna(subset=["candidate", "candidate_pct", "party_pct"])
        .groupBy("sheet", "party", "candidate")
        .agg(
            count("*").alias("n_surveys"),
            avg("party_pct").alias("party_pct"),
            avg("candidate_pct").alias("candidate_pct"),
        )
        .withColumn("gap", col("candidate_pct") - col("party_pct"))
    )


def group_republished_polls(parsed_rows: DataFrame) -> DataFrame:
    """Group each sheet's poll ids that share a source URL or fieldwork details, directly or transitively.

    Ids that share a match key link to the minimum id rather than pairwise, so the edge count stays linear.
    """
    url_key = when(col("source_url") != "", to_json(struct("source_url")))
    fieldwork_key = when(
        expr(
            "house IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND n_resp IS NOT NULL"
        ),
        to_json(struct(*_FIELDWORK_KEY, "n_resp")),
    )
    polls = materialise(
        parsed_rows.select(
            "sheet", "poll_id", "source_url", *_FIELDWORK_KEY, "n_resp"
        ).distinct()
    )
    match_keys = polls.select(
        "sheet",
        "poll_id",
        explode(array_compact(array(url_key, fieldwork_key))).alias("trait"),
    )
    min_ids = match_keys.groupBy("sheet", "trait").agg(F.min("poll_id").alias("low"))
    edges = join_lookup(match_keys, min_ids, ["sheet", "trait"]).selectExpr(
        "sheet", "poll_id AS high", "low"
    )
    duplicates = connected_components(edges, "sheet").selectExpr(
        "sheet", "high AS poll_id", "low AS group_id"
    )
    duplicate_counts = duplicates.groupBy("sheet", "group_id").agg(
        count("*").alias("n_copies")
    )
    grouped = (
        polls.select("sheet", "poll_id")
        .distinct()
        .join(duplicates, ["sheet", "poll_id"], "left")
        .withColumn("group_id", coalesce("group_id", "poll_id"))
    )
    return join_lookup(
        grouped, duplicate_counts, ["sheet", "group_id"], "left"
    ).selectExpr(
        "sheet",
        "poll_id",
        "group_id",
        "coalesce(n_copies, 0) + 1 AS group_size",
        "poll_id != group_id AS is_copy",
    )
