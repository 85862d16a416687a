"""Aggregate each race's rows into numbered, validated polls.

Between jobs, prepared polls are stored in long format, with one row per poll and option. Within a job they have
one row per poll, whose ``answers`` map each option to its ``pct`` and ``colour``. This avoids regrouping for
poll-level operations, which covers most of the checks, the model input and the reports.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from polltide.core.binding import bind_value
from polltide.core.joins import broadcast_lookup_if_small, flag_matches
from polltide.core.numbering import number_rows
from polltide.core.partitioning import repartition_by_keys
from polltide.core.scratch import materialise
from polltide.functions.dates import repair_start_date
from polltide.functions.numbers import to_decimal
from polltide.operators.bundles import OPTION_KEY, pre_aggregate_polls
from polltide.operators.options import get_harmonised_rows
from polltide.operators.sheet import DEFAULT_QUALITY, get_rule_match_texts
from polltide.sources.workbook import Workbook

# Columns that identify a poll within a race, in the sort order used to number polls.
POLL_IDENTITY = [
    "poll_id",
    "house",
    "start_date",
    "end_date",
    "margin_error",
    "n_resp",
    "survey_mode",
    "matchup",
]
POLL_KEY = ["race_id", *POLL_IDENTITY]
POLL_NO_KEY = ["race_id", "poll_no"]
POLL_ATTRIBUTES = [
    "poll_id",
    "house",
    "start_date",
    "end_date",
    "pub_date",
    "field_days",
    "n_resp",
    "margin_error",
    "survey_mode",
    "quality",
]
LONG_COLUMNS = [*POLL_NO_KEY, "option", *POLL_ATTRIBUTES, "colour", "pct"]

KEPT = "kept"

_PARTIAL_AGG_KEY = [*POLL_KEY, "n_required"]


def with_poll_key(rows: DataFrame) -> DataFrame:
    """Set ``poll_id`` to null for races that don't use it in the poll key."""
    return rows.withColumn("poll_id", when(col("key_with_id"), col("poll_id")))


def number_polls(
    cells: DataFrame, condense: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Add ``poll_no``. The input must have one row per poll, unless ``condense`` aggregates it to that grain."""
    return number_rows(cells, ["race_id"], POLL_IDENTITY, "poll_no", condense)


def identify_polls(race_rows: DataFrame) -> DataFrame:
    """Return each race's distinct polls with their poll numbers and row counts."""
    polls = with_poll_key(race_rows).groupBy(*POLL_KEY).agg(count("*").alias("n_rows"))
    return number_polls(polls).select(*POLL_NO_KEY, *POLL_IDENTITY, "n_rows")


def repair_dates(polls: DataFrame) -> DataFrame:
    """Shift the start date of same-day polls and add ``field_days``, keeping the published date in ``raw_start``."""
    start = repair_start_date(col("start_date"), col("end_date"))
    return polls.withColumns(
        {
            "raw_start": col("start_date"),
            "start_date": start,
            "field_days": datediff("end_date", start),
        }
    )


def assess_polls(book: Workbook, verbatim: bool = False) -> DataFrame:
    """Return every poll with its ``answers`` and validation status, ``fate``: kept, or the first check it fails.

    By default, a null share makes its option's sum null. With ``verbatim``, text values are left as entered and
    null shares are skipped instead, though they still count towards the required contenders check.
    """
    partial_aggs = pre_aggregate_polls(
        with_poll_key(get_harmonised_rows(book, verbatim)), _PARTIAL_AGG_KEY
    )
    # Numbering reads its input twice, which this shuffle makes cheap. Salting by source partition spreads out duplicates.
    partial_aggs = repartition_by_keys(
        partial_aggs.withColumn("origin", spark_partition_id()),
        "race_id",
        "house",
        "origin",
    )
    polls = repair_dates(
        number_polls(
            partial_aggs,
            lambda df: _merge_partial_aggregates(df, skip_null_shares=verbatim),
        )
    )
    polls = polls.withColumn("number_text", col("poll_no").cast("string"))
    deny_rules = book.rules.filter("rule_kind IN ('deny_number', 'deny_house')")
    deny_rules = broadcast_lookup_if_small(
        deny_rules.select("race_id", "rule_kind", "match_text")
    )
    polls = flag_matches(
        polls,
        get_rule_match_texts(deny_rules, "deny_number", "number_text"),
        "number_denied",
    )
    polls = flag_matches(
        polls, get_rule_match_texts(deny_rules, "deny_house", "house"), "house_denied"
    )
    status = (
        when(col("number_denied"), "deny_number")
        .when(expr("n_found < n_required"), "contenders")
        .when(expr("field_days IS NULL OR field_days < 0"), "dates")
        .when(col("house_denied"), "deny_house")
        .when(
            expr("pub_date != last_pub_date OR n_dated NOT IN (0, n_rows)"), "pub_dates"
        )
        .otherwise(KEPT)
    )
    return polls.withColumns({"quality": lit(DEFAULT_QUALITY), "fate": status}).select(
        *POLL_NO_KEY,
        *POLL_ATTRIBUTES,
        "answers",
        "raw_start",
        "matchup",
        "last_pub_date",
        "n_rows",
        "fate",
    )


def _merge_partial_aggregates(
    partial_aggs: DataFrame, skip_null_shares: bool
) -> DataFrame:
    """Merge partial aggregates into one row per poll, summing the cells by option."""
    # Spark sorts to collect lists, which is fast only if the first key distinguishes the groups, so lead with a hash.
    polls = partial_aggs.groupBy(
        xxhash64("race_id", "house", "end_date"), *_PARTIAL_AGG_KEY
    ).agg(
        flatten(collect_list("cells")).alias("cells"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_dated").alias("n_dated"),
        F.min("pub_date").alias("pub_date"),
        F.max("last_pub_date").alias("last_pub_date"),
    )
    option_keys = arrays_zip(*(col("cells")[name].alias(name) for name in OPTION_KEY))
    n_found = size(
        array_distinct(F.filter(option_keys, lambda key: key["contender_no"] > 0))
    )
    options = _sum_by_option(col("cells"))
    if skip_null_shares:
        options = F.filter(options, lambda cell: cell["n_shares"] > 0)

    def to_map_entry(cell: Column) -> Column:
        pct = (
            cell["pct"]
            if skip_null_shares
            else when(cell["n_shares"] == cell["n_rows"], cell["pct"])
        )
        return struct(
            cell["option"],
            struct(pct.cast("double").alias("pct"), cell["colour"].alias("colour")),
        )

    answers = map_from_entries(transform(options, to_map_entry))
    return polls.select(
        *_PARTIAL_AGG_KEY,
        n_found.alias("n_found"),
        answers.alias("answers"),
        "n_rows",
        "n_dated",
        "pub_date",
        "last_pub_date",
    )


def _sum_by_option(cells: Column) -> Column:
    """Reduce the ``cells`` array to one element per option, summing counts and shares."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        sums = {name: acc[name] + cell[name] for name in ("n_rows", "n_shares")}
        sums["pct"] = coalesce(
            to_decimal(acc["pct"] + cell["pct"]), acc["pct"], cell["pct"]
        )
        fields = {**{name: acc[name] for name in OPTION_KEY}, **sums}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def sum_sorted_cells(sorted_cells: Column) -> Column:
        def get_group_end(cell: Column, index: Column) -> Column:
            return when(
                ~cell["option"].eqNullSafe(get(sorted_cells, index + 1)["option"]),
                index + 1,
            )

        def sum_slice(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(sorted_cells, start + 2, end - start - 1),
                get(sorted_cells, start),
                merge_cells,
            )

        return bind_value(
            array_compact(transform(sorted_cells, get_group_end)),
            lambda ends: transform(
                ends,
                lambda end, index: sum_slice(
                    coalesce(get(ends, index - 1), lit(0)), end
                ),
            ),
        )

    has_unique_options = size(array_distinct(cells["option"])) == size(cells)
    return when(has_unique_options, cells).otherwise(
        bind_value(sort_array(cells), sum_sorted_cells)
    )


def _answer_entry(pct: Column) -> Column:
    return struct("option", struct(pct.alias("pct"), "colour").alias("answer"))


def _collect_answers(entry: Column) -> Column:
    """Aggregate a poll's entries into its ``answers`` map, with one entry per option."""
    return map_from_entries(collect_list(entry)).alias("answers")


def filter_valid_polls(assessed_polls: DataFrame) -> DataFrame:
    """Return the assessed polls that pass every validation check."""
    return assessed_polls.filter(col("fate") == KEPT).select(
        *POLL_NO_KEY, *POLL_ATTRIBUTES, "answers"
    )


def prepare_polls(book: Workbook, verbatim: bool = False) -> DataFrame:
    """Return one row per valid poll, the input to every check, model and report."""
    return filter_valid_polls(assess_polls(book, verbatim))


def materialise_polls(book: Workbook) -> DataFrame:
    """Materialise the prepared polls for steps that read them more than once, such as the model."""
    return materialise(prepare_polls(book))


def explode_answers(polls: DataFrame) -> DataFrame:
    """Explode ``answers`` into one row per poll and option, replacing it with ``option``, ``pct`` and ``colour``."""
    exploded = polls.select("*", explode("answers").alias("option", "answer"))
    return exploded.select("*", "answer.*").drop("answers", "answer")


def to_long(polls: DataFrame) -> DataFrame:
    """Convert prepared polls to the published long format."""
    return explode_answers(polls).select(*LONG_COLUMNS)


def from_long(rows: DataFrame) -> DataFrame:
    """Convert long-format rows to one row per poll. A duplicate option within a poll is an error."""
    attributes = [
        name for name in rows.columns if name not in ("option", "pct", "colour")
    ]
    return rows.groupBy(*attributes).agg(_collect_answers(_answer_entry(col("pct"))))


def pct_of(option: Column) -> Column:
    """Return a poll's share for an option, or null if the poll didn't ask about it."""
    return try_element_at("answers", option)["pct"]


def contender_at(place: int) -> Column:
    """Return the race's contender at the 1-based index ``place``, or null if it is out of bounds."""
    return get("contenders", place - 1)
