"""Parse manually entered sheet rows into typed rows for each race."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    lit,
    when,
)

from polltide.core.joins import (
    broadcast_lookup_if_small,
    can_broadcast_lookup,
    join_lookup,
)
from polltide.core.scratch import materialise
from polltide.functions.numbers import parse_count, parse_number, parse_one_decimal
from polltide.functions.text import sentence_case, strip_accents, trim_whitespace
from polltide.settings import PARTY_KIND
from polltide.sources.workbook import Workbook

# Quality grade assigned to every published poll.
DEFAULT_QUALITY = "general"

TYPED_COLUMNS = [
    "sheet",
    "poll_id",
    "house",
    "n_resp",
    "margin_error",
    "survey_mode",
    "pub_date",
    "start_date",
    "end_date",
    "question",
    "matchup",
    "candidate_published",
    "candidate",
    "party",
    "pct_party",
    "pct_candidate",
    "quality",
    "entered_at",
]
RACE_ROW_COLUMNS = [
    "race_id",
    "poll_id",
    "house",
    "start_date",
    "end_date",
    "pub_date",
    "margin_error",
    "n_resp",
    "survey_mode",
    "matchup",
    "raw_option",
    "pct",
    "entered_at",
]

# Predicates for a race's question and start date cutoff; null if the row lacks the tested value.
MATCHES_QUESTION = "(race_question IS NULL OR question = race_question)"
IN_PERIOD = "(cutoff IS NULL OR start_date > cutoff OR (cutoff_inclusive AND start_date = cutoff))"
ELIGIBLE = f"poll_id IS NOT NULL AND {MATCHES_QUESTION} AND {IN_PERIOD}"


def parse_cells(
    sheet: DataFrame, verbatim: bool = False, modes: DataFrame | None = None
) -> DataFrame:
    """Parse numeric columns and normalise names; unparseable numbers become null.

    With ``verbatim``, house and survey mode keep their raw values and the margin of error isn't rounded.
    Pass the result of :func:`build_mode_lookup` as ``modes`` to avoid normalising the survey mode on every row.
    """
    column_exprs = {
        "n_resp": parse_count(col("n_resp")),
        "candidate": trim_whitespace(col("candidate")),
        "pct_party": parse_number(col("pct_party")),
        "pct_candidate": parse_number(col("pct_candidate")),
        "quality": lit(DEFAULT_QUALITY),
    }
    if verbatim:
        column_exprs["margin_error"] = parse_number(col("margin_error"))
    else:
        column_exprs["margin_error"] = parse_one_decimal(col("margin_error"))
        column_exprs["house"] = trim_whitespace(col("house"))
        column_exprs["survey_mode"] = _normalise_mode()
        if modes is not None:
            sheet = join_lookup(sheet, modes, ["survey_mode"], "left")
            column_exprs["survey_mode"] = col("tidy_mode")
    return sheet.withColumns(column_exprs).drop("tidy_mode")


def build_mode_lookup(sheet: DataFrame) -> DataFrame | None:
    """Return a broadcast lookup from raw survey mode to ``tidy_mode``, or None if it is too large to broadcast."""
    modes = materialise(
        sheet.select("survey_mode")
        .distinct()
        .withColumn("tidy_mode", _normalise_mode())
    )
    return broadcast(modes) if can_broadcast_lookup(modes) else None


def _normalise_mode() -> Column:
    return strip_accents(sentence_case(col("survey_mode")))


def parse_sheet(sheet: DataFrame) -> DataFrame:
    """Drop rows with a null poll id and parse the rest."""
    return parse_cells(sheet.filter("poll_id IS NOT NULL"))


def required_names() -> Column:
    """Return a race's distinct non-null contenders, preserving their order."""
    return array_distinct(array_compact("contenders"))


def join_races(sheet: DataFrame, races: DataFrame) -> DataFrame:
    """Join rows to race settings on ``sheet``, adding ``raw_option`` from the party or candidate by race kind."""
    settings = races.select(
        "race_id",
        "sheet",
        "cutoff",
        "cutoff_inclusive",
        "key_with_id",
        col("question").alias("race_question"),
        (col("kind") == PARTY_KIND).alias("by_party"),
    )
    raw_option = when(col("by_party"), col("party")).otherwise(
        trim_whitespace(col("candidate"))
    )
    return join_lookup(
        sheet, broadcast_lookup_if_small(settings), ["sheet"]
    ).withColumn("raw_option", raw_option)


def parse_race_rows(
    race_rows: DataFrame, verbatim: bool = False, modes: DataFrame | None = None
) -> DataFrame:
    """Parse rows joined to a race, adding ``pct`` from the party or candidate share by race kind."""
    share = when(col("by_party"), col("pct_party")).otherwise(col("pct_candidate"))
    return parse_cells(
        race_rows.withColumn("pct", parse_number(share)), verbatim, modes
    )


def get_rule_match_texts(rules: DataFrame, kind: str, column: str) -> DataFrame:
    """Return each race's ``match_text`` values for rules of the given kind, aliased to ``column``."""
    return rules.filter(col("rule_kind") == kind).select(
        "race_id", col("match_text").alias(column)
    )


def filter_allowed_options(race_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows whose option is null or on their race's deny list."""
    denied = get_rule_match_texts(rules, "deny_option", "raw_option")
    return join_lookup(
        race_rows.filter("raw_option IS NOT NULL"), denied, denied.columns, "left_anti"
    )


def filter_allowed_polls(race_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep rows that match their race's question and cutoff and have a poll id that isn't on its deny list."""
    denied = broadcast_lookup_if_small(
        get_rule_match_texts(rules, "deny_poll", "poll_id")
    )
    return join_lookup(race_rows.filter(ELIGIBLE), denied, denied.columns, "left_anti")


def select_race_rows(book: Workbook) -> DataFrame:
    """Filter and parse the sheet rows for each race, including the race's ``key_with_id`` setting."""
    race_rows = filter_allowed_options(
        filter_allowed_polls(join_races(book.sheet, book.races), book.rules), book.rules
    )
    return parse_race_rows(race_rows).select(*RACE_ROW_COLUMNS, "key_with_id")


def get_affected_races(book: Workbook) -> DataFrame:
    """Return the races with at least one eligible row in the workbook."""
    return book.races.join(
        select_race_rows(book).select("race_id").distinct(), "race_id", "left_semi"
    )
