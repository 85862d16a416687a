"""Audit views showing what data cleaning changed and why, for the analysts who maintain the polls and rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    transform_values,
    when,
    xxhash64,
)

from polltide.core.joins import broadcast_lookup_if_small, flag_matches, join_lookup
from polltide.core.scratch import materialise
from polltide.functions.numbers import to_decimal, strict_sum
from polltide.operators.options import (
    apply_rule,
    get_harmonised_rows,
    get_harmonised_spellings,
    build_rename_chains,
)
from polltide.operators.polls import (
    KEPT,
    POLL_NO_KEY,
    POLL_KEY,
    identify_polls,
    number_polls,
    repair_dates,
    with_poll_key,
)
from polltide.operators.sheet import (
    ELIGIBLE,
    IN_PERIOD,
    MATCHES_QUESTION,
    RACE_ROW_COLUMNS,
    join_races,
    required_names,
    get_rule_match_texts,
    select_race_rows,
    build_mode_lookup,
    parse_race_rows,
)
from polltide.sources.workbook import Workbook


def audit_contender_coverage(workbook: Workbook) -> DataFrame:
    """Report how many of its race's contenders each poll includes and which ones are missing."""
    rows = with_poll_key(get_harmonised_rows(workbook))
    polls = number_polls(
        rows.groupBy(*POLL_KEY).agg(collect_set("contender_no").alias("named"))
    )
    required = workbook.races.select("race_id", required_names().alias("required"))
    missing = F.filter("required", lambda _, index: ~array_contains("named", index + 1))
    return (
        join_lookup(polls, required, ["race_id"])
        .withColumn("missing", missing)
        .select(
            *POLL_NO_KEY,
            size("required").alias("n_required"),
            (size("required") - size("missing")).alias("n_found"),
            array_join("missing", "|").alias("missing"),
            (size("missing") == 0).alias("complete"),
        )
    )


def coalition_totals(workbook: Workbook) -> DataFrame:
    """Return the published member names, total share and largest member for each poll and coalition."""
    coalitions = workbook.rules.filter("rule_kind = 'coalition'").selectExpr(
        "race_id", "new_text AS renamed"
    )
    rows = flag_matches(
        with_poll_key(get_harmonised_rows(workbook)), coalitions, "allied"
    )
    # A poll's non-coalition rows collapse into a single group, retained only so that the poll gets numbered.
    member_totals = rows.groupBy(
        *POLL_KEY,
        when(col("allied"), col("renamed")).alias("coalition"),
        when(col("allied"), col("raw_option")).alias("member"),
    ).agg(
        strict_sum(to_decimal(col("pct"))).alias("pct"), F.max("pct").alias("largest")
    )

    def aggregate_by_poll(partitioned_df: DataFrame) -> DataFrame:
        sort_key = when(col("largest").isNotNull(), struct(-col("largest"), "member"))
        totals = partitioned_df.groupBy(*POLL_KEY, "coalition").agg(
            array_join(sort_array(collect_list("member")), "|").alias("members"),
            count("member").cast("int").alias("n_members"),
            strict_sum(col("pct")).cast("double").alias("pct"),
            F.min(sort_key)["member"].alias("top_member"),
        )
        coalition_struct = struct(
            "coalition", "members", "n_members", "pct", "top_member"
        )
        coalition_array = collect_list(
            when(col("coalition").isNotNull(), coalition_struct)
        )
        return totals.groupBy(*POLL_KEY).agg(coalition_array.alias("coalitions"))

    return number_polls(member_totals, aggregate_by_poll).select(
        *POLL_NO_KEY, inline("coalitions")
    )


def audit_date_repairs(polls: DataFrame) -> DataFrame:
    """Return each identified poll's fieldwork dates before and after repair, with the repair status."""
    status = (
        when(col("field_days").isNull(), "missing")
        .when(col("field_days") < 0, "reversed")
        .when(col("raw_start") == col("end_date"), "shifted")
        .otherwise("kept")
    )
    fieldwork_columns = ["raw_start", "start_date", "end_date", "field_days"]
    return repair_dates(polls).select(
        *POLL_NO_KEY, *fieldwork_columns, status.alias("status")
    )


def find_duplicate_entries(race_rows: DataFrame) -> DataFrame:
    """Return the polls that have duplicate options or multiple publication dates."""
    option_stats = (
        with_poll_key(race_rows)
        .groupBy(*POLL_KEY, "raw_option")
        .agg(
            expr("count(*) > 1").alias("repeated"),
            expr("min(pct) < max(pct) OR count(pct) NOT IN (0, count(*))").alias(
                "conflicting"
            ),
            # Wrap the date in a struct so that collect_set doesn't drop nulls.
            collect_set(struct("pub_date")).alias("pub_dates"),
        )
    )

    def aggregate_by_poll(partitioned_df: DataFrame) -> DataFrame:
        pub_dates = array_distinct(flatten(collect_set("pub_dates")))
        return partitioned_df.groupBy(*POLL_KEY).agg(
            size(pub_dates).cast("bigint").alias("n_pub_dates"),
            count_if("repeated").alias("n_repeated_options"),
            count_if("conflicting").alias("n_conflicting_options"),
        )

    return (
        number_polls(option_stats, aggregate_by_poll)
        .filter("n_pub_dates > 1 OR n_repeated_options > 0")
        .select(
            *POLL_NO_KEY,
            "poll_id",
            "house",
            "n_pub_dates",
            "n_repeated_options",
            "n_conflicting_options",
        )
    )


def dropped_rows(workbook: Workbook, assessed_polls: DataFrame) -> DataFrame:
    """Return the sheet rows excluded from each race's prepared polls, with the first applicable ``reason``.

    Most are filtered out by their race's settings, so they are split off before the joins with rules and polls.
    Of the rest, only rows that are denied or share a failed poll's fieldwork are parsed and joined to the polls.
    """
    race_rows = join_races(workbook.sheet, workbook.races)
    modes = build_mode_lookup(workbook.sheet)
    ineligible_reason = (
        when(col("poll_id").isNull(), "no_id")
        .when(expr(f"{MATCHES_QUESTION} IS NOT TRUE"), "question")
        .when(expr(f"{IN_PERIOD} IS NOT TRUE"), "cutoff")
    )
    eligibility_results = parse_race_rows(
        race_rows.withColumn("reason", ineligible_reason), modes=modes
    )

    failed_polls = assessed_polls.filter(col("fate") != KEPT).withColumn(
        "start_date", col("raw_start")
    )
    fieldwork_hash = xxhash64("race_id", "start_date", "end_date", "matchup").alias(
        "fieldwork"
    )
    rows = race_rows.filter(ELIGIBLE).select(
        "*", fieldwork_hash, col("poll_id").alias("typed_id")
    )
    rows = flag_matches(
        rows,
        broadcast_lookup_if_small(
            get_rule_match_texts(workbook.rules, "deny_poll", "poll_id")
        ),
        "poll_denied",
    )
    rows = flag_matches(
        rows,
        broadcast_lookup_if_small(
            get_rule_match_texts(workbook.rules, "deny_option", "raw_option")
        ),
        "option_denied",
    )
    rows = flag_matches(
        rows,
        broadcast_lookup_if_small(failed_polls.select(fieldwork_hash)),
        "may_have_failed",
    )
    rows = parse_race_rows(
        rows.filter(
            "poll_denied OR raw_option IS NULL OR option_denied OR may_have_failed"
        ),
        modes=modes,
    )
    rejection_reason = (
        when(col("poll_denied"), "deny_poll")
        .when(col("raw_option").isNull(), "no_option")
        .when(col("option_denied"), "deny_option")
        .otherwise(col("fate"))
    )
    validation_results = join_lookup(
        with_poll_key(rows), failed_polls.select(*POLL_KEY, "fate"), POLL_KEY, "left"
    ).withColumns({"reason": rejection_reason, "poll_id": col("typed_id")})
    columns = [*RACE_ROW_COLUMNS, "sheet", "question", "reason"]
    return (
        eligibility_results.select(*columns)
        .unionByName(validation_results.select(*columns))
        .filter("reason IS NOT NULL")
    )


def count_row_outcomes(assessed_polls: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Count each race's sheet rows by outcome: kept, or the reason they were dropped."""
    kept_counts = assessed_polls.filter(col("fate") == KEPT).select(
        "race_id", "fate", "n_rows"
    )
    dropped_counts = dropped_df.selectExpr("race_id", "reason AS fate", "1L AS n_rows")
    return (
        kept_counts.unionByName(dropped_counts)
        .groupBy("race_id", "fate")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def diff_poll_assessments(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two assessments for the polls kept in either. ``current`` must cover all input rows of ``previous``.

    Polls are joined on their natural key rather than their number, since new polls shift the numbering.
    """

    def select_outcomes(assessed_polls: DataFrame) -> DataFrame:
        shares = sort_array(
            map_entries(transform_values("answers", lambda _, answer: answer["pct"]))
        )
        keyed_polls = assessed_polls.withColumn("start_date", col("raw_start"))
        return keyed_polls.select(*POLL_KEY, "poll_no", "fate", shares.alias("shares"))

    column_mapping = {
        "poll_no": "previous_no",
        "fate": "previous_fate",
        "shares": "previous_shares",
    }
    is_kept = col("fate") == KEPT
    was_kept = col("previous_fate").eqNullSafe(KEPT)
    change_type = (
        when(~was_kept, "added")
        .when(~is_kept, "removed")
        .when(col("shares") != col("previous_shares"), "revised")
        .otherwise("same")
    )
    return (
        join_lookup(
            select_outcomes(current),
            select_outcomes(previous).withColumnsRenamed(column_mapping),
            POLL_KEY,
            "left",
        )
        .filter(is_kept | was_kept)
        .select(
            *POLL_NO_KEY,
            "poll_id",
            "house",
            "previous_no",
            "previous_fate",
            "fate",
            change_type.alias("change"),
        )
    )


def count_rule_hits(workbook: Workbook) -> DataFrame:
    """Count the rows each rule matches in its race or, for a rename rule, the rows it changes."""
    race_rows = join_races(workbook.sheet.filter("poll_id IS NOT NULL"), workbook.races)
    sheet_rows = parse_race_rows(race_rows).withColumn("n_rows", lit(1))
    spellings = materialise(get_harmonised_spellings(workbook))
    match_counts = (
        _count_rows_by_match_text(
            sheet_rows,
            deny_poll="poll_id",
            deny_house="house",
            deny_option="raw_option",
        )
        .unionByName(
            _count_rows_by_match_text(
                identify_polls(select_race_rows(workbook)), deny_number="poll_no"
            )
        )
        .unionByName(
            _count_rows_by_match_text(
                spellings,
                other="renamed",
                undecided="renamed",
                colour="option",
                short_name="option",
            )
        )
    )
    return (
        join_lookup(
            workbook.rules, match_counts, ["race_id", "rule_kind", "match_text"], "left"
        )
        .join(_count_renamed_rows(spellings, workbook.rules), "rule_id", "left")
        .selectExpr(
            "rule_id",
            "race_id",
            "rule_kind",
            "coalesce(n_matched, n_changed, 0) AS n_rows",
        )
    )


def _count_rows_by_match_text(rows: DataFrame, **column_by_kind: str) -> DataFrame:
    """For each given rule kind, sum the row counts by race and value of the column that it matches on."""
    match_keys = [
        struct(
            lit(kind).alias("rule_kind"), col(column).cast("string").alias("match_text")
        )
        for kind, column in column_by_kind.items()
    ]
    return (
        rows.select("race_id", "n_rows", inline(array(*match_keys)))
        .groupBy("race_id", "rule_kind", "match_text")
        .agg(F.sum("n_rows").alias("n_matched"))
    )


def _count_renamed_rows(spellings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows each rename rule changes when the rules are applied in order."""

    def apply_and_track_rule(acc: Column, rule: Column) -> Column:
        new_name = apply_rule(acc["name"], rule)
        fired_rule_ids = when(
            new_name != acc["name"], array_append(acc["fired"], rule["rule_id"])
        )
        return struct(
            new_name.alias("name"),
            fired_rule_ids.otherwise(acc["fired"]).alias("fired"),
        )

    initial_state = struct(
        col("raw_option").alias("name"), array().cast("array<bigint>").alias("fired")
    )
    return (
        join_lookup(spellings, build_rename_chains(rules), ["race_id"])
        .select(
            explode(
                aggregate("chain", initial_state, apply_and_track_rule)["fired"]
            ).alias("rule_id"),
            "n_rows",
        )
        .groupBy("rule_id")
        .agg(F.sum("n_rows").alias("n_changed"))
    )
