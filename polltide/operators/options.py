"""Map the option spellings published by polling houses to the canonical options used in the model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    min_by,
    replace,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from polltide.core.binding import pushdown_barrier
from polltide.core.joins import broadcast_lookup_if_small, flag_matches, join_lookup
from polltide.core.scratch import materialise
from polltide.operators.sheet import (
    filter_allowed_polls,
    join_races,
    required_names,
    get_rule_match_texts,
    select_race_rows,
    build_mode_lookup,
    parse_race_rows,
)
from polltide.settings import OTHER, UNDECIDED
from polltide.sources.workbook import Workbook

SPELLING_KEY = ["race_id", "raw_option"]

# SQL predicates: whether a rule is a rename rule, and whether its match and replacement texts are set.
IS_RENAME_RULE = "rule_kind IN ('alias', 'contains', 'coalition')"
IS_USABLE_RULE = "match_text != '' AND new_text IS NOT NULL"


def build_rename_chains(rules: DataFrame) -> DataFrame:
    """Collect each race's usable alias, contains and coalition rules into a ``chain`` array, in application order.

    Only these rules are collected, since each applies to the previous rule's output. Their number scales with the
    names on a ballot, whereas deny lists grow with the number of polls and are therefore always joined as rows.
    """
    usable_rules = rules.filter(f"{IS_RENAME_RULE} AND {IS_USABLE_RULE}")
    rule = struct("rule_id", "rule_kind", "match_text", "new_text")
    return usable_rules.groupBy("race_id").agg(
        sort_array(collect_list(rule)).alias("chain")
    )


def apply_rule(name: Column, rule: Column) -> Column:
    """Apply a single rename rule to ``name``."""
    kind = rule["rule_kind"]
    match_text = rule["match_text"]
    new_text = rule["new_text"]
    return (
        when(kind == "alias", replace(name, match_text, new_text))
        .when((kind == "contains") & name.contains(match_text), new_text)
        .when((kind == "coalition") & (name == match_text), new_text)
        .otherwise(name)
    )


def rename_options(spellings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``renamed`` by applying the race's rename rules to ``raw_option`` in order."""
    renamed = coalesce(aggregate("chain", "raw_option", apply_rule), "raw_option")
    with_chains = join_lookup(
        spellings, build_rename_chains(rules), ["race_id"], "left"
    )
    return with_chains.withColumn("renamed", renamed).drop("chain")


def with_contender_position(options: DataFrame, races: DataFrame) -> DataFrame:
    """Add the required name count ``n_required`` and ``contender_no``, the 1-based index of ``renamed`` (0 if absent)."""
    required = races.select("race_id", required_names().alias("required"))
    position = array_position("required", col("renamed")).cast("int")
    return (
        join_lookup(options, required, ["race_id"])
        .withColumns({"contender_no": position, "n_required": size("required")})
        .drop("required")
    )


def get_first_rule_values(rules: DataFrame, kind: str) -> DataFrame:
    """Return the ``new_text`` of the first ``kind`` rule per race and option, in a column named after ``kind``."""
    return (
        rules.filter(col("rule_kind") == kind)
        .groupBy("race_id", col("match_text").alias("option"))
        .agg(min_by("new_text", "rule_id").alias(kind))
    )


def harmonise(spellings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``renamed``, the canonical ``option`` it maps to, and that option's ``colour``."""
    catch_all_lookup = (
        rules.filter("rule_kind IN ('other', 'undecided')")
        .groupBy("race_id", col("match_text").alias("renamed"))
        .agg(
            when(bool_or(col("rule_kind") == "other"), OTHER)
            .otherwise(UNDECIDED)
            .alias("option")
        )
    )
    mapped = join_lookup(
        rename_options(spellings, rules),
        catch_all_lookup,
        ["race_id", "renamed"],
        "left",
    )
    options = mapped.withColumn("option", coalesce("option", "renamed"))
    return join_lookup(
        options, get_first_rule_values(rules, "colour"), ["race_id", "option"], "left"
    )


def get_harmonised_spellings(book: Workbook) -> DataFrame:
    """Return each race's distinct spellings with their harmonised names and row counts."""
    spellings = (
        select_race_rows(book).groupBy(*SPELLING_KEY).agg(count("*").alias("n_rows"))
    )
    return harmonise(spellings, book.rules).select(
        *SPELLING_KEY, "renamed", "option", "colour", "n_rows"
    )


def get_harmonised_rows(book: Workbook, verbatim: bool = False) -> DataFrame:
    """Return each race's parsed rows with their harmonised names and contender positions.

    Fields that depend only on the name are computed once per distinct name. Only names with non-default results go into
    the race's ``dictionary`` map, so its size scales with the rules rather than the rows. The join key is the race rather
    than the name, which keeps a poll's rows co-located so that their repeated values compress well in a shuffle.
    """
    setting_cols = [
        "race_id",
        "sheet",
        "cutoff",
        "cutoff_inclusive",
        "key_with_id",
        "race_question",
        "by_party",
    ]
    name = when(col("by_party"), col("party")).otherwise(col("candidate"))
    default_fields = {
        **dict.fromkeys(["raw_option", "renamed", "option"], col("name")),
        "colour": lit(None).cast("string"),
        "contender_no": when(col("n_required").isNotNull(), 0),
        "option_denied": lit(False),
    }
    default_mapping = struct(
        *(value.alias(field) for field, value in default_fields.items())
    )

    name_counts = (
        book.sheet.filter("poll_id IS NOT NULL")
        .groupBy("sheet", "party", "candidate")
        .count()
    )
    spellings = (
        join_races(name_counts, book.races)
        .filter("raw_option IS NOT NULL")
        .withColumn("name", name)
    )
    spellings = flag_matches(
        spellings,
        get_rule_match_texts(book.rules, "deny_option", "raw_option"),
        "option_denied",
    )
    name_mappings = (
        with_contender_position(harmonise(spellings, book.rules), book.races)
        .withColumn(
            "meaning",
            when(
                ~struct(*default_fields).eqNullSafe(default_mapping),
                struct(*default_fields),
            ),
        )
        .groupBy(*setting_cols, "n_required", "name", "meaning")
        .agg((-F.sum("count")).alias("rarity"))
    )
    # Map lookups are linear scans, so put the most frequent names first.
    entries = sort_array(
        collect_list(
            when(col("meaning").isNotNull(), struct("rarity", "name", "meaning"))
        )
    )
    name_lookup = map_from_arrays(entries["name"], entries["meaning"]).alias(
        "dictionary"
    )
    races = materialise(
        name_mappings.groupBy(*setting_cols, "n_required").agg(name_lookup)
    )

    race_rows = join_lookup(
        book.sheet, broadcast_lookup_if_small(races.select(*setting_cols)), ["sheet"]
    ).withColumn("name", name)
    mode_lookup = None if verbatim else build_mode_lookup(book.sheet)
    # Parse before the join, so that each row carries only the name and share its race uses into the shuffle.
    parsed_rows = parse_race_rows(
        filter_allowed_polls(race_rows.filter("name IS NOT NULL"), book.rules),
        verbatim,
        mode_lookup,
    )
    rows = join_lookup(parsed_rows, races.drop(*setting_cols[1:]), ["race_id"])
    mapping = pushdown_barrier(
        coalesce(try_element_at("dictionary", "name"), default_mapping)
    )
    rows = (
        rows.withColumn("meaning", mapping)
        .select("*", "meaning.*")
        .filter("NOT option_denied")
    )
    return rows.drop("name", "dictionary", "meaning", "option_denied")
