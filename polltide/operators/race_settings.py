"""Validate race settings and rules. Cleaning silently accepts misconfiguration, which can drop a race's polls."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from polltide.core.joins import join_lookup
from polltide.operators.options import IS_RENAME_RULE, IS_USABLE_RULE, rename_options
from polltide.operators.sheet import required_names
from polltide.sources.workbook import Workbook

RULE_KINDS = [
    "deny_poll",
    "deny_number",
    "deny_house",
    "deny_option",
    "alias",
    "contains",
    "coalition",
    "other",
    "undecided",
    "colour",
    "short_name",
]


def find_setting_issues(book: Workbook) -> DataFrame:
    """Return one row per ``issue``, with its race and rule ids where applicable and the offending value."""
    issue_dfs = [
        _find_rule_issues(book),
        _find_sheet_issues(book),
        _find_contender_issues(book),
    ]
    all_issues = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), issue_dfs
    )
    return all_issues.filter("issue IS NOT NULL").select(
        "issue", "race_id", "rule_id", "subject"
    )


def _find_sheet_issues(book: Workbook) -> DataFrame:
    sheets = book.sheet.select("sheet").distinct().withColumn("has_rows", lit(True))
    issue = when(isnull("race_id"), "sheet_without_race").when(
        isnull("has_rows"), "race_without_rows"
    )
    joined = book.races.join(sheets, "sheet", "full")
    return joined.select(issue.alias("issue"), "race_id", col("sheet").alias("subject"))


def _find_contender_issues(book: Workbook) -> DataFrame:
    """Find contenders whose canonical name is changed by their race's rename rules."""
    contenders = book.races.select(
        "race_id", explode(required_names()).alias("raw_option")
    )
    renamed = rename_options(contenders, book.rules).filter("renamed != raw_option")
    return renamed.selectExpr(
        "'contender_renamed' AS issue", "race_id", "raw_option AS subject"
    )


def _find_rule_issues(book: Workbook) -> DataFrame:
    """Report the first check each rule fails. Duplicate rename rules are allowed, because they apply sequentially."""
    rule_key = ["race_id", "rule_kind", "match_text"]
    first_rules = book.rules.groupBy(*rule_key).agg(
        F.min(struct("rule_id", "new_text")).alias("first")
    )
    rules = join_lookup(book.rules, first_rules, rule_key)
    rules = join_lookup(
        rules, book.races.select("race_id", "contenders"), ["race_id"], "left"
    )
    removes_option = col("rule_kind").isin("deny_option", "other", "undecided")
    issue = (
        when(isnull("contenders"), "rule_without_race")
        .when(~col("rule_kind").isin(RULE_KINDS), "unknown_kind")
        .when(expr(IS_RENAME_RULE), when(~expr(IS_USABLE_RULE), "rule_without_text"))
        .when(
            removes_option & array_contains("contenders", col("match_text")),
            "contender_removed",
        )
        .when(
            ~col("new_text").eqNullSafe(col("first.new_text")),
            "contradicts_earlier_rule",
        )
        .when(col("rule_id") > col("first.rule_id"), "repeats_earlier_rule")
    )
    return rules.select(
        issue.alias("issue"), "race_id", "rule_id", col("match_text").alias("subject")
    )
