"""Tests for validation of race settings and rules."""

from polltide.plans.cleaning import race_settings_check
from tests.support.results import collect_tuples
from tests.support.tables import poll, make_race_config, rules, write_tables


def test_reports_each_error_type_without_flagging_valid_rules(spark, tmp_path):
    race_rules = rules(
        ("alias", "Ana Luz", "Ana"),
        ("alias", "Ana Luz", "Ana"),
        ("alias", "Bet", "Beto"),
        ("contains", "", "Ana"),
        ("colour", "Ana", "#111"),
        ("colour", "Ana", "#222"),
        ("other", "Caro"),
        ("other", "Caro"),
        ("deny_option", "Ana"),
        ("color", "Beto", "#333"),
    )
    data_dir = write_tables(
        tmp_path,
        poll_sheet=poll("A", {"Ana": 1})
        + poll("A", {"Ana": 1, "Beto": 2}, sheet="norte"),
        races=[
            make_race_config(1, contenders=["Ana", None, "Beto"]),
            make_race_config(2, sheet="Sur"),
        ],
        race_rules=race_rules + rules(("other", "Caro"), race_id=9),
    )
    assert collect_tuples(race_settings_check(spark, data_dir)) == [
        ("contender_removed", 1, 1008, "Ana"),
        ("contender_renamed", 1, None, "Beto"),
        ("contradicts_earlier_rule", 1, 1005, "Ana"),
        ("race_without_rows", 2, None, "Sur"),
        ("repeats_earlier_rule", 1, 1007, "Caro"),
        ("rule_without_race", 9, 9000, "Caro"),
        ("rule_without_text", 1, 1003, ""),
        ("sheet_without_race", None, None, "norte"),
        ("unknown_kind", 1, 1009, "Beto"),
    ]
