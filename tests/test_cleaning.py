"""Tests for the poll cleaning rules, using small inputs with hand-computed expected results."""

import pytest

from polltide.operators.polls import assess_polls, from_long, to_long
from polltide.plans import cleaning, quality
from polltide.sources.store import Store
from polltide.sources.workbook import Workbook
from tests.support.results import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    collect_tuples,
)
from tests.support.tables import may_date, poll, make_race_config, rules, write_tables

TIED_SHARES = {"Ana": 50, "Beto": 50}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sheet_rows = [
        *poll("A", {"Ana Luz": 33.3, "Beto": 33.3, "Caro": 20.1, "Dani": 13.3}),
        *poll("B", {"Ana": 40, "Beto": 40, "Caro": "NE", "Dani": 5}),
        *poll("C", TIED_SHARES, start_date=may_date(3)) * 2,
        *poll("D", {"Ana": 60, "Caro": 40}),
        *poll("E", TIED_SHARES, start_date=may_date(4)),
        *poll("F", TIED_SHARES, end_date=None),
        *poll("G", {"Ana": 50}),
        *poll("G", {"Beto": 50}, pub_date=None),
        *poll("H", TIED_SHARES),
        *poll("I", TIED_SHARES, house=" Dudosa "),
        *poll("J", TIED_SHARES),
        *poll(None, TIED_SHARES),
    ]
    rule_rows = rules(
        ("contains", "Ana", "Ana"),
        ("other", "Caro"),
        ("other", "Dani"),
        ("deny_number", "8"),
        ("deny_house", "Dudosa"),
        ("deny_poll", "J"),
    )
    folder = tmp_path_factory.mktemp("polls")
    return write_tables(
        folder,
        poll_sheet=sheet_rows,
        races=[make_race_config(kind="party")],
        race_rules=rule_rows,
    )


def test_each_poll_gets_first_applicable_status(spark, data_dir):
    assert collect_tuples(
        assess_polls(Workbook.read(spark, data_dir)), "poll_no", "poll_id", "fate"
    ) == [
        (1, "A", "kept"),
        (2, "B", "kept"),
        (3, "C", "kept"),
        (4, "D", "contenders"),
        (5, "E", "dates"),
        (6, "F", "dates"),
        (7, "G", "pub_dates"),
        (8, "H", "deny_number"),
        (9, "I", "deny_house"),
    ]


def test_clean_polls_are_aggregated_repaired_and_published(spark, data_dir, tmp_path):
    clean_df = cleaning.polls_clean(spark, data_dir, str(tmp_path))
    rows = index_by_key(collect_rows(clean_df), "poll_id", "option")
    assert rows["A", "Otro"]["pct"] == 33.4
    assert rows["B", "Otro"]["pct"] is None
    assert [rows["C", "Ana"][name] for name in ("pct", "start_date", "field_days")] == [
        100.0,
        may_date(2),
        1,
    ]
    assert collect_tuples(
        Store(spark, str(tmp_path)).read("quarantine"), "poll_id"
    ) == [("G",)]
    assert_same_rows(collect_rows(to_long(from_long(clean_df))), list(rows.values()))


def test_verbatim_polls_skip_missing_shares_and_preserve_whitespace(spark, data_dir):
    rows = index_by_key(
        collect_rows(cleaning.polls_clean_verbatim(spark, data_dir)),
        "poll_id",
        "option",
    )
    assert rows["B", "Otro"]["pct"] == 5.0
    assert rows["I", "Ana"]["house"] == " Dudosa "


def test_totals_are_exact_and_invalid_totals_produce_deny_proposals(
    spark, data_dir, tmp_path
):
    totals_df = quality.poll_totals_check(spark, data_dir, str(tmp_path))
    assert collect_tuples(totals_df, "poll_id", "status") == [
        ("A", "ok"),
        ("B", "unknown"),
        ("C", "over"),
    ]
    proposals_df = Store(spark, str(tmp_path)).read("deny_proposals")
    assert collect_tuples(proposals_df, "rule_kind", "match_text", "total") == [
        ("deny_poll", "C", 200.0)
    ]


def test_funnel_counts_every_row_and_publishes_dropped_rows(spark, data_dir, tmp_path):
    counts = dict(
        collect_tuples(
            cleaning.cleaning_funnel(spark, data_dir, str(tmp_path)), "fate", "n_rows"
        )
    )
    assert (counts["kept"], sum(counts.values())) == (12, 28)
    dropped_rows = collect_tuples(
        Store(spark, str(tmp_path)).read("dropped_rows"), "poll_id", "reason"
    )
    assert len(dropped_rows) == 16
    assert {("J", "deny_poll"), (None, "no_id"), ("D", "contenders")} <= set(
        dropped_rows
    )


def test_rule_usage_counts_matches_on_normalised_names(spark, data_dir):
    assert collect_tuples(
        cleaning.rule_usage(spark, data_dir), "rule_kind", "n_rows"
    ) == [
        ("contains", 1),
        ("deny_house", 2),
        ("deny_number", 2),
        ("deny_poll", 2),
        ("other", 2),
        ("other", 3),
    ]
