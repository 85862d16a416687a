"""Tests for leave-one-house-out estimates and poll changes between two report dates."""

import pytest
from pyspark.sql import functions as F

from polltide.model.inputs import build_model_input
from polltide.plans import cleaning, insights
from tests.support.results import index_by_key, collect_rows, collect_tuples
from tests.support.tables import (
    may_timestamp,
    may_date,
    poll,
    make_race_config,
    rules,
    write_tables,
)


def test_excluding_house_can_change_leader_or_remove_option_or_race_estimates(
    spark, tmp_path
):
    sheet = poll("A", {"Ana": 20, "Beto": 70, "Caro": 10}, house="Uno") + poll(
        "B", {"Ana": 50, "Beto": 50}, house=None
    )
    sheet += poll("C", {"Ana": 60, "Beto": 40}, sheet="Sur")
    data_dir = write_tables(
        tmp_path,
        poll_sheet=sheet,
        races=[make_race_config(1), make_race_config(2, sheet="Sur")],
        race_rules=[],
    )
    influence_df = insights.house_influence(spark, data_dir)
    assert collect_tuples(influence_df.drop("mean", "shift")) == [
        (1, "Uno", "Ana", 1, 0.5, "Beto", "Ana"),
        (1, "Uno", "Beto", 1, 0.5, "Beto", "Ana"),
        (1, "Uno", "Caro", 1, None, "Beto", "Ana"),
        (2, "Casa", "Ana", 1, None, "Ana", None),
        (2, "Casa", "Beto", 1, None, "Ana", None),
    ]
    ana_row = index_by_key(collect_rows(influence_df), "race_id", "option")[1, "Ana"]
    assert ana_row["shift"] == pytest.approx(50 - 100 * ana_row["mean"])


def test_late_arriving_poll_changes_which_poll_is_denied_by_number(spark, tmp_path):
    shares = {"Ana": 50, "Beto": 40}
    late_arrival = {"entered_at": may_timestamp(14, 0)}
    sheet = [
        row
        for poll_id in "BCDE"
        for row in poll(poll_id, shares, entered_at=may_timestamp(13, 23.9))
    ]
    sheet += (
        poll("F", {"Ana": 50})
        + poll("G", {"Ana": None, "Beto": 1})
        + poll("H", {"Ana": 1})
    )
    sheet += (
        poll("A", shares, **late_arrival)
        + poll("E", {"Ana": 1}, **late_arrival)
        + poll("F", {"Beto": 40}, **late_arrival)
    )
    sheet += poll("G", {"Ana": 5}, **late_arrival) + poll(
        "I", shares, entered_at=may_timestamp(21, 0)
    )
    data_dir = write_tables(
        tmp_path,
        poll_sheet=sheet,
        races=[make_race_config()],
        race_rules=rules(("deny_number", "2")),
    )
    assert collect_tuples(
        cleaning.poll_changes_between_reports(spark, data_dir).drop("race_id", "house")
    ) == [
        (1, "A", None, None, "kept", "added"),
        (2, "B", 1, "kept", "deny_number", "removed"),
        (3, "C", 2, "deny_number", "kept", "added"),
        (4, "D", 3, "kept", "kept", "same"),
        (5, "E", 4, "kept", "kept", "revised"),
        (6, "F", 5, "contenders", "kept", "added"),
        (7, "G", 6, "kept", "kept", "same"),
    ]
    with pytest.raises(ValueError, match="previous report"):
        cleaning.poll_changes_between_reports(spark, data_dir, previous=may_date(21))
