"""Tests for report tables, charts and publishing to the date-partitioned archive."""

from datetime import date
from functools import partial

import pytest

from polltide.plans import deliverables, reports
from polltide.settings import AS_OF
from polltide.sources import wide_csv
from polltide.sources.reports import ReportArchive
from tests.support.results import assert_same_rows, only, collect_rows, collect_tuples
from tests.support.tables import may_date, poll, make_race_config, rules, write_tables


@pytest.fixture(scope="module")
def two_races(tmp_path_factory) -> str:
    shares = {"Ana": 45.25, "Beto": 40, "Caro": 4.75, "No sabe": 7, "Zeta": 3}
    sheet = [
        row
        for day in range(1, 11)
        for row in poll(
            f"P{day}", shares, start_date=may_date(day - 1), end_date=may_date(day)
        )
    ]
    race_rules = rules(
        ("other", "Caro"), ("undecided", "No sabe"), ("short_name", "Ana", "A.")
    )
    races = [make_race_config(1), make_race_config(2, kind="party")]
    return write_tables(
        tmp_path_factory.mktemp("races"),
        poll_sheet=sheet,
        races=races,
        race_rules=race_rules,
    )


def test_outlook_intervals_widen_towards_election_day(spark, two_races):
    outlook_df = reports.chart_election_outlook(spark, two_races)
    rows = collect_rows(
        outlook_df.filter("race_id = 1 AND option = 'Ana'").sort("est_date")
    )
    assert [row["est_date"] for row in rows] == [may_date(day) for day in range(20, 34)]
    widths = [row["q975"] - row["q025"] for row in rows]
    assert widths == sorted(set(widths))
    assert [row["label"] for row in rows[:2]] == [
        f"{round(100 * rows[0]['mean'])} % A.",
        None,
    ]


def test_export_without_polls_reads_back_empty(spark, tmp_path):
    empty_df = spark.createDataFrame(
        [], "race_id bigint, row_no bigint, labels array<string>, cells array<string>"
    )
    wide_csv.WideCsvTable(empty_df).write(str(tmp_path / "csv"))
    assert wide_csv.read_wide_csv(spark, str(tmp_path / "csv")).isEmpty()


def test_rerun_overwrites_only_selected_races(spark, two_races, tmp_path):
    root = str(tmp_path / "reports")
    status_df = deliverables.all_races_daily_report(spark, two_races, root)
    assert collect_tuples(status_df, "race_id", "status", "n_polls", "n_pages") == [
        (1, "ok", 10, 2),
        (2, "ok", 10, 2),
    ]
    store = ReportArchive(spark, root).on(AS_OF)
    party_annex = collect_rows(store.read("annex").filter("race_id = 2"))

    no_polls_dir = write_tables(
        tmp_path / "in",
        poll_sheet=[],
        races=[make_race_config(1), make_race_config(2, kind="party")],
        race_rules=[],
    )
    status_df = deliverables.all_races_daily_report(
        spark, no_polls_dir, root, race_ids=[1]
    )
    assert collect_tuples(status_df, "race_id", "status", "n_polls", "n_pages") == [
        (1, "no_polls", 0, 0)
    ]
    assert_same_rows(collect_rows(store.read("annex")), party_annex)
    assert collect_tuples(store.read("headlines"), "race_id", "n_polls") == [
        (1, 0),
        (2, 10),
    ]
    assert list(
        (tmp_path / "reports").glob(
            f"as_of={AS_OF}/*/annex/kind_slug=party/race_id=2/*.parquet"
        )
    )


@pytest.mark.parametrize("step", [1, -1])
def test_jobs_sharing_output_root_preserve_each_others_rows(
    spark, two_races, tmp_path, step
):
    jobs = [
        deliverables.all_races_daily_report,
        deliverables.party_race_deliverable,
        deliverables.candidate_race_deliverable,
        partial(reports.report_folder_rerun, run_dates=[AS_OF]),
        deliverables.report_deck,
    ]
    store = ReportArchive(spark, str(tmp_path)).on(AS_OF)
    table_names = []
    for job in jobs[::step]:
        job(spark, two_races, str(tmp_path))
        assert set(table_names) <= set(table_names := store.tables())
    for name in (
        "poll_table",
        "deck_slides",
        "annex",
        "estimate",
        "election_estimate",
        "chart_win_probability",
    ):
        assert collect_tuples(store.read(name).select("race_id").distinct()) == [
            (1,),
            (2,),
        ]
    assert store.read("annex").count() == 22


@pytest.fixture(scope="module")
def laid_out_races(tmp_path_factory) -> str:
    """Write polls with four contenders and one unlisted option; race 1 shows the marker, race 2 hides two columns."""
    contenders = ["Ana", "Beto", "Caro", "Dani"]
    shares = dict(zip([*contenders, "Zeta"], (40, 30, 15, 10, 5)))
    sheet = [
        row
        for day in range(1, 11)
        for row in poll(
            f"P{day}", shares, start_date=may_date(day - 1), end_date=may_date(day)
        )
    ]
    races = [
        make_race_config(1, contenders=contenders),
        make_race_config(2, kind="party", contenders=contenders),
        make_race_config(3, sheet="Sur"),
    ]
    settings = [
        {"race_id": 1, "show_marker": True, "hidden_options": ["zeta", None]},
        {"race_id": 2, "hidden_options": ["Zeta", "Beto", "Zeta"]},
        {"race_id": 3, "show_marker": True},
    ]
    data_dir = tmp_path_factory.mktemp("layouts")
    return write_tables(
        data_dir, poll_sheet=sheet, races=races, race_rules=[], report_settings=settings
    )


def test_daily_report_includes_full_annex_and_chart_marker(
    spark, laid_out_races, tmp_path
):
    deliverables.all_races_daily_report(spark, laid_out_races, str(tmp_path))
    store = ReportArchive(spark, str(tmp_path)).on(AS_OF)
    top_rows = collect_tuples(
        store.read("annex").filter("position = 1"), "race_id", "labels", "cells"
    )
    race1_row, race2_row = (dict(zip(labels, cells)) for _, labels, cells in top_rows)
    assert [race1_row[name] for name in ("Beto", "Caro", "Dani", "Zeta")] == [
        "30.0%",
        "15.0%",
        "10.0%",
        "5.0%",
    ]
    assert race2_row == {
        label: cell
        for label, cell in race1_row.items()
        if label not in ("Beto", "Zeta")
    }
    markers = collect_tuples(
        store.read("chart_estimate").filter("layer = 'marker'"),
        "race_id",
        "chart_date",
        "label",
    )
    assert markers == [(1, date(2023, 11, 10), "Definición de\ncandidatos")]


def test_deck_orders_slides_from_cover_to_last_annex_page(
    spark, laid_out_races, tmp_path
):
    cover = ("cover", None, "ENCUESTAS NORTE 2024", "LUNES 20 DE MAYO DE 2024", None, 0)
    headings = (
        None,
        "Análisis general: 10 encuestas",
        "Última encuesta:  10 de mayo 2024",
    )
    annex = ("Encuestas usadas como insumo", None, None)
    # Each of the five options has 20 daily estimates and ten poll results; annex rows have seven non-option cells.
    expected = [
        (1, 1, *cover),
        (1, 2, "estimate", *headings, None, 5 * 20 + 5 * 10 + 1),
        (
            1,
            3,
            "win",
            *headings,
            "Pronóstico de probabilidad de triunfo\nel 2 de junio",
            5,
        ),
        (1, 4, "annex", 1, *annex, 10 * 12),
        (1, 5, "annex", 2, *annex, 12),
        (2, 1, *cover),
        (2, 2, "estimate", *headings, None, 5 * 20 + 5 * 10),
        (2, 3, "annex", 1, *annex, 10 * 10),
        (2, 4, "annex", 2, *annex, 10),
    ]
    assert (
        collect_tuples(deliverables.report_deck(spark, laid_out_races, str(tmp_path)))
        == expected
    )
    assert (
        collect_tuples(
            deliverables.report_deck(spark, laid_out_races, str(tmp_path), race_ids=[2])
        )
        == expected[5:]
    )
    store = ReportArchive(spark, str(tmp_path)).on(AS_OF)
    assert collect_tuples(store.read("deck_slides")) == expected
    ((share,),) = collect_tuples(
        store.read("deck_annex").filter("race_id = 1 AND position = 11"), "first_share"
    )
    assert (1, f"{share} Ana") in collect_tuples(
        store.read("deck_chart_estimate"), "race_id", "label"
    )
