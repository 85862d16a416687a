"""Scalability tests: the fastest-growing datasets are never duplicated, globally sorted or shuffled once per key."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from polltide.model import influence, walk
from polltide.operators import audit, polls
from polltide.operators.audit import dropped_rows
from polltide.operators.polls import assess_polls
from polltide.plans.deliverables import party_race_deliverable
from polltide.plans.draws import draws_labelled
from polltide.plans.insights import house_influence
from polltide.plans.reports import report_wide_export
from polltide.sources.store import Store, Table
from polltide.sources.wide_csv import WideCsvTable, read_wide_csv
from polltide.sources.workbook import Workbook
from polltide.streaming.capture import stream_entry_votes_join
from tests.support import cluster
from tests.support.results import assert_same_rows, collect_rows, collect_tuples
from tests.support.tables import (
    may_timestamp,
    may_date,
    poll,
    make_race_config,
    rules,
    write_tables,
)

# Simulate large input, where no table is small enough for an automatic broadcast join.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write twelve polls from six houses for a candidate race and a party race, plus one captured form."""
    sheet = []
    for i in range(12):
        shares = {"Ana": 40 + i, "Beto": 40} | ({"Caro": 10} if i % 5 else {})
        sheet += poll(f"P{i}", shares, house=f"H{i % 6}", end_date=may_date(3 + i % 4))
    return write_tables(
        tmp_path_factory.mktemp("growth"),
        poll_sheet=sheet,
        races=[make_race_config(1), make_race_config(2, kind="party")],
        race_rules=rules(
            ("deny_poll", "X"),
            ("deny_option", "X"),
            ("deny_house", "X"),
            ("deny_number", "99"),
        ),
        survey_forms=[
            {
                "form_id": 1,
                "race_id": 1,
                "start_date": may_date(15),
                "end_date": may_date(17),
                "created_at": may_timestamp(18),
            }
        ],
        survey_designs=[{"form_id": 1, "n_resp": 500, "created_at": may_timestamp(18)}],
        result_entries=[{"entry_id": 1, "form_id": 1, "created_at": may_timestamp(18)}],
        result_votes=[
            {"entry_id": 1, "party": name, "pct": 50.0, "created_at": may_timestamp(18)}
            for name in "AB"
        ],
        party_colours=[],
    )


@pytest.fixture
def published(monkeypatch) -> list[Table]:
    """Record every table written during the test."""
    tables, original_write = [], Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, path: tables.append(table) or original_write(table, path),
    )
    return tables


def test_house_influence_reuses_polls_and_is_independent_of_batch_size(
    spark, data_dir, monkeypatch
):
    row_counts, original_fn = [], walk.daily_evidence
    with monkeypatch.context() as patch:
        patch.setattr(
            walk,
            "daily_evidence",
            lambda inputs: row_counts.append(inputs.polls.count())
            or original_fn(inputs),
        )
        baseline = collect_rows(house_influence(spark, data_dir))
    assert len(baseline) == 36 and row_counts == [24]
    monkeypatch.setattr(influence, "HOUSES_PER_BATCH", 4)
    monkeypatch.setattr(influence, "POLLS_PER_BATCH", 5)
    assert_same_rows(collect_rows(house_influence(spark, data_dir)), baseline)


def test_labelled_draws_are_ordered_by_run_without_sort_on_write(
    spark, sample_dir, tmp_path, published
):
    draws_labelled(spark, sample_dir, str(tmp_path))
    assert [table.sort_by for table in published if "theta" in table.rows.columns] == [
        ()
    ]
    run_ids_per_file = [
        pq.read_table(file)["run_id"].to_pylist()
        for file in tmp_path.glob("*/draws/*.parquet")
    ]
    assert any(run_ids_per_file) and all(ids == sorted(ids) for ids in run_ids_per_file)


def test_partitioned_write_creates_one_file_per_key_and_matches_spark_writer(
    spark, tmp_path
):
    keys = ["plain", "a/b=c: 5%", "año", "..", "", None]
    rows = [
        (key, n, [key, None], may_date(n), may_timestamp(n))
        for key in keys
        for n in range(5)
    ]
    df = spark.createDataFrame(
        rows, "key string, n int, cells array<string>, day date, moment timestamp"
    )
    actual_dir = tmp_path / "ours"
    expected_dir = tmp_path / "theirs"
    with cluster.session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        Table(df, ["n"], ["key"]).write(str(actual_dir))
    df.write.partitionBy("key").parquet(str(expected_dir))
    file_partitions = [file.parent.name for file in actual_dir.glob("*/*")]
    assert set(file_partitions) == {
        folder.name for folder in expected_dir.glob("key=*")
    }
    # Null and empty keys share the default partition, and each may write its own file there.
    assert all(
        file_partitions.count(name) <= (2 if "DEFAULT" in name else 1)
        for name in file_partitions
    )
    assert_same_rows(
        *(
            collect_rows(spark.read.parquet(str(folder)))
            for folder in (actual_dir, expected_dir)
        )
    )
    with pytest.raises(FileExistsError):
        Table(df, ["n"], ["key"]).write(str(actual_dir))


def test_cleaning_does_not_shuffle_by_candidate_option_or_poll_id(
    spark, data_dir, monkeypatch
):
    plans = cluster.record_working_table_plans(monkeypatch)
    with cluster.session_settings(spark, NO_AUTO_BROADCAST_CONF):
        assert assess_polls(Workbook.read(spark, data_dir)).count() == 24
    shuffles = [
        line for line in plans[-1].splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(
        name in line
        for line in shuffles
        for name in ("candidate#", "option#", "poll_id#")
    )


def test_stream_join_buffers_entries_and_votes_once_regardless_of_lane_count(
    spark, tmp_path
):
    entries = [
        {"entry_id": entry_id, "created_at": may_timestamp(1)} for entry_id in range(10)
    ]
    votes = entries + entries[:1] * 90
    data_dir = write_tables(
        tmp_path / "in",
        result_entries=entries[1:],
        result_votes=votes,
        party_colours=[],
    )
    store = Store(spark, str(tmp_path / "out"))
    assert stream_entry_votes_join(spark, data_dir, store.root, lanes=50).count() == 9
    write_tables(tmp_path / "in", result_entries=entries[:1], result_votes=entries[:2])
    assert stream_entry_votes_join(spark, data_dir, store.root, lanes=50).count() == 102
    assert [
        store.read(name).count() for name in ("waiting_entries", "waiting_votes")
    ] == [10, 102]


def test_dropped_rows_broadcasts_small_deny_lists(spark, data_dir, capsys):
    workbook = Workbook.read(spark, data_dir)
    assessed_df = assess_polls(workbook)
    with cluster.session_settings(spark, NO_AUTO_BROADCAST_CONF):
        dropped_rows(workbook, assessed_df).explain()
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "_lookup_raw_option" in line
    ]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_party_report_writes_one_file_per_table(spark, data_dir, tmp_path):
    party_race_deliverable(spark, data_dir, str(tmp_path))
    files = tmp_path.glob("*/*/*/kind_slug=party/race_id=2/*")
    assert sorted(file.parents[2].name for file in files) == [
        "annex",
        "chart_estimate",
        "headlines",
    ]


def test_assess_polls_avoids_sort_merge_join_after_numbering(spark, data_dir, capsys):
    with cluster.session_settings(spark, NO_AUTO_BROADCAST_CONF):
        assess_polls(Workbook.read(spark, data_dir)).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_wide_csv_writes_one_file_and_preserves_special_characters(spark, tmp_path):
    rows = [
        (1, row_no, ["N°", "a,b"], [str(row_no), 'say "ñ"\n']) for row_no in (1, 2, 3)
    ]
    df = spark.createDataFrame(
        rows, "race_id bigint, row_no bigint, labels array<string>, cells array<string>"
    )
    with cluster.session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        WideCsvTable(df).write(str(tmp_path / "csv"))
    assert len(list(tmp_path.glob("csv/*/*/*"))) == 1
    cells = collect_tuples(
        read_wide_csv(spark, str(tmp_path / "csv")), "row_no", "label", "cell"
    )
    assert cells == [
        (row_no, *pair)
        for _, row_no, labels, values in rows
        for pair in zip(labels, values)
    ]


def test_wide_export_writes_one_file_per_race(spark, data_dir, tmp_path):
    assert (
        report_wide_export(spark, data_dir, str(tmp_path))
        .filter("position = 1")
        .count()
        == 24
    )
    assert sorted(file.parents[1].name for file in tmp_path.glob("*/csv/*/*/*")) == [
        "race_id=1",
        "race_id=2",
    ]


def test_each_poll_is_aggregated_to_one_row_before_numbering(
    spark, data_dir, monkeypatch
):
    row_counts, original_fn = [], polls.number_polls
    monkeypatch.setattr(
        polls,
        "number_polls",
        lambda df, transform: row_counts.append(df.count())
        or original_fn(df, transform),
    )
    assert assess_polls(Workbook.read(spark, data_dir)).count() == 24
    assert row_counts == [24]


@pytest.mark.parametrize("batch_rows", ["1", "4", "100"])
def test_poll_shares_sum_exactly_across_arrow_batches(spark, tmp_path, batch_rows):
    sheet = poll("P", {"Ana": 0.1, "Beto": 20, "Caro": 5}) * 3 + poll(
        "P", {"Caro": "NE", "Dani": 7}
    )
    workbook = Workbook.read(
        spark,
        write_tables(
            tmp_path, poll_sheet=sheet, races=[make_race_config(1)], race_rules=[]
        ),
    )
    with cluster.session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        (assessed_poll,) = assess_polls(workbook).collect()
    shares = {option: answer.pct for option, answer in assessed_poll.answers.items()}
    assert shares == {"Ana": 0.3, "Beto": 60, "Caro": None, "Dani": 7}
    assert (assessed_poll.n_rows, assessed_poll.fate) == (11, "kept")


def test_dropped_rows_filters_by_rejected_poll_fieldwork_before_joining(
    spark, tmp_path, monkeypatch
):
    complete_shares = {"Ana": 50, "Beto": 50}
    sheet = poll("A", {"Ana": 50}, end_date=may_date(3)) + poll(
        "B", complete_shares, end_date=may_date(3)
    )
    sheet += poll("C", complete_shares, end_date=may_date(4))
    workbook = Workbook.read(
        spark,
        write_tables(
            tmp_path, poll_sheet=sheet, races=[make_race_config(1)], race_rules=[]
        ),
    )
    row_counts = []
    monkeypatch.setattr(
        audit,
        "with_poll_key",
        lambda df: row_counts.append(df.count()) or polls.with_poll_key(df),
    )
    assert collect_tuples(
        dropped_rows(workbook, assess_polls(workbook)), "poll_id", "reason"
    ) == [("A", "contenders")]
    assert row_counts == [3]


def test_reading_many_wide_csv_files_uses_few_tasks(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id AS race_id",
        "1L AS row_no",
        "array('a') AS labels",
        "array(string(id)) AS cells",
    )
    WideCsvTable(df).write(str(tmp_path / "csv"))
    # Simulate a partially written file left by a failed task.
    (tmp_path / "csv/race_id=0/part=0/.draft-0").write_text('"a"\n"lost"\n')
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "read-back")
    try:
        cells = collect_tuples(
            read_wide_csv(spark, str(tmp_path / "csv")), "race_id", "cell"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(cells) == [(race_id, str(race_id)) for race_id in range(200)]
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("read-back")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < 50
    )
