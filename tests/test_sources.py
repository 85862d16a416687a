"""Tests for schema enforcement, scratch tables and the versioned output store."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from polltide.core.files import Folder
from polltide.core.scratch import materialise, create_scratch_folder, scratch_scope
from polltide.sources import store as store_module
from polltide.sources.reports import ReportArchive
from polltide.sources.store import Store, Table
from polltide.sources.tables import SchemaError, conform_to_schema, read_table
from tests.support.results import collect_tuples
from tests.support.tables import may_date


def test_schema_error_reports_all_mismatches(spark):
    with pytest.raises(
        SchemaError, match="form_id is string, not bigint; column created_at is missing"
    ):
        conform_to_schema(
            spark.createDataFrame([], "entry_id bigint, form_id string"),
            "result_entries",
        )


def test_compatible_types_are_cast_and_extra_columns_dropped(spark):
    input_df = spark.createDataFrame(
        [], "extra int, created_at timestamp_ntz, form_id int, entry_id bigint"
    )
    expected_dtypes = [
        ("entry_id", "bigint"),
        ("form_id", "bigint"),
        ("created_at", "timestamp"),
    ]
    assert conform_to_schema(input_df, "result_entries").dtypes == expected_dtypes


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark).removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert not scoped_dir.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=mock_sc))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path), ["key"])


@pytest.fixture
def table(spark):
    return lambda *rows, **table_options: Table(
        spark.createDataFrame(list(rows), "key int, value string"), **table_options
    )


def test_replace_upserts_and_deletes_by_key(store, table):
    store.replace_all(
        {"rows": table((1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"))}
    )
    snapshot_df = store.read("rows")
    changed_keys_df = table((2, ""), (3, ""), (4, ""), (None, "")).rows
    store.replace(changed_keys_df, {"rows": table((2, "x"), (4, "y"), (None, "z"))})
    assert collect_tuples(Store(store.spark, store.root).read("rows")) == [
        (1, "a"),
        (2, "x"),
        (4, "y"),
        (None, "z"),
    ]
    assert snapshot_df.count() == 5


def test_multi_table_write_is_atomic(store, table):
    store.replace_all({"first": table((1, "old")), "second": table((1, "old"))})
    failing_table = Table(
        table((1, "new")).rows.withColumn(
            "value", raise_error("stopped").cast("string")
        )
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.replace_all({"first": table((1, "new")), "second": failing_table})
    assert collect_tuples(store.read("first")) == [(1, "old")]
    store.replace_all({"first": table((1, "new")), "second": table()})
    assert (
        collect_tuples(store.read("first")),
        collect_tuples(store.read("second")),
    ) == ([(1, "new")], [])
    (current_version_dir,) = store.folders("first")
    assert len(store.superseded_folders()) == 2
    assert not current_version_dir.startswith(tuple(store.superseded_folders()))


def test_write_does_not_modify_other_tables(store, table):
    store.replace_all(
        {
            "mine": table((1, "old"), (2, "old")),
            "theirs": table((1, "kept"), (2, "kept")),
        }
    )
    store.replace(table((1, "")).rows, {"mine": table()})
    assert collect_tuples(store.read("mine")) == [(2, "old")]
    store.replace_all({"mine": table((3, "new"))})
    assert collect_tuples(store.read("theirs")) == [(1, "kept"), (2, "kept")]
    assert not store.folders("theirs")[0].startswith(tuple(store.superseded_folders()))


def test_small_batches_do_not_rewrite_large_base_version(spark, store, table):
    def make_large_table(start: int) -> Table:
        return Table(
            spark.range(start, 30_000).selectExpr(
                "int(id) AS key", "md5(string(id)) AS value"
            ),
            ["key"],
        )

    store.replace_all({"rows": make_large_table(0)})
    (base_version_dir,) = store.folders("rows")
    for key in range(45):
        # Every third batch deletes its key, and every batch updates key 0.
        store.replace(
            table((key, ""), (0, "")).rows,
            {"rows": table((0, str(key)), *[(key, "new")][: key % 3])},
        )
        assert (
            store.folders("rows")[0] == base_version_dir
            and len(store.folders("rows")) <= store_module.MAX_VERSIONS
        )
    expected = [(0, "44"), *((key, "new") for key in range(45) if key % 3)]
    assert collect_tuples(store.read("rows").filter("key < 45")) == expected

    while store.folders("rows")[0] == base_version_dir:
        store.replace(make_large_table(45).rows, {"rows": make_large_table(45)})
    assert collect_tuples(store.read("rows").filter("key < 45")) == expected
    assert store.read("rows").count() == 30_000 - 14


def test_duplicate_key_aborts_commit(store, table):
    with pytest.raises(ValueError, match="repeats a key"):
        store.replace_all({"rows": table((1, "a"), (1, "b"), unique=["key"])})
    with pytest.raises(FileNotFoundError):
        store.read("rows")


def test_small_writes_are_compacted(store, table, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 2)
    for batch_id, key in enumerate([1, 2, 1, 3]):
        batch = table((key, str(batch_id)), folders=["key"])
        store.replace(batch.rows, {"rows": batch}, batch_id)
    assert collect_tuples(store.read("rows")) == [(1, "2"), (2, "1"), (3, "3")]
    assert len(store.folders("rows")) == 2
    assert store.has_batch(3) and not store.has_batch(4)


def test_empty_table_preserves_schema(store, table):
    store.replace_all({"rows": table(folders=["key"])})
    assert (store.read("rows").dtypes, store.read("rows").count()) == (
        [("key", "int"), ("value", "string")],
        0,
    )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "primero")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "segundo")
    assert (folder.names(), folder.read_text("commit")) == (["commit"], "primero")


def test_archive_ignores_uncommitted_date_partition(spark, table, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    archive.on(may_date(1)).replace_all({"rows": table((1, "a"))})
    table((1, "half")).write(f"{archive.on(may_date(2)).root}/v000001-0/rows")
    assert collect_tuples(archive.read("rows")) == [(1, "a", may_date(1))]
