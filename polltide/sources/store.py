"""Publish groups of Parquet tables atomically, so that readers never see a partial write.

Each write goes to its own version folder and becomes visible through a small commit file, written last::

    <root>/v000001-3fa2c1d0/<table>/...    a full snapshot
    <root>/v000002-9b07e4aa/<table>/...    an incremental write: new rows and the keys they replace
    <root>/_commits/000000002.json         the versions that make up each table's current state

A write affects only the tables it names, so several jobs can share a root as long as they don't run concurrently.
An interrupted job leaves an uncommitted folder, and a rerun supersedes earlier output without modifying it. Files
are never overwritten or deleted.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from polltide.core.concurrency import run_concurrently
from polltide.core.files import Folder
from polltide.core.joins import join_lookup
from polltide.core.partitioning import cluster_by_keys, repartition_by_keys
from polltide.core.scratch import resolve_output_folder
from polltide.sources.small_files import write_partitioned_parquet

logger = logging.getLogger(__name__)

# When a table exceeds this many versions, its newest versions are compacted to keep reads cheap.
MAX_VERSIONS = 16
_REPLACED_KEYS = "replaced-keys"
_VERSION_FOLDER_PATTERN = re.compile("v([0-9]+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Table:
    """A DataFrame to publish, with its storage layout.

    ``sort_by`` sorts each file, so that readers can use Parquet statistics to skip to one race or sheet without
    needing a file for each. ``folders`` lists the partition columns. Each partition directory is written by one
    task per value of the SQL expressions in ``split_by``.
    If the written rows contain duplicates on the ``unique`` columns, nothing is published.
    """

    rows: DataFrame
    sort_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    split_by: Sequence[str] = ()
    unique: Sequence[str] = ()

    def write(self, path: str) -> None:
        """Write the rows to ``path``, which must not already exist."""
        df = self.rows
        if self.folders:
            df = repartition_by_keys(df, *self.folders, *map(expr, self.split_by))
            write_partitioned_parquet(
                df.sortWithinPartitions(*self.folders, *self.sort_by),
                path,
                self.folders,
            )
        else:
            (
                df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            ).write.parquet(path)
        if self.unique:
            written_df = df.sparkSession.read.schema(df.schema).parquet(path)
            duplicate = (
                written_df.groupBy(*self.unique).count().filter("count > 1").first()
            )
            if duplicate:
                raise ValueError(f"{path} repeats a key: {duplicate.asDict()}")

    def describe(self) -> dict:
        """Return the schema and layout to record in a commit, so that even an empty table reads back consistently."""
        layout = {
            "sort_by": self.sort_by,
            "folders": self.folders,
            "split_by": self.split_by,
        }
        return {"schema": self.rows.schema.jsonValue(), "layout": layout}


# Tables by name, or functions that each build a group of tables. Groups are built and written concurrently.
Tables = Mapping[str, Table] | Sequence[Callable[[], Mapping[str, Table]]]


class Store:
    """Versioned tables published under one root. ``keys`` are the key columns used to replace rows."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self._commits = Folder(spark, f"{root}/_commits")

    def tables(self) -> list[str]:
        """Return the published table names, or an empty list before the first commit."""
        return sorted(self._state()["tables"])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed and must be skipped on replay."""
        return batch_id <= self._state()["batch_id"]

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's active versions, oldest first."""
        return [
            f"{self.root}/{version['folder']}/{name}"
            for version in self._state()["tables"].get(name, [])
        ]

    def superseded_folders(self) -> list[str]:
        """Return superseded or orphaned folders, which a retention job may delete once they have no readers."""
        state = self._state()
        active_folders = {
            version["folder"]
            for versions in state["tables"].values()
            for version in versions
        }
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch, Folder(self.spark, self.root).names()
            ),
        )
        candidate_folders = [
            match[0] for match in matches if int(match[1]) <= state["number"]
        ]
        return [
            f"{self.root}/{folder}"
            for folder in candidate_folders
            if folder not in active_folders
        ]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table as of the latest commit. Later commits don't affect the returned DataFrame."""
        state = self._state()
        if name not in state["tables"]:
            raise FileNotFoundError(
                f"No table {name} has been published under {self.root}"
            )
        return self._merge(name, state["tables"][name], state["keys"])

    def replace_all(self, tables: Tables) -> None:
        """Atomically replace all rows of ``tables``. Other tables are unaffected."""
        state = self._state()
        state["tables"] |= {
            name: [version] for name, version in self._write(state, tables).items()
        }
        self._commit(state)

    def replace(
        self, keys: DataFrame, tables: Tables, batch_id: int | None = None
    ) -> None:
        """Atomically replace the rows matching ``keys`` in all of ``tables``. Keys with no new rows are deleted.

        Only changed rows are written, and other tables are unaffected. ``batch_id`` is recorded in the same commit.
        """
        state = self._state()
        for name, version in self._write(
            state, tables, keys if state["tables"] else None
        ).items():
            versions = [*state["tables"].get(name, []), version]
            state["tables"][name] = (
                self._fold(state, name, versions)
                if len(versions) > MAX_VERSIONS
                else versions
            )
        if batch_id is not None:
            state["batch_id"] = batch_id
        self._commit(state)

    def _state(self) -> dict:
        number = self._count_commits()
        if not number:
            return {"number": 0, "batch_id": -1, "keys": self.keys, "tables": {}}
        state = json.loads(self._commits.read_text(_commit_file_name(number)))
        return {**state, "keys": self.keys or state["keys"]}

    def _count_commits(self) -> int:
        """Count commits by binary search over their consecutive numbers, since a stream creates too many to list."""
        upper_bound = 1
        while self._commits.has(_commit_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._commits.has(_commit_file_name(number)),
        )

    def _commit(self, state: dict) -> None:
        number = state["number"] + 1
        self._commits.publish_text(
            _commit_file_name(number), json.dumps({**state, "number": number})
        )
        logger.info(
            "Commit %d under %s holds %s", number, self.root, ", ".join(state["tables"])
        )

    def _write(
        self, state: dict, tables: Tables, replaced_keys: DataFrame | None = None
    ) -> dict[str, dict]:
        """Write the tables to a new version folder and return each table's version metadata."""
        folder = f"v{state['number'] + 1:06d}-{uuid.uuid4().hex[:8]}"

        def write_group(
            build_tables: Callable[[], Mapping[str, Table]],
        ) -> dict[str, dict]:
            parts = build_tables()
            run_concurrently(
                self.spark,
                *(
                    partial(parts[name].write, f"{self.root}/{folder}/{name}")
                    for name in parts
                ),
            )
            return {name: part.describe() for name, part in parts.items()}

        def build_key_table() -> dict[str, Table]:
            return (
                {}
                if replaced_keys is None
                else {
                    _REPLACED_KEYS: Table(
                        replaced_keys.select(*state["keys"]).distinct()
                    )
                }
            )

        builders = [lambda: tables] if isinstance(tables, Mapping) else tables
        key_meta, *table_meta = run_concurrently(
            self.spark,
            *(partial(write_group, build) for build in (build_key_table, *builders)),
        )
        return {
            name: {"folder": folder, "parts": {name: group[name], **key_meta}}
            for group in table_meta
            for name in group
        }

    def _fold(self, state: dict, name: str, versions: list[dict]) -> list[dict]:
        """Compact the newest versions into one, starting at the oldest that is no larger than all later ones combined.

        Small versions are compacted together, and a large one is rewritten only once later changes add up to its
        size. Each row is therefore rewritten a logarithmic number of times.
        """
        sizes = [
            Folder(self.spark, f"{self.root}/{version['folder']}/{name}").size()
            for version in versions
        ]
        candidates = (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        )
        start = next(candidates, len(versions) - 2)
        df = self._merge(name, versions[start:], state["keys"])
        layout = versions[-1]["parts"][name]["layout"]
        if layout["sort_by"] and not layout["folders"]:
            df = cluster_by_keys(df, *layout["sort_by"])
        replaced_keys = self._stack(_REPLACED_KEYS, versions[start:]) if start else None
        return [
            *versions[:start],
            self._write(state, {name: Table(df, **layout)}, replaced_keys)[name],
        ]

    def _merge(self, name: str, versions: list[dict], keys: list[str]) -> DataFrame:
        """Merge ``versions``, dropping rows whose key was replaced by a later version."""
        df = self._stack(name, versions)
        if len(versions) > 1:
            replaced_keys = self._stack(_REPLACED_KEYS, versions[1:])
            latest_df = replaced_keys.groupBy(*keys).agg(
                F.min("_age").alias("_replaced_at")
            )
            df = join_lookup(df, latest_df, keys, "left").filter(
                "_replaced_at IS NULL OR _age <= _replaced_at"
            )
        return df.drop("_age", "_replaced_at")

    def _stack(self, part: str, versions: list[dict]) -> DataFrame:
        """Union ``part`` across ``versions``, tagging each row with its version's ``_age`` (0 for the newest)."""
        dfs = []
        for age, version in enumerate(reversed(versions)):
            schema = StructType.fromJson(version["parts"][part]["schema"])
            df = self.spark.read.schema(schema).parquet(
                f"{self.root}/{version['folder']}/{part}"
            )
            dfs.append(df.select(*schema.names, lit(age).alias("_age")))
        return reduce(DataFrame.unionByName, reversed(dfs))


def publish(spark: SparkSession, output_dir: str | None, **tables: Table) -> Store:
    """Atomically publish a job's tables, replacing its previous output, and return the store."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    store.replace_all(tables)
    return store


def _commit_file_name(number: int) -> str:
    return f"{number:09d}.json"
