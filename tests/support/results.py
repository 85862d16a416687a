"""Helpers for collecting Spark and DuckDB results as plain Python rows and comparing them."""

import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from polltide import statements

Rows = list[dict]


class ExpectedResults:
    """Reference results of the DuckDB statements for the tables in a directory. Each statement runs once."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        self._computed: set[str] = set()
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
            )

    def __call__(self, name: str) -> Rows:
        self.prepare(name)
        return self.query(f"SELECT * FROM {name}")

    def prepare(self, name: str) -> None:
        """Materialise a statement and its dependencies as tables."""
        for statement_name in [*statements.resolve_dependencies(name), name]:
            if statement_name not in self._computed:
                self.define(statement_name, statements.text(statement_name))

    def define(self, name: str, sql: str) -> None:
        """Materialise ``sql`` as the result table of the named statement."""
        self._connection.execute(f"CREATE TABLE {name} AS {sql}")
        self._computed.add(name)

    def query(self, sql: str) -> Rows:
        cursor = self._connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, values)) for values in cursor.fetchall()]


class TypedRows(list):
    """Collected DataFrame rows, with the column names and Spark types stored in ``dtypes``."""

    def __init__(self, df: DataFrame):
        super().__init__(df.toArrow().to_pylist())
        self.dtypes = df.dtypes


def collect_rows(df: DataFrame) -> Rows:
    return TypedRows(df)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=_nulls_last,
    )


def only(rows: Rows, *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: Rows, *columns: str) -> dict[tuple, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return dict(groups)


def index_by_key(rows: Rows, *columns: str) -> dict[tuple, dict]:
    """Index rows by the given columns, which must form a unique key."""
    return {key: row for key, (row,) in group_rows(rows, *columns).items()}


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    for got, want in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(got) == list(want)
        assert _values_match(
            list(got.values()), list(want.values())
        ), f"got {got}, wanted {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _values_match(got, want) -> bool:
    if isinstance(got, list) and isinstance(want, list):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _row_sort_key(row: dict) -> tuple:
    """Build a sort key that compares non-float values first, so rounding error cannot misalign rows."""
    exact_values = [
        repr(
            None
            if isinstance(value, float)
            else value.timestamp() if isinstance(value, datetime) else value
        )
        for value in row.values()
    ]
    return exact_values, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else ""
        for value in row.values()
    ]


def _nulls_last(values: tuple) -> list[tuple]:
    return [(value is None, value) for value in values]
