"""Map-side pre-aggregation of poll rows, so that their shared columns are shuffled and sorted only once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from polltide.core.tasks import register_pickle_by_value
from polltide.functions.numbers import to_decimal

register_pickle_by_value(__name__)

OPTION_KEY = ["option", "colour", "contender_no"]

_PARTIAL_AGG_SCHEMA = """
    n_rows bigint, n_dated bigint, pub_date date, last_pub_date date,
    cells array<struct<
        option: string, colour: string, contender_no: int, n_rows: bigint, n_shares: bigint, pct: decimal(37,18)>>"""


def pre_aggregate_polls(rows: DataFrame, poll_keys: Sequence[str]) -> DataFrame:
    """Aggregate harmonised rows by ``poll_keys`` within each Arrow batch, with per-option totals in ``cells``.

    This is a partial aggregation without a shuffle: a poll that spans several batches produces one row per batch.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pre_aggregate_arrow_table(
                pa.table(batch), list(poll_keys)
            ).to_batches()

    shares = rows.select(
        *poll_keys, *OPTION_KEY, "pub_date", to_decimal(col("pct")).alias("pct")
    )
    return shares.mapInArrow(
        aggregate_batches, f"{_schema_ddl(rows, poll_keys)}, {_PARTIAL_AGG_SCHEMA}"
    )


def _schema_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.select(*columns).dtypes)


def _pre_aggregate_arrow_table(table: pa.Table, poll_keys: list[str]) -> pa.Table:
    polls = (
        table.append_column("row", pa.array(np.arange(len(table))))
        .group_by(poll_keys, use_threads=False)
        .aggregate(
            [
                ("row", "list"),
                ("row", "count"),
                ("pub_date", "count"),
                ("pub_date", "min"),
                ("pub_date", "max"),
            ]
        )
    )
    row_indices = polls["row_list"].combine_chunks()
    option_totals = (
        table.select([*OPTION_KEY, "pct"])
        .take(row_indices.flatten())
        .append_column("poll", row_indices.value_parent_indices())
        .group_by(["poll", *OPTION_KEY], use_threads=False)
        .aggregate([([], "count_all"), ("pct", "count"), ("pct", "sum")])
        .sort_by("poll")
    )
    cells = pa.table(
        {
            **{name: option_totals[name] for name in OPTION_KEY},
            "n_rows": option_totals["count_all"],
            "n_shares": option_totals["pct_count"],
            "pct": option_totals["pct_sum"].cast(table["pct"].type),
        }
    )
    offsets = np.searchsorted(
        option_totals["poll"].to_numpy(), np.arange(len(polls) + 1)
    ).astype(np.int32)
    return pa.table(
        {
            **{name: polls[name] for name in poll_keys},
            "n_rows": polls["row_count"],
            "n_dated": polls["pub_date_count"],
            "pub_date": polls["pub_date_min"],
            "last_pub_date": polls["pub_date_max"],
            "cells": pa.ListArray.from_arrays(
                offsets, cells.to_struct_array().combine_chunks()
            ),
        }
    )
