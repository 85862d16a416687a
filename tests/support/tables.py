"""Builders for small input tables. All names and values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from polltide.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table, filling missing columns with null."""
    for table_name, rows in tables.items():
        fields = [column.split() for column in SCHEMAS[table_name].split(",")]
        schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def may_date(day: int) -> date:
    """Return the given day of May 2024; out-of-range days roll over into earlier or later months."""
    return date(2024, 5, 1) + timedelta(days=day - 1)


def may_timestamp(day: int, hour: float = 12) -> datetime:
    """Return the UTC timestamp for the given day and hour of May 2024."""
    return datetime(2024, 5, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def make_race_config(race_id: int = 1, **overrides) -> dict:
    """Build a race config, defaulting to a candidate race between Ana and Beto that uses every row of its sheet."""
    return {
        "race_id": race_id,
        "sheet": "Norte",
        "kind": "candidate",
        "cutoff_inclusive": True,
        "key_with_id": True,
        "zero_fill": True,
        "contenders": ["Ana", "Beto"],
        "election_date": may_date(33),
        **overrides,
    }


def rules(*rule_specs: tuple, race_id: int = 1) -> list[dict]:
    """Build rule rows from (kind, match) or (kind, match, replacement) tuples, preserving their order."""
    columns = ("rule_id", "race_id", "rule_kind", "match_text", "new_text")
    return [
        dict(zip(columns, (1000 * race_id + index, race_id, *rule)))
        for index, rule in enumerate(rule_specs)
    ]


def poll(poll_id: str | None, shares: dict, **cells) -> list[dict]:
    """Build the sheet rows for one poll, with each name and share in both the party and candidate columns."""
    base_row = {
        "sheet": "Norte",
        "poll_id": poll_id,
        "house": "Casa",
        "n_resp": "1000",
        "margin_error": "3.1",
        "survey_mode": "Telefónica",
        "start_date": may_date(1),
        "end_date": may_date(3),
        "pub_date": may_date(4),
        "entered_at": may_timestamp(5),
        **cells,
    }
    share_texts = {
        name: None if share is None else str(share) for name, share in shares.items()
    }
    return [
        {
            **base_row,
            "party": name,
            "candidate": name,
            "pct_party": share_text,
            "pct_candidate": share_text,
        }
        for name, share_text in share_texts.items()
    ]


def make_upload(upload_id: int, body: str, **overrides) -> dict:
    """Build a ``sheet_uploads`` row for one exported file."""
    defaults = {"sheet": "Norte", "file_name": "a.csv", "uploaded_at": may_timestamp(6)}
    return {"upload_id": upload_id, "body": body, **defaults, **overrides}
