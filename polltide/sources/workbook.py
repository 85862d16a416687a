"""The three tables that describe published polls: the sheets, their races and the analysts' rules."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from polltide.core.joins import filter_by_keys
from polltide.core.scratch import materialise
from polltide.sources.store import Store
from polltide.sources.tables import conform_to_schema, read_tables

# Sheet columns that are not used by any cleaning step.
FREE_TEXT_COLUMNS = ("source_url", "notes")


@dataclass(frozen=True)
class Workbook:
    """Raw sheet rows with the races and rules that apply to them. ``sheet`` may be a streaming DataFrame."""

    sheet: DataFrame
    races: DataFrame
    rules: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, poll_store: str | None = None
    ) -> Self:
        """Read the three tables, failing if any doesn't match its declared schema.

        If ``poll_store`` is set, sheet rows are read from the store at that path, into which uploads are merged.
        """
        if poll_store:
            sheet = conform_to_schema(
                Store(spark, poll_store).read("poll_sheet"), "poll_sheet"
            )
            return cls(sheet, *read_tables(spark, data_dir, "races", "race_rules"))
        return cls(*read_tables(spark, data_dir, "poll_sheet", "races", "race_rules"))

    def with_sheet(self, sheet: DataFrame) -> Self:
        """Return a copy with ``sheet`` replaced."""
        return replace(self, sheet=sheet)

    def with_races(self, races: DataFrame) -> Self:
        """Return a copy with ``races`` replaced."""
        return replace(self, races=races)

    def races_where(self, condition: Column) -> Self:
        """Return a copy with the races filtered by ``condition``."""
        return self.with_races(self.races.filter(condition))

    def rows_where(self, condition: Column) -> Self:
        """Return a copy with the sheet rows filtered by ``condition``."""
        return self.with_sheet(self.sheet.filter(condition))

    def entered_by(self, as_of: date) -> Self:
        """Return a copy with only the sheet rows entered on or before ``as_of`` (UTC)."""
        return self.rows_where(
            col("entered_at")
            < datetime.combine(as_of + timedelta(days=1), time(tzinfo=UTC))
        )

    def extract(self, races: DataFrame) -> Self:
        """Restrict the workbook to ``races``, materialising their sheet rows so that the filter runs only once."""
        sheet = filter_by_keys(
            self.sheet.drop(*FREE_TEXT_COLUMNS), races.select("sheet")
        )
        return type(self)(
            materialise(sheet),
            races,
            filter_by_keys(self.rules, races.select("race_id")),
        )

    def only_races(self, race_ids: Sequence[int] | None) -> Self:
        """Restrict the workbook to ``race_ids`` (all races if None). The sheet filter is pushed down to the scan."""
        if race_ids is None:
            return self
        race_filter = col("race_id").isin(list(race_ids))
        races = self.races.filter(race_filter)
        # Safe to collect: at most one row per requested id.
        sheets = [race.sheet for race in races.select("sheet").collect()]
        return type(self)(
            self.sheet.filter(col("sheet").isin(sheets)),
            races,
            self.rules.filter(race_filter),
        )
