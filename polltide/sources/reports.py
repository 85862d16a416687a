"""The report archive: one folder per report date, with subfolders by table, kind and race."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from polltide.core.files import Folder
from polltide.core.joins import broadcast_lookup_if_small, join_lookup
from polltide.functions.text import snake_case
from polltide.sources.schemas import SCHEMAS
from polltide.sources.store import Store, Table
from polltide.sources.tables import read_table

_DATE_PREFIX = "as_of="
_MAX_SLUG_LENGTH = 64
_POLLS_PER_FILE = 100_000


class ReportArchive:
    """All reports under one root folder. Each date has its own store, so a run cannot modify other dates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def on(self, as_of: date) -> Store:
        """Return the store for a report date, in which overwrites are scoped by table and race."""
        return Store(self.spark, f"{self.root}/{_DATE_PREFIX}{as_of}", ["race_id"])

    def dates(self) -> list[date]:
        """List the dates that have a committed report."""
        names = [
            name
            for name in Folder(self.spark, self.root).names()
            if name.startswith(_DATE_PREFIX)
        ]
        folder_dates = [
            date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in names
        ]
        return [as_of for as_of in folder_dates if self.on(as_of).tables()]

    def read(self, name: str) -> DataFrame:
        """Union a table across all report dates that contain it, adding the date as an ``as_of`` column."""
        stores = {as_of: self.on(as_of) for as_of in self.dates()}
        dfs = [
            store.read(name).withColumn("as_of", lit(as_of))
            for as_of, store in stores.items()
            if name in store.tables()
        ]
        if not dfs:
            raise FileNotFoundError(
                f"No table {name} has been published under {self.root}"
            )
        return reduce(DataFrame.unionByName, dfs)


def read_report_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-race report settings, or return an empty DataFrame if the table is missing."""
    if Folder(spark, data_dir).has("report_settings.parquet"):
        return read_table(spark, data_dir, "report_settings")
    return spark.createDataFrame([], SCHEMAS["report_settings"]).limit(0)


def partition_by_kind_and_race(
    df: DataFrame, races: DataFrame, row_number_col: str | None = None
) -> Table:
    """Partition a table by ``kind_slug`` and ``race_id``, adding each race's ``sheet`` and ``kind``.

    Paths use only a sanitised slug; the original names, which may contain any character, are stored in the files.
    Pass ``row_number_col`` for tables that grow with the poll count, so large races are split across multiple files.
    """
    slug = substring(snake_case(col("kind")), 1, _MAX_SLUG_LENGTH).alias("kind_slug")
    enriched_df = join_lookup(
        df,
        broadcast_lookup_if_small(races.select("race_id", "sheet", "kind", slug)),
        ["race_id"],
    )
    sort_cols = [row_number_col] if row_number_col else []
    file_index_exprs = [
        f"coalesce({name}, 0) div {_POLLS_PER_FILE}" for name in sort_cols
    ]
    return Table(
        enriched_df,
        sort_by=sort_cols,
        folders=["kind_slug", "race_id"],
        split_by=file_index_exprs,
    )
