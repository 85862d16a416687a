"""Read and write CSV tables whose columns vary by race, processing all races in one job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    when,
)

from polltide.core.partitioning import repartition_by_keys
from polltide.functions.csv_text import join_cells, split_cells, split_records, unquote
from polltide.sources.small_files import read_partitioned_text, write_partitioned_text
from polltide.sources.store import Table

# Maximum rows per part. Larger tables are split, each part with a header, so that no task holds an entire race.
PART_ROWS = 50_000


@dataclass(frozen=True)
class WideCsvTable(Table):
    """Rows of ``race_id``, ``row_no``, ``labels`` and ``cells``, published as CSV partitioned by race and part."""

    def write(self, path: str) -> None:
        """Write one file per race and part to ``path``, which must not already exist."""
        row_index = col("row_no") - 1
        header = when(row_index % PART_ROWS == 0, join_cells(col("labels")))
        records_df = self.rows.select(
            "race_id",
            floor(row_index / PART_ROWS).alias("part"),
            "row_no",
            concat_ws("\n", header, join_cells(col("cells"))).alias("record"),
        )
        sorted_df = repartition_by_keys(
            records_df, "race_id", "part"
        ).sortWithinPartitions("race_id", "part", "row_no")
        # Spark's CSV writer uses the same header for every file, so write the formatted records as text.
        write_partitioned_text(sorted_df.drop("row_no"), path, ["race_id", "part"])


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read wide CSV tables in long format: one ``cell`` and its ``label`` per race, ``row_no`` and ``position``."""
    files_df = read_partitioned_text(spark, path, ["race_id", "part"])
    records_df = (
        files_df.withColumns(
            {name: col(name).cast("bigint") for name in ("race_id", "part")}
        )
        .withColumn("records", split_records(col("value")))
        .withColumn("labels", split_cells(get("records", 0)))
        .select(
            "race_id",
            "part",
            "labels",
            posexplode_outer("records").alias("index", "record"),
        )
        .filter("index > 0")
    )
    return records_df.select(
        "*", posexplode(split_cells(col("record"))).alias("column", "cell")
    ).select(
        "race_id",
        (col("part") * PART_ROWS + col("index")).alias("row_no"),
        (col("column") + 1).alias("position"),
        unquote(get("labels", "column")).alias("label"),
        nullif(unquote(col("cell")), lit("")).alias("cell"),
    )
