"""Reader for raw dumps from an external sampler."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from polltide.sources.tables import read_tables


@dataclass(frozen=True)
class SamplerDump:
    """Sampler output: ``runs`` holds each run's column labels, and ``chains`` holds one array of values per draw."""

    runs: DataFrame
    chains: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read both tables, failing if either doesn't match its declared schema."""
        return cls(*read_tables(spark, data_dir, "sampler_runs", "sampler_chains"))

    def draws(self) -> DataFrame:
        """Return the deduplicated draws, since a resumed sampler re-emits some of them."""
        return self.chains.dropDuplicates(["run_id", "sim"])
