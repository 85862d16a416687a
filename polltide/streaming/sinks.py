"""Streaming sinks with exactly-once semantics across restarts.

A job stores its tables and checkpoints under one output directory. When restarted on that directory, it resumes
from its checkpoints. Without an ``interval`` it processes all available input and returns; with a trigger
interval, such as '1 minute', it keeps running.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from polltide.core.joins import filter_by_keys
from polltide.core.scratch import materialise, scratch_scope
from polltide.sources.store import Store, Table


class AppendOnlyTable:
    """A Parquet table that a stream appends to. Spark's file sink metadata log hides partially written batches."""

    def __init__(
        self, rows: DataFrame, root: str, name: str, folders: Sequence[str] = ()
    ):
        self._spark: SparkSession = rows.sparkSession
        self._schema = rows.schema
        self._path = f"{root}/{name}"
        writer = rows.writeStream.format("parquet").partitionBy(*folders)
        self.writer = writer.options(
            path=self._path, checkpointLocation=f"{root}/_progress/{name}"
        )

    def read(self) -> DataFrame:
        """Read the rows appended so far as a batch DataFrame."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def stream(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return self._spark.readStream.schema(self._schema).parquet(self._path)


def build_merge_writer(
    rows: DataFrame,
    store: Store,
    name: str,
    merge_fn: Callable[[DataFrame], tuple[DataFrame, Mapping[str, DataFrame]]],
) -> DataStreamWriter:
    """Build a writer that calls ``merge_fn`` per micro-batch to get the keys to replace and each table's new rows.

    ``merge_fn`` receives a static DataFrame, so Spark handles skewed join keys as it does in any batch job.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Fully materialise even a replayed batch, since that is what advances the streaming state.
            changes_df = materialise(batch_df, store.spark)
            if not store.has_batch(batch_id):
                keys_df, tables = merge_fn(changes_df)
                store.replace(
                    keys_df,
                    {
                        table_name: Table(df, store.keys)
                        for table_name, df in tables.items()
                    },
                    batch_id,
                )

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{store.root}/_progress/{name}")


def build_upsert_writer(rows: DataFrame, store: Store, name: str) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation."""
    return build_merge_writer(
        rows, store, name, lambda changes_df: (changes_df, {name: changes_df})
    )


def union_stored_rows(batch_df: DataFrame, store: Store, name: str) -> DataFrame:
    """Union a batch with the stored rows that have the same keys, keeping only the batch's columns."""
    if name not in store.tables():
        return batch_df
    return batch_df.unionByName(
        filter_by_keys(store.read(name), batch_df.select(*store.keys)).select(
            *batch_df.columns
        )
    )


def run_streams(*writers: DataStreamWriter, interval: str | None = None) -> None:
    """Run the streaming queries concurrently until all terminate; if one fails, stop the rest and raise."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
