"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, no matter how late its duplicates arrive.

    Spark's streaming deduplication sends all duplicates of a row to one task, with no partial aggregation before
    the shuffle. Each Arrow batch is therefore deduplicated map-side first, to avoid skew from heavily repeated rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
