"""Helpers for passing data to NumPy kernels: text in size-bounded Arrow batches, and models by broadcast."""

import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polltide.llm.kernels.ragged import bounded_slices, list_offsets, unpack_strings

# Kernels use tens of bytes of memory per byte of text, so cap each slice. A longer text gets a slice of its own.
SLICE_BYTES = 2 * 1024**2

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitise_text(column: str = "text") -> Column:
    """Sanitise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def make_batch_udf(
    kernel: Callable[..., Columns], schema_ddl: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl`` for each row.

    ``kernel`` takes one Arrow array per argument and returns one array per field. Each call receives at most
    ``slice_size`` bytes or list elements of the first argument, unless a single row exceeds that limit.
    """
    schema = arrow_schema(schema_ddl)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            kernel(*(array[row_slice] for array in arrays))
            for row_slice in _iter_slices(arrays[0], slice_size)
        )
        return pa.concat_arrays(
            [as_batch(result, schema).to_struct_array() for result in results]
        )

    return arrow_udf(process_batch, StructType.fromDDL(schema_ddl))


def select_document_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select ``doc_id`` followed by the fields of ``struct_col``."""
    return docs.select("doc_id", struct_col.alias("description")).select(
        "doc_id", "description.*"
    )


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each size-bounded slice of ``df`` to any number of output rows. Requires a non-null ``text`` column."""
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"], slice_size):
                yield as_batch(kernel(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, schema_ddl)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so that executors don't need the library installed."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays, using the field order and types of ``schema``."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _iter_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    offsets = (
        list_offsets(values)
        if pa.types.is_list(values.type)
        else unpack_strings(values)[1]
    )
    for row_slice in bounded_slices(offsets, max_size):
        yield row_slice
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


class _PickleByValueWrapper:
    """Unpickles as the wrapped object. Broadcasts use plain pickle, which would serialise its class by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
