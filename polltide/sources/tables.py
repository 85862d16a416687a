"""Batch and streaming readers for input tables, with schema enforcement."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from polltide.core.concurrency import run_concurrently
from polltide.sources.schemas import SCHEMAS

# Micro-batch size limit when a stream processes a backlog. Spark doesn't split hot keys in a stateful stream, so
# this also bounds how much data a single hot key can send to one task.
BATCH_BYTES = 2 * 1024**3

# Types in the same family are cast on read, since export tools use them interchangeably.
_TYPE_FAMILIES = (IntegralType, FractionalType, (TimestampType, TimestampNTZType))


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, or raise :class:`SchemaError` listing every mismatch."""
    declared_schema = StructType.fromDDL(SCHEMAS[table])
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in declared_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_convertible(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(
            f"Table {table} doesn't match its declared schema: {'; '.join(errors)}"
        )
    return df.selectExpr(
        *(
            f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in declared_schema
        )
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory), preserving predicate pushdown and column pruning."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(read_table(spark, data_dir, table).schema).options(
        maxFileAge="36500d", **rate_limit
    )
    # The file stream source treats a plain path as a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def _is_convertible(actual: DataType, declared: DataType) -> bool:
    same_family = any(
        isinstance(actual, family) and isinstance(declared, family)
        for family in _TYPE_FAMILIES
    )
    return same_family or actual.simpleString() == declared.simpleString()
