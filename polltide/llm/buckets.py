"""Hash bucketing to co-locate equal hashes when there is nearly one per word of the corpus.

The per-row shuffle overhead is larger than the hash itself. Each task therefore packs a batch's hashes into one
row of arrays per bucket, and the arrays are only exploded after each bucket is shuffled to its own partition.
"""

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, posexplode, shiftleft
from pyspark.sql.types import StructType

from polltide.core.partitioning import get_shuffle_partitions
from polltide.llm.batches import Columns, map_slices
from polltide.llm.kernels.ragged import run_start_mask, pack_lists

_LOW_BYTE_SHIFTS = (0, 8)


def bucketed_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, Columns]],
    schema_ddl: str,
    counters: Collection[str] = (),
) -> DataFrame:
    """Return one row per entry, with its ``bucket`` (one per shuffle partition) and the ``schema_ddl`` fields.

    ``extract_entries`` maps a slice of ``df`` to a partitioning hash per entry and the entries' fields. Equal
    hashes share a bucket, and grouping by keys that include ``bucket`` needs no extra shuffle.

    ``counters`` names integer fields, other than the first, that change little between consecutive entries. Their
    low bytes are stored in separate arrays, which produces long runs that compress well in the shuffle.
    """
    n_buckets = get_shuffle_partitions(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    field_types = {field.name: field.dataType.simpleString() for field in schema}
    field_types |= {
        f"{name}_{shift}": "tinyint" for name in counters for shift in _LOW_BYTE_SHIFTS
    }

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        hashes, entries = extract_entries(batch)
        for name in counters:
            entries = {**entries, **_split_low_bytes(name, entries[name])}
        buckets = ((hashes.view(np.uint64) >> 32) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
        offsets = np.append(bucket_starts, len(order))
        list_arrays = {
            name: pack_lists(values.take(order), offsets)
            for name, values in entries.items()
        }
        return {"bucket": buckets[order[bucket_starts]], **list_arrays}

    def unpack_field(name: str) -> Column:
        shifts = _LOW_BYTE_SHIFTS if name in counters else ()
        low_bytes = (
            shiftleft(get(f"{name}_{shift}", "place").bitwiseAND(0xFF), shift)
            for shift in shifts
        )
        return sum(low_bytes, get(name, "place")).alias(name)

    arrays_ddl = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in field_types.items()
    )
    first_field, *other_fields = field_types
    return (
        map_slices(df, pack_batch, f"bucket int, {arrays_ddl}")
        .repartitionById(n_buckets, "bucket")
        .select(
            "bucket", *other_fields, posexplode(first_field).alias("place", first_field)
        )
        .select("bucket", first_field, *map(unpack_field, schema.names[1:]))
    )


def _split_low_bytes(name: str, values: np.ndarray) -> Columns:
    low_bytes = {
        f"{name}_{shift}": (values >> shift).astype(np.int8)
        for shift in _LOW_BYTE_SHIFTS
    }
    return {name: values & ~0xFFFF, **low_bytes}
