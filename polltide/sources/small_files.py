"""Read and write partitioned tables that have many partitions with few rows each.

On a mounted file system, Hadoop without its native library spawns a process for every directory, file and checksum
file it creates, which takes far longer than writing a race's rows. In that case, each task writes its Arrow batches
directly, using the ``partitionBy`` layout. All other storage uses Spark's built-in writers.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from polltide.core.files import Folder
from polltide.core.partitioning import repartition_by_keys
from polltide.core.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark's partition name for null or empty values, and the characters it escapes in other partition values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Approximate size limits for the Arrow batches of paths and file contents that a task emits.
_PATHS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 1024**2


def write_partitioned_parquet(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write ``df`` as Parquet to a new path. Each Spark partition must already be sorted by ``partition_cols``."""
    if mount_path := Folder(df.sparkSession, path).mount_path():
        _write_in_tasks(
            df, Path(mount_path), partition_cols, "snappy.parquet", _save_parquet
        )
    else:
        df.write.partitionBy(*partition_cols).parquet(path)


def write_partitioned_text(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Like :func:`write_partitioned_parquet`, but write the only non-partition column as lines of text."""
    if mount_path := Folder(df.sparkSession, path).mount_path():
        _write_in_tasks(df, Path(mount_path), partition_cols, "txt", _save_text)
    else:
        df.write.partitionBy(*partition_cols).text(path, lineSep="\n")


def read_partitioned_text(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Read each file from :func:`write_partitioned_text` as one ``value``, with ``partition_cols`` as strings.

    Spark's reader runs one listing task per directory, collects all file metadata on the driver, and assigns only a
    few dozen files to each task. On a mounted file system, a fixed number of tasks list and read the files instead.
    """
    # Partition columns are strings, the only type Spark's text source accepts when no partition directories exist.
    schema = ", ".join(f"{name} string" for name in ("value", *partition_cols))
    mount_path = Folder(spark, path).mount_path()
    if not (mount_path and Path(mount_path).is_dir()):
        return spark.read.schema(schema).text(path, wholetext=True)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents, n_bytes = {}, 0
        for file in _iter_paths(batches):
            contents[file] = file.read_bytes()
            n_bytes += len(contents[file])
            if n_bytes >= _BYTES_PER_BATCH:
                yield _build_text_batch(contents, partition_cols)
                contents, n_bytes = {}, 0
        yield _build_text_batch(contents, partition_cols)

    root_df = spark.range(0, 1, numPartitions=1).select(lit(mount_path).alias("path"))
    # Paths are repartitioned after listing to avoid skew, since one key may have many files.
    return _list_paths(_list_paths(root_df, 1), len(partition_cols)).mapInArrow(
        read_files, schema
    )


def _list_paths(parents_df: DataFrame, depth: int) -> DataFrame:
    def list_descendants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = _iter_paths(batches)
        for _ in range(depth):
            paths = (
                path
                for parent in paths
                for path in parent.iterdir()
                if not path.name.startswith((".", "_"))
            )
        while batch_paths := list(map(str, islice(paths, _PATHS_PER_BATCH))):
            yield pa.record_batch({"path": batch_paths})

    return repartition_by_keys(
        parents_df.mapInArrow(list_descendants, "path string"), "path"
    )


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[Path]:
    return (Path(path) for batch in batches for path in batch["path"].to_pylist())


def _build_text_batch(
    contents: dict[Path, bytes], partition_cols: Sequence[str]
) -> pa.RecordBatch:
    columns = {"value": pa.array(contents.values(), pa.binary()).view(pa.string())}
    for depth, name in enumerate(partition_cols, start=-len(partition_cols) - 1):
        values = (file.parts[depth].removeprefix(f"{name}=") for file in contents)
        columns[name] = pa.array(
            [
                None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
                for value in values
            ],
            pa.string(),
        )
    return pa.record_batch(columns)


def _write_in_tasks(
    df: DataFrame,
    root: Path,
    partition_cols: Sequence[str],
    suffix: str,
    save_file: Callable,
) -> None:
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, (partition_dir, group) in enumerate(
            groupby(_split_by_partition(batches, partition_cols), itemgetter(0))
        ):
            # Null and empty values share a partition directory, so a task may write to it twice.
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{index:05d}.{suffix}"
            )
            (root / partition_dir).mkdir(parents=True, exist_ok=True)
            # Readers skip the hidden temp file and a retry replaces the same output file, so no rows are duplicated.
            temp_file = root / partition_dir / f".draft-{uuid.uuid4().hex}"
            save_file((batch for _, batch in group), temp_file)
            temp_file.replace(root / partition_dir / file_name)
        yield from ()

    root.mkdir(parents=True)
    df.mapInArrow(write_files, "unused int").collect()
    (root / "_SUCCESS").touch()


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], partition_cols: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        run_ends = {
            end
            for name in partition_cols
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        data_batch = batch.drop_columns(list(partition_cols))
        for start, end in pairwise(sorted({0, *run_ends})):
            partition_dir = "/".join(
                f"{name}={_escape_partition_value(batch[name][start])}"
                for name in partition_cols
            )
            yield partition_dir, data_batch.slice(start, end - start)


def _escape_partition_value(value: pa.Scalar) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}",
        value.cast(pa.string()).as_py() or _HIVE_DEFAULT_PARTITION,
    )


def _save_parquet(pieces: Iterator[pa.RecordBatch], file: Path) -> None:
    first_batch = next(pieces)
    with pq.ParquetWriter(
        file, first_batch.schema, store_schema=False, write_page_checksum=True
    ) as writer:
        for batch in chain([first_batch], pieces):
            writer.write_batch(batch)


def _save_text(pieces: Iterator[pa.RecordBatch], file: Path) -> None:
    with file.open("wb") as stream:
        for batch in pieces:
            stream.writelines(
                (line or b"") + b"\n"
                for line in batch[0].cast(pa.large_binary()).to_pylist()
            )
