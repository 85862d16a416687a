"""Helpers for controlling how rows are partitioned across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if it is unset in local mode."""
    use_default_parallelism = (
        is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    )
    return (
        spark.sparkContext.defaultParallelism
        if use_default_parallelism
        else int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )


def repartition_by_keys(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` into exactly :func:`get_shuffle_partitions` partitions.

    Adaptive query execution coalesces partitions by size. That limits parallelism for steps where small inputs
    are expensive to process, such as running a model or opening files, so the partition count is fixed here.
    """
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def cluster_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` into similarly sized partitions, so that each key is written to few files.

    The source partition id acts as a tiebreaker, so even many duplicate rows are split across partitions.
    """
    return (
        frame.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, "_origin")
        .drop("_origin")
    )
