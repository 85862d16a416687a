"""Shuffle file cleanup, to reclaim disk space from shuffles several times the size of the corpus."""

from pyspark.sql import DataFrame

from polltide.core.scratch import materialise

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as an intermediate table and have Spark delete its shuffle files once it is written.

    Shuffle files otherwise remain until a later garbage collection, so a job could need disk space for all its
    shuffles at once. They are never read again: if an executor is lost, downstream stages recover from the table.

    ``df`` must not contain a shuffle join where either side may be empty. Spark would then finish without waiting
    for the other side, and delete a shuffle that is still being written.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialise(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
