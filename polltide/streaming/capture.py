"""Streaming jobs that process results and corrections from the capture database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

from polltide.core.joins import broadcast_if_small, join_lookup, filter_by_keys
from polltide.core.partitioning import get_shuffle_partitions
from polltide.core.scratch import materialise, resolve_output_folder
from polltide.operators.capture import with_party_colour
from polltide.sources.store import Store
from polltide.sources.tables import read_table, stream_table
from polltide.streaming.sinks import build_merge_writer, run_streams, union_stored_rows

# Maximum difference between the creation times of a vote and its entry for the two to be joined.
JOIN_WINDOW = "INTERVAL 1 HOUR"
JOINED_COLUMNS = [
    "entry_id",
    "form_id",
    "entry_at",
    "vote_at",
    "party",
    "pct",
    "colour",
]


def stream_latest_entry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each form's latest entries, with the number of entries they supersede."""
    store = Store(spark, resolve_output_folder(spark, output_dir), ["form_id"])
    entries = stream_table(spark, data_dir, "result_entries", files_per_batch).dropna(
        subset=["form_id", "created_at"]
    )

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        combined_df = union_stored_rows(
            batch_df.withColumn("n_superseded", lit(0).cast("bigint")), store, "entries"
        )
        return batch_df, {"entries": _get_latest_entries(combined_df)}

    run_streams(
        build_merge_writer(entries, store, "entries", merge_batch), interval=interval
    )
    return store.read("entries")


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each form's latest entries, adding newly superseded entries to the stored ``n_superseded`` count."""
    counts = entries.groupBy("form_id", "created_at").agg(
        count("*").alias("n"), F.max("n_superseded").alias("before")
    )
    latest_df = counts.groupBy("form_id").agg(
        F.max("created_at").alias("created_at"),
        expr("max(before) + sum(n) - max_by(n, created_at)").alias("n_superseded"),
    )
    return join_lookup(
        entries.drop("n_superseded"), latest_df, ["form_id", "created_at"]
    )


def stream_entry_votes_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    lanes: int | None = None,
) -> DataFrame:
    """Join each vote to its entry, regardless of arrival order, and append the result to a table.

    Join state never expires, so late rows still match. Each row is buffered once, in a state table committed with
    the output, and each batch looks up only its own entry ids. An entry with more than one task's share of a
    batch's votes is salted into up to ``lanes`` buckets, which defaults to the number of shuffle partitions.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir), ["entry_id"])
    entries = stream_table(
        spark, data_dir, "result_entries", files_per_batch
    ).selectExpr("entry_id", "form_id", "created_at AS entry_at")
    votes = stream_table(spark, data_dir, "result_votes", files_per_batch).selectExpr(
        "entry_id",
        "created_at AS vote_at",
        "party",
        "pct",
        "hash(_metadata.file_path, _metadata.row_index) AS ticket",
    )
    colours = broadcast_if_small(read_table(spark, data_dir, "party_colours"))

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        new_entries = batch_df.filter("entry_at IS NOT NULL").select(*entries.columns)
        new_votes = batch_df.filter("vote_at IS NOT NULL").select(*votes.columns)
        if "pairs" in store.tables():
            stored_entries = filter_by_keys(
                store.read("waiting_entries"), new_votes.select("entry_id").distinct()
            )
            stored_votes = materialise(
                filter_by_keys(
                    store.read("waiting_votes"), new_entries.select("entry_id")
                )
            )
            joined_df = _join_entries_and_votes(
                new_entries.unionByName(stored_entries), new_votes, lanes
            )
            joined_df = joined_df.unionByName(
                _join_entries_and_votes(new_entries, stored_votes, lanes)
            )
        else:
            joined_df = _join_entries_and_votes(new_entries, new_votes, lanes)
        joined_df = with_party_colour(joined_df, colours).select(*JOINED_COLUMNS)
        return batch_df.limit(0), {
            "pairs": joined_df,
            "waiting_entries": new_entries,
            "waiting_votes": new_votes,
        }

    events = entries.unionByName(votes, allowMissingColumns=True)
    run_streams(
        build_merge_writer(events, store, "arrivals", merge_batch), interval=interval
    )
    return store.read("pairs")


def _join_entries_and_votes(
    entries: DataFrame, votes: DataFrame, lanes: int | None
) -> DataFrame:
    """Join votes to entries, salting only hot keys. This adds fewer entry copies in total than there are partitions."""
    n_partitions = get_shuffle_partitions(votes.sparkSession)
    n_salts = least(
        ceil(col("count") * n_partitions / max(votes.count(), n_partitions)),
        lit(lanes or n_partitions),
    )
    salt_counts = (
        votes.groupBy("entry_id").count().select("entry_id", n_salts.alias("n_lanes"))
    )
    hot_keys = broadcast(materialise(salt_counts.filter("n_lanes > 1")))
    entries, votes = (
        df.join(hot_keys, "entry_id", "left").fillna(1, ["n_lanes"])
        for df in (entries, votes)
    )
    salted_entries = entries.withColumn(
        "lane", explode(sequence(lit(0), col("n_lanes") - 1))
    ).drop("n_lanes")
    joined_df = votes.withColumn("lane", pmod("ticket", "n_lanes")).join(
        salted_entries, ["entry_id", "lane"]
    )
    return joined_df.filter(
        f"vote_at >= entry_at - {JOIN_WINDOW} AND vote_at <= entry_at + {JOIN_WINDOW}"
    )
