"""Streaming job that processes draws as an external sampler writes them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_count,
    bit_or,
    col,
    explode,
    size,
    when,
)

from polltide.core.joins import join_lookup
from polltide.core.scratch import materialise, resolve_output_folder
from polltide.operators.draws import NODE_POSITION_KEY, decode_nodes, with_winners
from polltide.sources.store import Store
from polltide.sources.tables import read_table, stream_table
from polltide.streaming.sinks import build_merge_writer, run_streams, union_stored_rows

# Sentinel node position that holds a run's total draw count.
_ALL_DRAWS = -1


def stream_win_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each run's draw count and per-option win counts at its horizon, and return the win probabilities.

    Each winner of a draw sets one bit in a bitmap covering a block of 64 draws. A redelivered draw sets the same
    bits, so it is counted once no matter how late it arrives. Keying by block spreads a long run across many keys.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir), ["run_id", "block"])
    nodes = materialise(
        decode_nodes(read_table(spark, data_dir, "sampler_runs")).filter(
            "est_date = horizon"
        )
    )

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        return df.groupBy(*NODE_POSITION_KEY, "block").agg(
            bit_or("draws").alias("draws")
        )

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        batch_nodes = join_lookup(
            nodes, batch_df.select("run_id").distinct(), ["run_id"], "left_semi"
        )
        positions = when(size("winners") > 0, array_append("winners", _ALL_DRAWS))
        winners = with_winners(batch_df, batch_nodes).withColumn(
            "position", explode(positions)
        )
        updates = materialise(
            merge_bitmaps(
                winners.selectExpr(
                    *NODE_POSITION_KEY, "sim >> 6 AS block", "1L << (sim & 63) AS draws"
                )
            )
        )
        return updates, {
            "counts": merge_bitmaps(
                union_stored_rows(updates, store, "counts")
            ).withColumn("n", bit_count("draws"))
        }

    chains = stream_table(spark, data_dir, "sampler_chains", files_per_batch)
    run_streams(
        build_merge_writer(chains, store, "counts", merge_batch), interval=interval
    )

    counts = store.read("counts").groupBy(*NODE_POSITION_KEY).agg(F.sum("n").alias("n"))
    totals = counts.filter(col("position") == _ALL_DRAWS).selectExpr(
        "run_id", "n AS n_draws"
    )
    prob = col("n") / F.sum("n").over(Window.partitionBy("run_id"))
    wins = counts.join(nodes, NODE_POSITION_KEY).join(totals, "run_id")
    return wins.select(
        "run_id", "option", "n_draws", col("n").alias("n_wins"), prob.alias("prob")
    )
