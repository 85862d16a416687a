"""Compute posterior shares, intervals, win probabilities and random draws from the daily Dirichlet weights."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    get,
    lit,
    posexplode,
    sqrt,
    xxhash64,
)

from polltide.core.partitioning import repartition_by_keys
from polltide.core.tasks import register_pickle_by_value
from polltide.model.dirichlet import share_quantile, win_chances
from polltide.model.inputs import RUN_KEYS
from polltide.settings import INTERVAL, N_DRAWS

register_pickle_by_value(__name__)

ESTIMATE_COLUMNS = [
    "race_id",
    "day",
    "option",
    "est_date",
    "colour",
    "mean",
    "q025",
    "q975",
]
WIN_COLUMNS = ["race_id", "day", "option", "est_date", "colour", "prob"]
STATE_COLUMNS = [*RUN_KEYS, "day", "est_date", "options", "colours", "weights"]
DRAW_COLUMNS = [
    "race_id",
    "day",
    "option",
    "est_date",
    "colour",
    "thetas",
    "mean",
    "q025",
    "q975",
    "prob",
]

# Number of weights per quadrature chunk, sized so that the integration grids fit in the CPU cache.
_WEIGHTS_PER_PASS = 1024
# Approximate number of sampled values per output Arrow batch.
_VALUES_PER_BATCH = 250_000
_DRAWS_SCHEMA = """
    race_id bigint, horizon date, day int, est_date date, option string, colour string, thetas array<double>,
    mean double, q025 double, q975 double, prob double"""


def explode_options(
    states: DataFrame, weights_col: str = "weights", **extra_arrays: Column
) -> DataFrame:
    """Explode each state into one row per option, with its ``colour``, ``weight``, ``mean`` and ``sd``.

    Each of ``extra_arrays`` is indexed by slot and becomes a column holding the option's element.
    """
    arrays = {"colour": col("colours"), "weight": col(weights_col), **extra_arrays}
    total = aggregate(weights_col, lit(0.0), lambda acc, weight: acc + weight)
    mean = col("weight") / col("total_weight")
    return (
        states.withColumns({**arrays, "total_weight": total})
        .select("*", posexplode("options").alias("slot", "option"))
        .withColumns({name: get(name, "slot") for name in arrays})
        .withColumns(
            {"mean": mean, "sd": sqrt(mean * (1 - mean) / (col("total_weight") + 1))}
        )
    )


def summarise_states(states: DataFrame) -> DataFrame:
    """Extend :func:`explode_options` with the credible interval ``q025`` to ``q975`` and win probability ``prob``.

    Spark only computes the statistics that are selected downstream.
    """
    lower, upper = (
        _apply_per_state(partial(share_quantile, level=level)) for level in INTERVAL
    )
    return explode_options(
        states, q025=lower, q975=upper, prob=_apply_per_state(win_chances)
    )


def _apply_per_state(stat_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``stat_fn``, which takes a states-by-options matrix, to the variable-length ``weights`` arrays."""

    @arrow_udf("array<double>")
    def dirichlet_figure(weights: pa.Array) -> pa.Array:
        flat_weights = weights.flatten().to_numpy()
        lengths = weights.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        values = np.empty_like(flat_weights)
        for length in np.unique(lengths):
            indices = offsets[:-1][lengths == length, None] + np.arange(length)
            chunk_size = max(1, _WEIGHTS_PER_PASS // length)
            for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                values[chunk] = stat_fn(flat_weights[chunk])
        return pa.ListArray.from_arrays(offsets, values)

    return dirichlet_figure("weights")


def sample_shares(
    states: DataFrame, n_draws: int = N_DRAWS, seed: int = 0
) -> DataFrame:
    """Explode the output of :func:`sample_share_arrays` into one ``theta`` per state, ``sim`` and option."""
    share_arrays = sample_share_arrays(states, n_draws, seed)
    draws = share_arrays.select(
        *RUN_KEYS, "day", "option", "colour", posexplode("thetas").alias("sim", "theta")
    )
    return draws.withColumn("sim", col("sim") + 1)


def sample_share_arrays(
    states: DataFrame, n_draws: int = N_DRAWS, seed: int = 0
) -> DataFrame:
    """Sample ``n_draws`` share vectors per state, returned as one ``thetas`` array per option.

    ``mean``, ``q025``, ``q975`` and ``prob`` are computed from the same draws; options tied for first each get a win.

    Each state has its own random stream, derived from the seed and the state's key. Draws therefore don't depend on
    partitioning, task retries or which other days and races are sampled. Days are sampled independently.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = (
                np.cumsum(batch["weights"].value_lengths().to_numpy()) * n_draws
            )
            _, starts, sizes = np.unique(
                end_offsets // _VALUES_PER_BATCH, return_index=True, return_counts=True
            )
            for start, size in zip(starts, sizes):
                yield _sample_states(batch.slice(start, size), n_draws)

    if n_draws < 1:
        raise ValueError("n_draws must be positive")
    state_seed = xxhash64(lit(seed).cast("bigint"), *RUN_KEYS, "day")
    seeded_states = states.select(*STATE_COLUMNS, state_seed.alias("stream"))
    # Sort the states before sampling to avoid sorting the draws downstream.
    return (
        repartition_by_keys(seeded_states, *RUN_KEYS, "day")
        .sortWithinPartitions(*RUN_KEYS, "day")
        .mapInArrow(sample_batches, _DRAWS_SCHEMA)
    )


def _sample_states(states: pa.RecordBatch, n_draws: int) -> pa.RecordBatch:
    draws, probs = [], []
    for state_seed, weights in zip(
        states["stream"].to_pylist(), states["weights"].to_pylist()
    ):
        shares = np.random.default_rng(state_seed % 2**64).dirichlet(weights, n_draws)
        draws.append(np.ascontiguousarray(shares.T).clip(0, 1))
        wins = np.count_nonzero(draws[-1] == draws[-1].max(axis=0), axis=1)
        probs.append(wins / wins.sum())
    thetas = np.concatenate(draws)
    state_indices = np.arange(len(draws)).repeat([len(shares) for shares in draws])
    return pa.record_batch(
        {
            **{
                name: states[name].take(state_indices)
                for name in (*RUN_KEYS, "day", "est_date")
            },
            "option": states["options"].flatten(),
            "colour": states["colours"].flatten(),
            "thetas": pa.ListArray.from_arrays(
                np.arange(0, thetas.size + 1, n_draws, dtype=np.int32), thetas.ravel()
            ),
            "mean": thetas.mean(axis=1),
            # Sorting first is faster than computing quantiles on unsorted draws.
            **dict(
                zip(
                    ("q025", "q975"),
                    np.quantile(
                        np.sort(thetas), INTERVAL, axis=1, overwrite_input=True
                    ),
                )
            ),
            "prob": np.concatenate(probs),
        }
    )
