"""Leave-one-out influence analysis: rerun the model with each polling house excluded.

Each rerun has its own day axis and imputed values, so it can't be derived by subtracting a house's evidence from the
full result. However, polls with the same fieldwork window, reported options and total are imputed identically in any
run. They are pre-aggregated into pools, and a rerun subtracts the excluded house from each pool's sums. Its size
therefore scales with the date range rather than the poll count. Reruns are batched to share one copy of their
race's pools, and tasks return only the final day, which avoids a shuffle per house.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    floor,
    get,
    lit,
    map_filter,
    map_keys,
    map_values,
    monotonically_increasing_id,
    rank,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
    zeroifnull,
)

from polltide.core.joins import join_lookup
from polltide.core.partitioning import repartition_by_keys
from polltide.core.scratch import materialise
from polltide.core.tasks import register_pickle_by_value
from polltide.functions.numbers import to_decimal
from polltide.model import inputs
from polltide.model.evaluation import get_daily_leaders
from polltide.model.inputs import RUN_KEYS
from polltide.model.posterior import explode_options
from polltide.model.walk import compute_daily_states, forward_weights
from polltide.settings import CONCENTRATION

register_pickle_by_value(__name__)

# Within a race, start a new batch of reruns after this many houses or this many of their polls.
HOUSES_PER_BATCH = 256
POLLS_PER_BATCH = 20_000

_POOL_KEYS = [*RUN_KEYS, "end_date", "field_days", "sized", "given", "given_total"]
_BATCH_KEYS = ["race_id", "batch"]
_ADDITIVE_COLUMNS = ("n_polls", "size_sum", "n_sizes", "pct_sum", "n_pcts")


def leave_one_house_out(polls: DataFrame, horizon: date) -> DataFrame:
    """Return the final day's mean and leader with and without the house's polls, per race, house and option."""
    full_input = inputs.build_model_input(polls, horizon)
    pools = materialise(_aggregate_pools(full_input.polls))
    houses = (
        pools.filter("house IS NOT NULL")
        .groupBy("race_id", "house")
        .agg(F.sum("n_polls").alias("n_removed"))
    )
    race_window = Window.partitionBy("race_id").orderBy("house")
    polls_before = F.sum("n_removed").over(race_window) - col("n_removed")
    houses_before = rank().over(race_window) - 1
    batch_id = floor(polls_before / POLLS_PER_BATCH) + floor(
        houses_before / HOUSES_PER_BATCH
    )
    reruns = materialise(
        houses.withColumn("batch", batch_id).withColumn(
            "rerun", monotonically_increasing_id()
        )
    )

    rerun_results = _summarise_final_states(
        _rerun_states(pools, reruns, _describe_reruns(full_input.polls, reruns))
    ).selectExpr(
        "race_id AS rerun", "option", "mean AS mean_without", "leader AS leader_without"
    )
    leaders = rerun_results.select("rerun", "leader_without").distinct()
    shift = 100 * (col("mean_without") - col("mean"))
    return (
        reruns.join(
            _summarise_final_states(
                compute_daily_states(full_input, last_day_only=True)
            ),
            "race_id",
        )
        .join(leaders, "rerun", "left")
        .join(rerun_results.drop("leader_without"), ["rerun", "option"], "left")
        .withColumn("shift", shift)
        .select(
            "race_id",
            "house",
            "option",
            "n_removed",
            "mean",
            "mean_without",
            "shift",
            "leader",
            "leader_without",
        )
    )


def _describe_reruns(polls: DataFrame, reruns: DataFrame) -> DataFrame:
    """Build rerun metadata by subtracting each house from its race's totals. ``race_id`` holds the rerun id."""
    by_house = materialise(
        inputs.aggregate_by_option(polls, "house").withColumn(
            "pct_sum", to_decimal(col("pct_sum"))
        )
    )
    option_keys = [*RUN_KEYS, "option", "colour"]
    totals = by_house.groupBy(*option_keys).agg(
        F.slice(sort_array(collect_list("first_start")), 1, 2).alias("all_first_start"),
        F.slice(sort_array(collect_list("longest_field"), asc=False), 1, 2).alias(
            "all_longest_field"
        ),
        *(
            F.sum(name).cast(by_house.schema[name].dataType).alias(f"all_{name}")
            for name in _ADDITIVE_COLUMNS
        ),
    )

    def get_extremum_without_house(name: str) -> Column:
        return get(
            f"all_{name}", col(name).eqNullSafe(get(f"all_{name}", 0)).cast("int")
        )

    leave_one_out_cols = {
        **{name: col(f"all_{name}") - zeroifnull(name) for name in _ADDITIVE_COLUMNS},
        **{
            name: get_extremum_without_house(name)
            for name in ("first_start", "longest_field")
        },
        "race_id": col("rerun"),
    }
    sums = join_lookup(
        join_lookup(reruns, totals, ["race_id"]),
        by_house,
        [*option_keys, "house"],
        "left",
    )
    runs = inputs.describe_runs(
        sums.withColumns(leave_one_out_cols).filter("first_start IS NOT NULL")
    )
    return materialise(runs.filter("size(options) > 0"))


def _aggregate_pools(polls: DataFrame) -> DataFrame:
    """Return, per pool and house, the pool's aggregates with the house (``whole``) and without it (``rest``).

    Both structs hold a ``weight`` (total sample size, or poll count if sizes are missing) and the weighted mean
    ``pcts`` of the ``given`` options.
    """
    valid_answers = map_filter(
        "answers", lambda _, answer: inputs.valid_pct(answer["pct"]).isNotNull()
    )
    total = aggregate(
        sort_array(map_values("shares")), lit(0.0), lambda acc, pct: acc + pct
    )
    weight = coalesce(inputs.valid_sample_size(), lit(1))
    # A poll that reports every option needs no imputation in any run, so normalise it to 100 up front.
    is_complete = size("shares") == size("options")
    pool_cols = {
        "sized": inputs.valid_sample_size().isNotNull(),
        "given": sort_array(map_keys("shares")),
        # Round so that totals differing only by floating-point error share a pool.
        "given_total": when(~is_complete, F.round(total, 11)),
        "scale": when(is_complete, try_divide(lit(100), total)).otherwise(1),
    }
    pool_window = Window.partitionBy(*_POOL_KEYS, "option")
    shares = transform_values(
        valid_answers, lambda _, answer: inputs.apply_zero_floor(answer["pct"])
    )
    option_totals = (
        repartition_by_keys(
            polls.withColumn("shares", shares).withColumns(pool_cols),
            "race_id",
            "end_date",
            "field_days",
        )
        .select("*", explode_outer("shares").alias("option", "pct"))
        .groupBy(*_POOL_KEYS, "house", "option")
        .agg(
            count("*").alias("n_polls"),
            F.min("poll_no").alias("first_poll"),
            F.sum(weight).alias("weight"),
            F.sum(to_decimal(weight * col("pct") * col("scale"))).alias("points"),
        )
        .withColumns(
            {
                f"whole_{name}": F.sum(name).over(pool_window)
                for name in ("weight", "points")
            }
        )
        .withColumn("pool_no", F.min("first_poll").over(pool_window))
        .withColumns(
            {
                f"rest_{name}": col(f"whole_{name}") - col(name)
                for name in ("weight", "points")
            }
        )
    )
    parts = ("whole", "rest")
    means = (
        try_divide(col(f"{part}_points").cast("double"), f"{part}_weight").alias(part)
        for part in parts
    )
    group_cols = [
        "race_id",
        "end_date",
        "field_days",
        "sized",
        "given",
        "pool_no",
        "house",
        "n_polls",
    ]
    pools = option_totals.groupBy(
        *group_cols, "horizon", "whole_weight", "rest_weight"
    ).agg(sort_array(collect_list(struct("option", *means))).alias("means"))
    return pools.selectExpr(
        *group_cols,
        *(
            f"struct({part}_weight AS weight, slice(means.{part}, 1, size(given)) AS pcts) AS {part}"
            for part in parts
        ),
    )


def _rerun_states(
    pools: DataFrame, reruns: DataFrame, run_metadata: DataFrame
) -> DataFrame:
    """Compute the final day's state for every rerun."""
    pool_cols = [*_BATCH_KEYS, "pool_no", "end_date", "field_days", "sized", "given"]
    full_pools = pools.drop("house", "n_polls", "rest").distinct()
    shared_pools = join_lookup(
        full_pools, reruns.select(*_BATCH_KEYS).distinct(), ["race_id"]
    ).select(*pool_cols, "whole.*")
    overrides = join_lookup(pools, reruns, ["race_id", "house"]).select(
        *pool_cols, "rest.*", "rerun"
    )
    batches = repartition_by_keys(
        overrides.unionByName(shared_pools, allowMissingColumns=True), *_BATCH_KEYS
    ).groupBy(*_BATCH_KEYS)
    rerun_params = reruns.join(
        run_metadata.withColumnRenamed("race_id", "rerun"), "rerun"
    ).select(
        *_BATCH_KEYS,
        "rerun",
        "first_start",
        "longest_field",
        "mean_size",
        "n_days",
        "options",
        transform("mean_pcts", inputs.apply_zero_floor).alias("fills"),
    )
    states = batches.cogroup(
        repartition_by_keys(materialise(rerun_params), *_BATCH_KEYS).groupBy(
            *_BATCH_KEYS
        )
    ).applyInArrow(_rerun_batch, "race_id bigint, weights array<double>")
    return states.join(run_metadata, "race_id").withColumns(
        {"day": col("n_days"), "est_date": col("horizon")}
    )


def _rerun_batch(pools: pa.Table, reruns: pa.Table) -> pa.Table:
    """Return each rerun's final weights, converting its pools to daily evidence as the model does for polls."""
    pools = pools.sort_by([(name, "ascending") for name in ("rerun", "pool_no")])
    option_names = pools["given"].combine_chunks().flatten().dictionary_encode()
    pct_lists = pools["pcts"].combine_chunks()
    column_by_option = {
        name: column for column, name in enumerate(option_names.dictionary.to_pylist())
    }
    pcts = np.full((len(pools), len(column_by_option)), np.nan)
    pct_indices = (
        np.arange(len(pools)).repeat(pct_lists.value_lengths().to_numpy()),
        option_names.indices.to_numpy(),
    )
    pcts[pct_indices] = pct_lists.flatten().to_numpy(zero_copy_only=False)
    pool_no, weight, has_sample_size = (
        pools[name].to_numpy() for name in ("pool_no", "weight", "sized")
    )
    rerun_ids = pools["rerun"].drop_null().to_numpy()
    shared_rows = np.arange(len(rerun_ids), len(pools))

    fieldwork = [
        pools[name].cast(pa.int32()).to_numpy()[shared_rows]
        for name in ("end_date", "field_days")
    ]
    (end_date, field_days), pool_window_ids = np.unique(
        fieldwork, axis=1, return_inverse=True
    )
    day_window_ids = np.arange(len(field_days)).repeat(field_days)
    days_remaining = np.cumsum(field_days)[day_window_ids] - np.arange(
        len(day_window_ids)
    )

    states = []
    for run, first_start in zip(
        reruns.to_pylist(), reruns["first_start"].cast(pa.int32()).to_pylist()
    ):
        override_rows = np.arange(
            *np.searchsorted(rerun_ids, [run["rerun"], run["rerun"] + 1])
        )
        rows = shared_rows.copy()
        rows[np.searchsorted(pool_no[shared_rows], pool_no[override_rows])] = (
            override_rows
        )
        reported_pcts = pcts[rows][
            :, [column_by_option[option] for option in run["options"]]
        ]
        imputed_pcts = np.where(np.isnan(reported_pcts), run["fills"], reported_pcts)
        weight_per_point = (
            weight[rows]
            * np.where(has_sample_size[rows], 1, run["mean_size"])
            / imputed_pcts.sum(axis=1)
        )
        evidence_per_day = (
            _sum_by_group(
                imputed_pcts * weight_per_point[:, None],
                pool_window_ids,
                len(field_days),
            )
            / field_days[:, None]
        )
        day_indices = (
            np.maximum(end_date - first_start + 1, run["longest_field"])[day_window_ids]
            - days_remaining
        )
        has_evidence = evidence_per_day.any(axis=1)[day_window_ids]
        evidence = _sum_by_group(
            evidence_per_day[day_window_ids[has_evidence]],
            day_indices[has_evidence],
            run["n_days"],
        )
        states.append(forward_weights(evidence, CONCENTRATION)[-1].tolist())
    return pa.table(
        {
            "race_id": reruns["rerun"],
            "weights": pa.array(states, pa.list_(pa.float64())),
        }
    )


def _sum_by_group(rows: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    )


def _summarise_final_states(states: DataFrame) -> DataFrame:
    """Return every option's mean and the leader from each run's final state."""
    states = materialise(
        states.select(*RUN_KEYS, "day", "est_date", "options", "colours", "weights")
    )
    leaders = get_daily_leaders(states).select("race_id", "leader")
    return (
        explode_options(states)
        .select("race_id", "option", "mean")
        .join(leaders, "race_id", "left")
    )
