"""Decode and summarise the draws produced by an external sampler.

A *node* is one column of a run's dump: one option's share on one day. Labels are decoded once per run, and
callers filter the nodes before any draw is read. Draws stay as compact arrays until after their last join and
are aggregated by node position. Labels are joined only to the aggregated results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    btrim,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    exists,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from polltide.core.binding import pushdown_barrier
from polltide.core.joins import join_lookup
from polltide.core.partitioning import repartition_by_keys
from polltide.core.quantiles import quantiles_by_ranking, quantiles_by_sorting
from polltide.functions.numbers import finite_or_null
from polltide.operators.polls import contender_at
from polltide.settings import INTERVAL
from polltide.sources.sampler import SamplerDump

NODE_POSITION_KEY = ["run_id", "position"]

# The sampler labels the share of option k on a day 'x[day,k]', and prefixes every option name.
NODE_LABEL_PATTERN = r"\Ax\[[1-9][0-9]{0,3},[1-9][0-9]{0,3}\]\z"
OPTION_PREFIX = "can_"

# Broadcast threshold for the total node count across runs; at about 100 bytes per node, this is 50 MB.
MAX_BROADCAST_NODES = 500_000
# Maximum number of draws per node to sort in a single array.
MAX_SORTED_DRAWS = 100_000
# Chains are sorted in segments of this many draws.
DRAWS_PER_SEGMENT = 4096


def decode_nodes(runs: DataFrame) -> DataFrame:
    """Parse node labels into one row per run and node, with its ``position``, day, date, option and colour.

    Labels that don't denote a share are ignored. Duplicate labels and option names keep their first occurrence.
    """
    options = transform(
        "option_labels", lambda label: regexp_replace(label, rf"\A{OPTION_PREFIX}", "")
    )
    indices = when(
        col("label").rlike(NODE_LABEL_PATTERN), split(btrim("label", lit("x[]")), ",")
    )
    return (
        repartition_by_keys(runs, "run_id")
        .withColumn("options", pushdown_barrier(options))
        .select("*", posexplode("node_labels").alias("position", "label"))
        .withColumn("numbers", pushdown_barrier(indices.cast("array<int>")))
        .withColumns({"day": get("numbers", 0), "slot": get("numbers", 1) - 1})
        .withColumns(
            {"option": get("options", "slot"), "colour": get("colours", "slot")}
        )
        .filter(array_position("options", col("option")) == col("slot") + 1)
        .groupBy(
            "run_id",
            "race_id",
            "run_date",
            "horizon",
            "first_start",
            "day",
            "option",
            "colour",
        )
        .agg(F.min("position").alias("position"))
        .withColumn("est_date", date_add("first_start", col("day")))
    )


def theta_at(position: Column) -> Column:
    """Return a draw's value at ``position``, or null if it is out of bounds or not finite."""
    return finite_or_null(get("thetas", position))


def _collect_run_items(items: DataFrame, item: Column) -> DataFrame:
    return items.groupBy("run_id").agg(collect_list(item).alias("wanted"))


def _with_run_items(
    draws: DataFrame, nodes: DataFrame, items: DataFrame, item: Column
) -> DataFrame:
    """Join each run's items to its draws as the array ``wanted``. ``items`` derives from ``nodes`` and is no larger."""
    run_items = _collect_run_items(items, item)
    # Use the row count to pick the join strategy: nodes compress so well that file size is a poor estimate.
    return join_lookup(
        draws,
        run_items.hint(
            "broadcast" if nodes.count() <= MAX_BROADCAST_NODES else "merge"
        ),
        ["run_id"],
    )


def extract_node_values(dump: SamplerDump, nodes: DataFrame) -> DataFrame:
    """Return one row per draw and node with a non-null ``theta``, including the node's position."""
    return _explode_thetas(
        _with_run_items(dump.draws(), nodes, nodes, struct("position"))
    )


def extract_labelled_values(dump: SamplerDump, nodes: DataFrame) -> DataFrame:
    """Return one labelled row per draw and node with a non-null ``theta``, sorted by run within each partition.

    The sort-merge join sorts the draws while they are compact arrays. Labelled rows would take ten times the memory.
    """
    run_items = _collect_run_items(
        nodes, struct("position", "day", "option", "est_date", "colour")
    )
    return _explode_thetas(
        join_lookup(dump.draws(), run_items.hint("merge"), ["run_id"])
    ).drop("position")


def _explode_thetas(draws: DataFrame) -> DataFrame:
    values = draws.select("run_id", "sim", "thetas", inline("wanted"))
    return (
        values.withColumn("theta", theta_at(col("position")))
        .filter("theta IS NOT NULL")
        .drop("thetas")
    )


def find_malformed_draws(dump: SamplerDump) -> DataFrame:
    """Return the draws whose value count differs from their run's label count."""
    lengths = dump.chains.select("run_id", "sim", size("thetas").alias("n_values"))
    expected = dump.runs.select("run_id", size("node_labels").alias("n_labels"))
    return (
        join_lookup(lengths, expected, ["run_id"])
        .filter("n_values != n_labels")
        .distinct()
    )


def compute_node_means(dump: SamplerDump, nodes: DataFrame) -> DataFrame:
    """Compute the ``mean`` of each node that has draws. Intended for a few nodes per run.

    Values are extracted before deduplication, so the rest of each draw is never shuffled.
    """
    values = _explode_thetas(
        _with_run_items(dump.chains, nodes, nodes, struct("position"))
    ).distinct()
    return nodes.join(
        values.groupBy(*NODE_POSITION_KEY).agg(avg("theta").alias("mean")),
        NODE_POSITION_KEY,
    )


def get_sampled_options(dump: SamplerDump, nodes: DataFrame) -> DataFrame:
    """Return each run's options that have a value in any draw, with their colours, without exploding the draws."""

    def has_value(option: Column) -> Column:
        return exists(
            option["positions"], lambda position: theta_at(position).isNotNull()
        )

    options = nodes.groupBy("run_id", "option", "colour").agg(
        collect_list("position").alias("positions")
    )
    draws_with_options = _with_run_items(
        dump.chains, nodes, options, struct("option", "colour", "positions")
    )
    names = transform(
        F.filter("wanted", has_value), lambda option: option.dropFields("positions")
    )
    return (
        draws_with_options.select("run_id", names.alias("names"))
        .distinct()
        .select("run_id", inline("names"))
        .distinct()
    )


def summarise_nodes(dump: SamplerDump, nodes: DataFrame) -> DataFrame:
    """Compute ``n_draws``, ``mean`` and the exact quantiles ``q025`` and ``q975`` for each node that has draws."""
    levels = dict(zip(("q025", "q975"), INTERVAL))
    mean = avg("theta").alias("mean")
    return nodes.join(
        _exact_quantiles(
            dump,
            extract_node_values(dump, nodes),
            NODE_POSITION_KEY,
            "theta",
            levels,
            mean,
        ),
        NODE_POSITION_KEY,
    )


def summarise_nodes_approx(
    dump: SamplerDump, nodes: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Approximate :func:`summarise_nodes` with a bounded-size quantile sketch, and add the median ``q500``."""
    levels = {"q025": INTERVAL[0], "q500": 0.5, "q975": INTERVAL[1]}
    sketch = percentile_approx("theta", list(levels.values()), round(1 / rank_error))
    quantiles = [sketch[index].alias(name) for index, name in enumerate(levels)]
    aggregates = [count("*").alias("n_draws"), avg("theta").alias("mean"), *quantiles]
    return nodes.join(
        extract_node_values(dump, nodes).groupBy(*NODE_POSITION_KEY).agg(*aggregates),
        NODE_POSITION_KEY,
    )


def _exact_quantiles(
    dump: SamplerDump,
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact quantiles for groups with one value per draw, by array sort or, for very long runs, by ranking."""
    long_runs = (
        dump.chains.groupBy("run_id")
        .count()
        .filter(col("count") > MAX_SORTED_DRAWS)
        .select("run_id")
    )
    quantile_args = (group_cols, value_col, levels, *aggregates)
    if long_runs.isEmpty():
        summaries = quantiles_by_sorting(df, *quantile_args)
    else:
        short_run_rows, long_run_rows = (
            join_lookup(df, long_runs, ["run_id"], how)
            for how in ("left_anti", "left_semi")
        )
        summaries = quantiles_by_sorting(short_run_rows, *quantile_args).unionByName(
            quantiles_by_ranking(long_run_rows, *quantile_args)
        )
    return summaries.withColumnRenamed("n", "n_draws")


def with_winners(draws: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reduce each draw to ``winners``: the positions of each day's maximum values, including ties.

    Winners are computed within each row to avoid shuffling the values.
    """

    def find_day_winners(positions: Column) -> Column:
        return aggregate(
            positions,
            lit(None).cast("double"),
            lambda max_theta, position: greatest(max_theta, theta_at(position)),
            lambda max_theta: F.filter(
                positions, lambda position: get("thetas", position) == max_theta
            ),
        )

    positions_by_day = nodes.groupBy("run_id", "day").agg(
        collect_list("position").alias("positions")
    )
    draws_with_positions = _with_run_items(
        draws, nodes, positions_by_day, col("positions")
    )
    return draws_with_positions.select(
        "run_id", "sim", flatten(transform("wanted", find_day_winners)).alias("winners")
    )


def count_wins(dump: SamplerDump, nodes: DataFrame) -> DataFrame:
    """Return the nodes that win their day in at least one draw, with ``n_wins`` and their share of the day's wins."""
    # explode_outer stops Spark from evaluating the winners a second time just to filter out empty arrays.
    wins = (
        with_winners(dump.chains, nodes)
        .distinct()
        .withColumn("position", explode_outer("winners"))
    )
    win_counts = nodes.join(
        wins.groupBy(*NODE_POSITION_KEY).agg(count("*").alias("n_wins")),
        NODE_POSITION_KEY,
    )
    return win_counts.withColumn(
        "prob",
        col("n_wins") / F.sum("n_wins").over(Window.partitionBy("run_id", "day")),
    )


def summarise_leads(dump: SamplerDump, nodes: DataFrame, races: DataFrame) -> DataFrame:
    """Summarise the first contender's percentage-point lead over the second per run and day, using paired draws."""
    first, second = (
        F.min(when(col("option") == contender_at(contender_no), col("position")))
        for contender_no in (1, 2)
    )
    pairs = (
        join_lookup(nodes, races.select("race_id", "contenders"), ["race_id"])
        .groupBy("run_id", "day", "est_date")
        .agg(first.alias("first"), second.alias("second"))
    )
    leads = (
        _with_run_items(
            dump.draws(), nodes, pairs, struct("day", "est_date", "first", "second")
        )
        .select("run_id", "thetas", inline("wanted"))
        .withColumns(
            {col_name: theta_at(col(col_name)) for col_name in ("first", "second")}
        )
        .selectExpr(
            "run_id",
            "day",
            "est_date",
            "100 * first - 100 * second AS lead",
            "first > second AS ahead",
        )
        .filter("lead IS NOT NULL")
    )
    levels = dict(zip(("lead_low", "lead_high"), INTERVAL))
    aggregates = avg("lead").alias("lead_mean"), avg(col("ahead").cast("int")).alias(
        "prob_ahead"
    )
    return _exact_quantiles(
        dump, leads, ["run_id", "day", "est_date"], "lead", levels, *aggregates
    )


def compute_mixing_diagnostics(dump: SamplerDump, nodes: DataFrame) -> DataFrame:
    """Compute the lag-1 ``autocorrelation`` and the implied ``effective_draws`` for each node that has draws.

    Chains are sorted in bounded segments. Each segment's sums are centred on its own mean, then re-centred on the
    chain mean and combined, so a chain of any length is distributed across the cluster without losing precision.
    """
    node_window = Window.partitionBy(*NODE_POSITION_KEY)
    segments = _compute_segment_sums(extract_node_values(dump, nodes)).withColumns(
        {
            "centre": F.sum(col("n") * col("mean")).over(node_window)
            / F.sum("n").over(node_window),
            "before": lag("last").over(node_window.orderBy("stretch")),
        }
    )
    products = """
        products + (mean - centre) * (2 * mean - first - last) + (n - 1) * pow(mean - centre, 2)
        + coalesce((before - centre) * (first - centre), 0)"""
    squares = "squares + n * pow(mean - centre, 2)"
    chain_stats = segments.groupBy(*NODE_POSITION_KEY).agg(
        F.sum("n").alias("n_draws"),
        expr(
            f"if(min(low) < max(high), try_divide(sum({products}), sum({squares})), NULL)"
        ).alias("r"),
    )
    ess_ratio = when(col("r") < 0, 1.0).otherwise((1 - col("r")) / (1 + col("r")))
    diagnostics = {
        "autocorrelation": col("r"),
        "effective_draws": col("n_draws") * ess_ratio,
    }
    return nodes.join(chain_stats, NODE_POSITION_KEY).withColumns(diagnostics)


def _compute_segment_sums(values: DataFrame) -> DataFrame:
    """Compute each chain segment's first and last values and its mean-centred sums of squares and lag-1 products."""
    segment_window = Window.partitionBy(*NODE_POSITION_KEY, "stretch").orderBy("sim")
    sums = (
        values.withColumn("stretch", floor(col("sim") / DRAWS_PER_SEGMENT))
        .withColumn("previous", lag("theta").over(segment_window))
        .groupBy(*NODE_POSITION_KEY, "stretch")
        .agg(
            count("*").alias("n"),
            avg("theta").alias("mean"),
            F.min("theta").alias("low"),
            F.max("theta").alias("high"),
            min_by("theta", "sim").alias("first"),
            max_by("theta", "sim").alias("last"),
            expr("count(*) * var_pop(theta)").alias("squares"),
            covar_pop("previous", "theta").alias("covariance"),
        )
    )
    # The covariance centres each series on its own mean, which excludes either the last or the first value.
    products = (
        "if(n > 1, (n - 1) * covariance + (mean - first) * (mean - last) / (n - 1), 0)"
    )
    return sums.withColumn("products", expr(products))


def compute_headline_changes(means: DataFrame) -> DataFrame:
    """Compute each option's change between a race's latest runs on consecutive report dates."""
    latest_runs = (
        means.groupBy("race_id", "run_date")
        .agg(F.max("run_id").alias("run_id"))
        .withColumn(
            "previous_run_id",
            lag("run_id").over(Window.partitionBy("race_id").orderBy("run_date")),
        )
    )
    current = means.selectExpr("run_id", "option", "mean * 100 AS pct")
    previous = current.withColumnsRenamed(
        {"run_id": "previous_run_id", "pct": "previous_pct"}
    )
    joined = current.join(latest_runs, "run_id").join(
        previous, ["previous_run_id", "option"], "left"
    )
    return joined.withColumn("change", col("pct") - col("previous_pct"))
