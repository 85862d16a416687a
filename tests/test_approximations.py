"""Tests that sketches and iterative fits match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from polltide.model.houses import fit_house_effects, compute_adjusted_race_leads
from polltide.operators.draws import decode_nodes, summarise_nodes_approx
from polltide.sources.sampler import SamplerDump
from tests.support.results import collect_rows, collect_tuples
from tests.support.tables import may_date, write_tables


def solve_house_effects(leads: list[tuple], penalty: float) -> tuple[dict, dict]:
    """Solve the dense normal equations for house effects and race levels, given (race, house, lead) rows."""
    races, houses = (
        sorted({row[column_index] for row in leads}) for column_index in (0, 1)
    )
    design = np.array(
        [
            [race == r for r in races] + [house == h for h in houses]
            for race, house, _ in leads
        ],
        float,
    )
    ridge = np.diag([0] * len(races) + [penalty] * len(houses))
    solution = np.linalg.solve(
        design.T @ design + ridge, design.T @ [row[2] for row in leads]
    )
    return dict(zip(houses, solution[len(races) :])), dict(zip(races, solution))


def test_house_effects_converge_on_chain_of_large_races(spark):
    cells = [
        (race, f"H{race + house_offset}", 300, 5.0 * house_offset + race)
        for race in range(6)
        for house_offset in (0, 1)
    ]
    cells_df = spark.createDataFrame(
        cells, "race_id int, house string, n int, lead double"
    )
    effects_df = fit_house_effects(cells_df, penalty=10, tolerance=0.001)
    expected_effects, expected_levels = solve_house_effects(
        [(race, house, lead) for race, house, n, lead in cells for _ in range(n)], 10
    )
    assert dict(collect_tuples(effects_df, "house", "effect")) == pytest.approx(
        expected_effects, abs=0.001
    )
    assert dict(
        collect_tuples(compute_adjusted_race_leads(cells_df, effects_df))
    ) == pytest.approx(expected_levels, abs=0.001)


def assert_quantiles_within_rank_tolerance(row: dict, values: list[float]) -> None:
    values, n = sorted(values), len(values)
    assert (row["n_draws"], row["mean"]) == (n, pytest.approx(np.mean(values)))
    for column, quantile in (("q025", 0.025), ("q500", 0.5), ("q975", 0.975)):
        min_rank = max(math.floor((quantile - 0.005) * n), 1)
        max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
        assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]


def test_approximate_quantiles_are_within_tolerance_for_long_chain(spark, tmp_path):
    values = np.random.default_rng(0).beta(2, 30, 60_000).tolist()
    run = {
        "run_id": 1,
        "first_start": may_date(1),
        "option_labels": ["can_Ana"],
        "node_labels": ["x[1,1]"],
    }
    chains = [
        {"run_id": 1, "sim": sim, "thetas": [value]} for sim, value in enumerate(values)
    ]
    dump = SamplerDump.read(
        spark, write_tables(tmp_path, sampler_runs=[run], sampler_chains=chains)
    )
    (row,) = collect_rows(summarise_nodes_approx(dump, decode_nodes(dump.runs)))
    assert_quantiles_within_rank_tolerance(row, values)
