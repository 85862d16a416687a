"""Tests for decoding sampler output, using a small dump with hand-computed expected results."""

import pytest

from polltide.plans import draws
from polltide.sources.store import Store
from tests.support.results import collect_tuples
from tests.support.tables import may_date, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    run = {
        "run_id": 1,
        "first_start": may_date(1),
        "option_labels": ["can_Ana", "can_Beto"],
        "colours": ["#111"],
        "node_labels": ["x[1,2]", "alpha", "x[1,1]"],
    }
    raw_draws = [(1, [0.4, 5000, 0.6]), (2, [0.5, 5000, 0.5]), (3, [0.3]), (3, [0.3])]
    chains = [{"run_id": 1, "sim": sim, "thetas": thetas} for sim, thetas in raw_draws]
    return write_tables(
        tmp_path_factory.mktemp("dump"), sampler_runs=[run], sampler_chains=chains
    )


def test_values_map_to_labels_and_truncated_draws_are_reported(
    spark, data_dir, tmp_path
):
    labelled_df = draws.draws_labelled(spark, data_dir, str(tmp_path)).filter(
        "sim != 2"
    )
    assert collect_tuples(
        labelled_df, "sim", "option", "est_date", "colour", "theta"
    ) == [
        (1, "Ana", may_date(2), "#111", 0.6),
        (1, "Beto", may_date(2), None, 0.4),
        (3, "Beto", may_date(2), None, 0.3),
    ]
    assert collect_tuples(
        Store(spark, str(tmp_path)).read("misshapen"), "sim", "n_values", "n_labels"
    ) == [(3, 1, 3)]


def test_win_probability_counts_ties_as_wins_and_includes_truncated_draws(
    spark, data_dir
):
    wins_df = draws.draws_win_probability(spark, data_dir)
    assert collect_tuples(wins_df, "option", "n_wins", "prob") == [
        ("Ana", 2, 0.5),
        ("Beto", 2, 0.5),
    ]
