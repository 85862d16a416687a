"""Validate the general-purpose operators against brute-force reference results."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from polltide.core.components import connected_components
from polltide.core.joins import flag_matches, join_as_of, join_lookup, keep_latest
from polltide.core.numbering import number_rows
from polltide.operators.spelling import suggest_aliases
from tests.support.cluster import many_partitions
from tests.support.results import collect_rows, collect_tuples
from tests.support.tables import may_date


def test_lookup_join_matches_null_keys(spark):
    facts_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (0, "c")], "key int, fact string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    joined_df = join_lookup(facts_df, lookup_df, ["key"], "left")
    assert collect_tuples(joined_df) == [
        (0, "c", None),
        (1, "a", "one"),
        (None, "b", "none"),
    ]


def test_flag_matches_does_not_duplicate_rows(spark):
    facts_df, lookup_df = (
        spark.createDataFrame(keys, "key int") for keys in ([(1,), (2,)], [(1,), (1,)])
    )
    assert collect_tuples(flag_matches(facts_df, lookup_df, "listed")) == [
        (1, True),
        (2, False),
    ]


def test_keep_latest_retains_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, 5), (1, 4), (1, None), (2, None)], "key int, stamp int"
    )
    assert collect_tuples(keep_latest(df, ["key"], col("stamp"))) == [(1, 5), (1, 5)]


def test_as_of_join_ignores_future_rows(spark):
    facts_df = spark.createDataFrame(
        [
            (1, may_date(1)),
            (1, may_date(2)),
            (1, may_date(8)),
            (1, may_date(9)),
            (2, may_date(9)),
        ],
        "k int, d date",
    )
    readings_df = spark.createDataFrame(
        [(1, may_date(2), 10), (1, may_date(9), 20)], "k int, taken date, value int"
    )
    joined_rows = collect_tuples(join_as_of(facts_df, readings_df, ["k"], "d", "taken"))
    assert [row[-1] for row in joined_rows] == [None, 10, 10, 20, None]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["a", "B", "é", "", None]), n)
        for n in range(900)
    ]
    with many_partitions(spark):
        df = spark.createDataFrame(rows, "team int, name string, n int")
        numbered_rows = collect_rows(number_rows(df, ["team"], ["name", "n"], "place"))
    for team in (1, 2, 3, None):
        team_rows = [row for row in numbered_rows if row["team"] == team]
        team_rows.sort(key=lambda row: (row["name"] is None, row["name"], row["n"]))
        assert [row["place"] for row in team_rows] == list(
            range(1, sum(row[0] == team for row in rows) + 1)
        )


def test_connected_components_handles_long_chains(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = {
        "chain": list(zip(chain, chain[1:])),
        "mesh": [rng.sample(range(90), 2) for _ in range(60)],
    }
    expected = []
    for scope, pairs in edges.items():
        component_by_node = {node: {node} for pair in pairs for node in pair}
        for a, b in pairs:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (scope, node, min(members))
            for node, members in component_by_node.items()
            if node != min(members)
        ]
    edge_rows = [
        (scope, max(pair), min(pair))
        for scope, pairs in edges.items()
        for pair in pairs
    ]
    components_df = connected_components(
        spark.createDataFrame(edge_rows, "scope string, high int, low int"), "scope"
    )
    assert collect_tuples(components_df) == sorted(expected)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_suggest_aliases_finds_all_matches_within_edit_distance(spark, max_distance):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("ab", repeat=length)
    ]
    known_names = list(enumerate(words[::3]))
    spellings = [
        (race_id, word, word, 1) for race_id, _ in known_names for word in words
    ]
    suggestions_df = suggest_aliases(
        spark.createDataFrame(
            spellings, "race_id int, raw_option string, renamed string, n_rows int"
        ),
        spark.createDataFrame(known_names, "race_id int, name string"),
        max_distance,
    )
    pairs = [
        (race_id, word, name, edit_distance(word, name), 1)
        for race_id, name in known_names
        for word in words
    ]
    assert collect_tuples(suggestions_df) == sorted(
        pair for pair in pairs if 0 < pair[3] <= max_distance
    )
