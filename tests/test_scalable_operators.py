"""Test the operators that avoid global sorts, all-pairs comparisons and graph traversals against brute-force results."""

import random
from datetime import date
from functools import cache
from itertools import accumulate, combinations
from statistics import median_low
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from policymill.operators import components
from policymill.operators.components import connected_components
from policymill.operators.joins import (
    fits_broadcast,
    join_group_aggregates,
    join_lookup,
    point_in_time_join,
)
from policymill.operators.ranking import (
    compute_lower_medians,
    assign_key_numbers,
    with_running_totals,
)
from policymill.operators.similarity import find_similar_pairs
from policymill.session import sql_settings
from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, settings):
        yield


def test_keys_are_numbered_without_gaps_across_partitions(spark, many_partitions):
    keys = random.Random(1).choices([None, 2**63 - 1, *range(-300, 300)], k=2000)
    sorted_keys = [*sorted(set(keys) - {None}), None]
    numbered_df = assign_key_numbers(
        make_df(spark, [(key,) for key in keys], "ID bigint"), "ID"
    )
    assert set(collect_sorted_rows(numbered_df)) == {
        (key, number, keys.count(key))
        for number, key in enumerate(sorted_keys, start=1)
    }


def test_running_totals_restart_in_each_group(spark, many_partitions):
    weights = {"hot": range(1, 900), None: range(5, 60), "single": [7]}
    df = make_df(
        spark,
        [(group, weight) for group in weights for weight in weights[group]],
        "g string, w int",
    )
    expected = {
        (group, weight, running_total, sum(group_weights))
        for group, group_weights in weights.items()
        for weight, running_total in zip(group_weights, accumulate(group_weights))
    }
    assert (
        set(collect_sorted_rows(with_running_totals(df, F.col("w"), ["w"], ["g"])))
        == expected
    )


def test_medians_are_exact(spark, many_partitions):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(size) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 3001)
    }
    groups[None] = [5.0] * 10 + [6.0] * 10
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians_df = compute_lower_medians(
        make_df(spark, rows, "g int, value double"), "value", ["g"]
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        group: median_low(values) for group, values in groups.items()
    }


def test_lookup_allows_aqe_skew_join_after_aggregation(spark, many_partitions):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.rand(1) > 0.5, F.col("id"))
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with sql_settings(spark, low_skew_thresholds):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow()["count"].null_count == 0
        assert "skew=true" in get_physical_plan(joined_df)


def test_group_aggregate_join_is_correct_and_balanced_under_skew(
    spark, many_partitions
):
    df = spark.range(8000, numPartitions=40).withColumn(
        "key", F.when(F.rand(1) > 0.5, F.floor(F.col("id") / 3))
    )
    counts_df = df.groupBy("key").count().where("key IS NULL OR key < 2000")
    joined_df = join_group_aggregates(df, counts_df, ["key"], "count")
    assert_same_table(joined_df, join_lookup(df, counts_df, ["key"]))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_broadcast_check_measures_bytes_not_rows(spark):
    assert fits_broadcast(spark.range(50), limit_bytes=1000)
    assert not fits_broadcast(
        make_df(spark, [("x" * 2000,)], "text string"), limit_bytes=1000
    )


def test_point_in_time_join_respects_validity_bounds(spark):
    def make_date(day):
        return day and date(2020, 1, day)

    versions = [
        ("a", make_date(5), make_date(10), "first"),
        ("a", make_date(10), make_date(12), None),
        ("a", make_date(20), None, "open"),
    ]
    expected = {
        None: None,
        4: None,
        5: "first",
        9: "first",
        10: None,
        15: None,
        20: "open",
        31: "open",
    }
    events_df = make_df(
        spark,
        [(key, make_date(day)) for key in "ab" for day in expected],
        "key string, day date",
    )
    versions = make_df(
        spark, versions, "key string, valid_from date, valid_to date, state string"
    )
    assert set(
        collect_sorted_rows(point_in_time_join(events_df, versions, "key", "day"))
    ) == {
        (key, make_date(day), state if key == "a" else None)
        for key in "ab"
        for day, state in expected.items()
    }


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1500)],
        (2**63 - 1, -(2**63)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2600)) for _ in range(350)
    ] * 2
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(
                src, frozenset([src])
            ) | component_by_node.get(dst, frozenset([dst]))
            component_by_node.update(dict.fromkeys(merged, merged))

    labels = collect_sorted_rows(
        connected_components(
            make_df(spark, edges, "node bigint, neighbour bigint"), broadcast_edges=100
        )
    )
    assert [node for node, _ in labels] == sorted(component_by_node)
    assert all(label in component_by_node[node] for node, label in labels)
    assert len({label for _, label in labels}) == len(set(component_by_node.values()))


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        make_df(spark, [], "node bigint, neighbour bigint")
    ).isEmpty()


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def test_find_similar_pairs_matches_brute_force_for_small_and_large_blocks(spark):
    rng = random.Random(4)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "é", "😀"])
                + text[position + rng.randrange(2) :]
            )
        return text

    rows = []
    for block, size in enumerate([250, 40, *[4] * 150]):
        base_names = [
            "".join(rng.choices("abcé😀", k=rng.randrange(14)))
            for _ in range(1 + size // 12)
        ]
        rows += [
            (rng.randrange(400), block, add_typos(rng.choice(base_names)))
            for _ in range(size)
        ]
    expected = {}
    for (key, block, text), (other_key, other_block, other_text) in combinations(
        sorted(rows), 2
    ):
        if (
            block == other_block
            and key != other_key
            and (distance := edit_distance(text, other_text)) <= 2
        ):
            expected[key, other_key] = min(distance, expected.get((key, other_key), 2))

    df = make_df(
        spark,
        [*rows, (900, None, "a"), (901, None, "a"), (902, 0, None)],
        "key int, block int, name string",
    )
    assert {
        (a, b): distance
        for a, b, distance in collect_sorted_rows(
            find_similar_pairs(df, "key", "name", ["block"])
        )
    } == expected


@pytest.mark.parametrize(("centre", "passes"), [(0, 1), (2500, 2)])
def test_star_graph_contracts_in_constant_number_of_passes(
    spark, monkeypatch, centre, passes
):
    choose_moves_spy = Mock(wraps=components._choose_moves)
    monkeypatch.setattr(components, "_choose_moves", choose_moves_spy)
    edges_df = spark.range(5000).select(
        F.col("id").alias("node"), F.lit(centre).cast("bigint").alias("neighbour")
    )
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 5000)]
    assert choose_moves_spy.call_count == passes
