"""Test the skew-safe operators against brute-force reference implementations in plain Python."""

import itertools
import math
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from macropanel.operators import ordered
from macropanel.operators.align import align_counted, align_outer, pivot
from macropanel.operators.fill import fill_gaps
from macropanel.operators.graph import (
    connected_components,
    find_cycle_nodes,
    roll_up_forest,
)
from macropanel.operators.ordered import OrderedRows
from tests.support import make_df, collect_sorted_rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def test_scans_over_split_groups_match_sequential_reference(spark, tiny_groups):
    rng = random.Random(0)
    sizes = {"hot": 700, "also hot": 90, "never filled": 200, "small": 7, "": 1}
    groups = {
        key: [
            rng.randrange(9) if key != "never filled" and rng.random() < 0.04 else None
            for _ in range(size)
        ]
        for key, size in sizes.items()
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    expected = []
    for key, position, value in rows:
        non_null, preceding = (
            [v for v in values if v is not None]
            for values in (groups[key], groups[key][:position])
        )
        next_position = position + 1 if position + 1 < sizes[key] else None
        group_aggs = (non_null[0], sum(non_null)) if non_null else (None, None)
        expected.append(
            (
                key,
                position,
                value,
                preceding[-1] if preceding else None,
                next_position,
                sum(preceding),
                *group_aggs,
            )
        )

    rng.shuffle(rows)
    ordered_rows = OrderedRows.of(
        make_df(spark, "key string, place int, x int", rows), ["key"], ["place"]
    )
    x = col("x")
    result = ordered_rows.scan(
        a=ordered.previous_non_null(x),
        b=ordered.next_value(col("place")),
        c=ordered.exclusive_running_sum(x),
        d=ordered.earliest(x),
        e=ordered.total(x),
    )
    assert ordered_rows.is_split
    assert Counter(collect_sorted_rows(result.rows)) == Counter(expected)


def test_skew_detection_returns_only_oversized_groups(spark):
    df = spark.range(900_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 50).alias("key")
    )
    ((key, size),) = collect_sorted_rows(
        ordered.find_skewed_groups(df, ["key"], ordered.DEFAULT_MAX_GROUP_ROWS)
    )
    assert key == -1 and size == pytest.approx(300_000, rel=0.25)


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from([None, math.nan, 0.0, 1.5, -2.0]), max_size=60),
        min_size=1,
        max_size=3,
    )
)
def test_fill_gaps_leaves_nulls_only_in_all_missing_series_and_is_idempotent(
    spark, tiny_groups, series
):
    rows = [
        (str(entity), year, value)
        for entity, values in enumerate(series)
        for year, value in enumerate(values)
    ]
    expected = []
    for entity, values in enumerate(series):
        observed = {
            year: value
            for year, value in enumerate(values)
            if value is not None and not math.isnan(value)
        }
        fill_value = next(iter(observed.values()), None)
        expected += [
            (str(entity), year, fill_value := observed.get(year, fill_value))
            for year in range(len(values))
        ]

    filled = make_df(spark, "entity string, year int, x double", rows)
    for _ in range(2):
        filled = fill_gaps(OrderedRows.of(filled, ["entity"], ["year"]), ["x"])
        assert Counter(collect_sorted_rows(filled)) == Counter(expected)


@pytest.mark.parametrize(
    "cells",
    [
        {"a": [1.0] * 500, "b": [2.0], "c": []},
        {"a": list(range(300)), "b": [1.0, 1.0, 2.0], "c": [5.0]},
        {"a": [1.0] * 9 + [2.0], "b": list(range(11)), "c": [0.0, 1.0] * 6},
    ],
    ids=["copies", "variants", "three repeating series"],
)
def test_outer_alignment_returns_cartesian_product_for_duplicate_keys(
    spark, tiny_groups, cells
):
    rows = [
        ("e", 2000, name, value) for name, values in cells.items() for value in values
    ] + [("e", 2001, "b", 7)]
    expected = [
        ("e", 2000, *values)
        for values in itertools.product(
            *[values or [None] for values in cells.values()]
        )
    ]
    result = align_outer(make_df(spark, "observations", rows), list(cells))
    assert Counter(collect_sorted_rows(result)) == Counter(
        [*expected, ("e", 2001, None, 7, None)]
    )


def test_all_alignments_match_without_duplicate_keys(spark):
    rows = [
        (entity, year, name, year % 7)
        for entity in "xy"
        for year in range(9)
        for name in "abc"[: year % 4]
    ]
    observations = make_df(spark, "observations", rows)
    columns = ["entity", "year", "a", "b", "c"]
    aligned = (
        pivot(observations, "abc"),
        align_outer(observations, "abc"),
        align_counted(observations, "abc", {"a": lit(True)}),
    )
    expected, *results = (collect_sorted_rows(df, *columns) for df in aligned)
    assert results == [expected, expected]


def test_counted_alignment_counts_cartesian_product_without_materialising_it(spark):
    rows = [("e", 2000, name, value) for name in "abcdef" for value in range(100)]
    result = align_counted(
        make_df(spark, "observations", rows),
        "abcdefg",
        dict.fromkeys("ag", col("value") < 7),
    )
    assert collect_sorted_rows(result, "copies", "a", "g", "tallies") == [
        (100**6, 99, None, {"a": 7 * 100**5, "g": None})
    ]


@pytest.mark.parametrize("seed", range(2))
def test_connected_components_match_naive_union_find(spark, seed):
    rng = random.Random(seed)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(800, 900)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(200)]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    result = connected_components(make_df(spark, "a int, b int", edges))
    assert sorted(collect_sorted_rows(result)) == sorted(
        (node, min(members)) for node, members in component_by_node.items()
    )


def test_cycle_detection_excludes_paths_leading_into_cycles(spark):
    cycle = [(node, (node + 1) % 37) for node in range(37)]
    path_into_cycle = [(node, node - 1) for node in range(37, 200)]
    acyclic_path = [(node, node + 1) for node in range(300, 400)]
    edges = make_df(
        spark,
        "node int, parent int",
        [*cycle, *path_into_cycle, *acyclic_path, (500, 500), (501, 500)],
    )
    assert sorted(node for (node,) in collect_sorted_rows(find_cycle_nodes(edges))) == [
        *range(37),
        500,
    ]


def test_forest_rollup_matches_ancestor_traversal(spark):
    rng = random.Random(0)
    parents = {0: None} | {node: node - 1 for node in range(1, 300)}
    parents |= {
        node: rng.choice([0, None, rng.randrange(node)]) for node in range(300, 500)
    }
    subtree_sums, root_and_depth = Counter(), {}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
        subtree_sums.update(dict.fromkeys(path, node))
        root_and_depth[node] = (path[-1], len(path) - 1)
    nodes = make_df(
        spark,
        "node int, parent int, x bigint",
        [(node, parent, node) for node, parent in parents.items()],
    )
    assert sorted(collect_sorted_rows(roll_up_forest(nodes, ["x"]))) == [
        (node, *root_and_depth[node], subtree_sums[node]) for node in range(500)
    ]
