"""Tests that compare the generic operators with brute-force implementations."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from cupel.operators import joins, merge
from cupel.operators.components import connected_components
from cupel.operators.days import fill_missing_days
from cupel.operators.hierarchy import sum_descendants, resolve_roots
from cupel.operators.ranking import latest_per_key, number_rows
from cupel.operators.shapes import count_rows, create_literal_df
from cupel.operators.timelines import (
    trailing_window_counts,
    running_sum,
    collapse_value_runs,
)
from tests.builders import at
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
)


def test_latest_per_key_breaks_ties_with_later_order_columns(spark):
    versions = [
        ("a", 1, "z"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", None, "z"),
        (None, 1, "x"),
    ]
    df = create_literal_df(spark, versions, "key string, time int, tie string")
    latest_df = latest_per_key(df, ["key"], ["time", "tie"])
    assert collect_sorted_rows(latest_df) == [(None, 1, "x"), ("a", 2, "y")]


def test_row_numbers_are_global_across_partitions(spark, settings):
    settings(LARGE_DATA_CONF)
    numbered_df = number_rows(spark.range(500).repartition(3), [F.desc("id")])
    assert collect_by_key(numbered_df, "id", "row_no") == {
        i: 500 - i for i in range(500)
    }


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, settings, how):
    settings(LARGE_DATA_CONF)
    fact_df = spark.range(900).selectExpr(
        "id", "array(7, NULL, id % 50)[int(id % 3)] AS key"
    )
    dim_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        joins.join_dimension(fact_df, dim_df, ["key"], how),
        fact_df.join(dim_df, "key", how),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_small_batch_joins_large_dimension(spark, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    batch_df = create_literal_df(spark, [(1,), (1,), (None,), (-1,)], "key bigint")
    dim_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS value")
    expected_df = batch_df.join(dim_df, "key", how)
    assert_same_rows(joins.join_dimension(batch_df, dim_df, ["key"], how), expected_df)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, settings, hot_key):
    settings(LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"})
    fact_df = spark.range(6000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = joins.join_dimension(
        fact_df, spark.range(6000).selectExpr("id AS key", "1 AS one"), ["key"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "one").collect()
    )
    assert max(partition_sizes.values()) < 1000


def test_merge_helpers(spark):
    schema = "key int, time int, value string"
    stored_df = create_literal_df(
        spark, [(1, 5, "kept"), (2, 5, "old"), (3, 5, "old")], schema
    )
    batch_df = create_literal_df(
        spark, [(2, 6, None), (3, 5, "again"), (4, 1, "new")], schema
    )
    assert collect_sorted_rows(
        merge.filter_new_keys(batch_df, stored_df, ["key"]), "key"
    ) == [(4,)]
    assert collect_sorted_rows(
        merge.filter_newer_versions(batch_df, stored_df, ["key"], ["time"]), "key"
    ) == [(2,), (4,)]
    upserted_df = merge.upsert_by_key(stored_df, batch_df, ["key"])
    assert collect_by_key(upserted_df, "key", "value") == {
        1: "kept",
        2: None,
        3: "again",
        4: "new",
    }
    preserved_df = merge.preserve_stored_values(batch_df, stored_df, ["key"], ["time"])
    assert collect_by_key(preserved_df, "key", "time") == {2: 5, 3: 5, 4: 1}


def test_count_rows_includes_empty_dataframes(spark):
    counts_df = count_rows({"some": spark.range(3), "none": spark.range(0)}, "name")
    assert collect_by_key(counts_df, "name", "row_count") == {"some": 3, "none": 0}


def test_missing_days_are_filled(spark):
    data = [(date(2025, 1, day), day, day) for day in (1, 3, 9)]
    daily_df = create_literal_df(spark, data, "day date, flow int, stock int")
    filled_df = fill_missing_days(daily_df, "day", date(2025, 1, 4), carry=["stock"])
    assert [row[1:] for row in collect_sorted_rows(filled_df)] == [
        (1, 1),
        (None, 1),
        (3, 3),
        (None, 3),
    ]


def test_time_bucketed_operators_match_single_window_per_key(spark):
    rng, start = Random(1), at("2025-03-08T20:00")
    data = [
        (
            key,
            start + timedelta(minutes=minute),
            rng.randint(-3, 3),
            rng.choice("aaaaab"),
        )
        for key, size in (("hot", 400), (None, 30), ("single", 1))
        for minute in rng.sample(range(1500), size)
    ]
    df = create_literal_df(
        spark, data, "key string, time timestamp_ntz, n int, tag string"
    )
    window = "OVER (PARTITION BY key ORDER BY time)"
    assert_same_rows(
        running_sum(df, ["key"], "time", "n"),
        df.selectExpr("*", f"sum(n) {window} running_n"),
    )
    changes_df = df.selectExpr("*", f"lag(tag) {window} AS previous").filter(
        "NOT tag <=> previous"
    )
    superseded_df = df.withColumns({"n": F.lit(-9), "tag": F.lit("c")})
    assert_same_rows(
        collapse_value_runs(df.union(superseded_df), ["key"], "time", "tag", ["n"]),
        changes_df.selectExpr(
            "key",
            f"row_number() {window} AS run_no",
            "tag",
            "time",
            f"lead(time) {window} AS until",
            "previous",
        ),
    )


def test_trailing_window_counts_match_brute_force(spark):
    rng, start = Random(2), at("2025-03-08")
    data = [
        (
            rng.choice([1, 1, 1, 2, None]),
            start + timedelta(minutes=20 * rng.randrange(200)),
        )
        for _ in range(400)
    ]
    df = create_literal_df(spark, [*data, (1, None)], "key int, time timestamp_ntz")
    expected = {
        (
            key,
            time,
            sum(k == key and time - timedelta(hours=3) <= t < time for k, t in data),
        )
        for key, time in data
        if key is not None
    }
    assert collect_sorted_rows(
        trailing_window_counts(df, "key", "time", 3, "recent")
    ) == sorted(expected)


def get_ancestors(parents, node):
    """Return the distinct ancestors of ``node``, nearest first."""
    ancestors = []
    while (node := parents[node]) is not None and node not in ancestors:
        ancestors.append(node)
    return ancestors


def random_parent_map(seed):
    rng = Random(seed)
    return {node: rng.choice([None, *range(60)]) for node in range(60)}


HIERARCHIES = {
    "long_chain": {0: None} | {node: node - 1 for node in range(1, 70)},
    "long_loop_with_tail": {node: (node + 1) % 37 for node in range(37)}
    | {40: 41, 41: 42, 42: 5},
    "loop_of_a_power_of_two": {node: (node + 1) % 8 for node in range(8)},
    "long_tail_into_own_parent": {30: 30} | {node: node + 1 for node in range(30)},
    "no_parents": {1: None, 2: None},
    "random": random_parent_map(3),
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_hierarchy_operators_match_brute_force_traversal(spark, parents):
    data = [(node, parent, node + 1) for node, parent in parents.items()]
    nodes_df = create_literal_df(spark, data, "node int, parent int, weight bigint")
    ancestors_by_node = {node: get_ancestors(parents, node) for node in parents}

    expected_roots = []
    for node, ancestors in ancestors_by_node.items():
        last_node = [node, *ancestors][-1]
        root_and_depth = (
            (last_node, len(ancestors)) if parents[last_node] is None else (None, None)
        )
        expected_roots.append((node, *root_and_depth, node in ancestors))
    assert collect_sorted_rows(
        resolve_roots(nodes_df), "node", "top", "depth", "in_loop"
    ) == sorted(expected_roots)

    expected_sums = {
        parent: sum(
            node + 1
            for node, ancestors in ancestors_by_node.items()
            if parent in ancestors and node != parent
        )
        for parent in set(parents.values()) - {None}
    }
    assert (
        collect_by_key(sum_descendants(nodes_df, ["weight"]), "node", "weight")
        == expected_sums
    )


def test_connected_components_match_brute_force(spark):
    rng = Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (999, 999),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots_df = connected_components(
        create_literal_df(spark, [*edges, (None, 1)], "a int, b int"), "a", "b"
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert collect_by_key(roots_df, "node", "root") == expected
