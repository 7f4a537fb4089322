"""Parent-child hierarchy traversal by pointer jumping, supporting any depth and cycles.

Each iteration doubles the distance traversed from every node, so a depth of a million takes
twenty iterations. The state has one row per parent; the transitive closure of ancestor-descendant
pairs is never built.

Both operators expect one row per ``node``, whose ``parent`` is a node in the same DataFrame or
null. They scan the input several times, so it should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import join_dimension
from cupel.sources.scratch import materialize, repeat_until


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Add each node's root (``top``), its ``depth`` below the root, and an ``in_loop`` cycle flag.

    ``top`` and ``depth`` are null for nodes in or below a cycle, which have no root.
    """
    parents = nodes.selectExpr("parent AS node").distinct()
    chains = _traverse_ancestors(
        nodes.select("node", "parent").join(parents, "node"), sums=()
    )
    parent_chains = chains.selectExpr("node AS parent", "furthest", "steps", "goes_on")
    return (
        join_dimension(nodes, parent_chains, ["parent"])
        .join(
            _find_cycle_nodes(chains).withColumn("in_loop", F.lit(True)), "node", "left"
        )
        .selectExpr(
            *nodes.columns,
            "if(goes_on, NULL, coalesce(furthest, node)) AS top",
            "if(goes_on, NULL, coalesce(steps + 1, 0)) AS depth",
            "in_loop IS NOT NULL AS in_loop",
        )
    )


def sum_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the integer ``measures`` over each parent ``node``'s descendants, excluding itself."""
    child_sums = _sum_by(nodes, "parent", measures).withColumnRenamed("parent", "node")
    parents = nodes.select("node", "parent").join(child_sums, "node")
    chains = _traverse_ancestors(
        parents.selectExpr("node", "parent", "sums AS own", "sums.*"), measures
    )
    cycle_nodes = _find_cycle_nodes(chains)
    acyclic_sums = chains.join(cycle_nodes, "node", "left_anti").select(
        "node", *measures
    )

    # Sums propagated around a cycle count nodes repeatedly. Each cycle node is reachable from all
    # nodes in or below the cycle, so its sum is the cycle's total minus its own value.
    cycle_ids = chains.join(cycle_nodes, "node").selectExpr(
        "node", "least_seen AS loop"
    )
    rootless = join_dimension(
        chains.filter("goes_on"), cycle_ids.toDF("furthest", "loop"), ["furthest"]
    )
    cycle_totals = _sum_by(rootless.select("loop", "own.*"), "loop", measures)
    cyclic_sums = (
        join_dimension(cycle_ids, cycle_totals, ["loop"])
        .join(nodes, "node")
        .selectExpr("node", *(f"sums.{name} - {name} AS {name}" for name in measures))
    )
    return acyclic_sums.unionByName(cyclic_sums)


def _traverse_ancestors(parents: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Run pointer jumping until convergence. At a jump distance of n steps, each parent has:

    - ``furthest`` and ``steps``: the ancestor n steps up (or the root, if closer) and its distance;
    - ``goes_on``: whether the traversal took all n steps;
    - ``beyond``: the parent of ``furthest``;
    - ``least_seen``: the minimum node visited, which becomes the cycle id;
    - the ``sums`` columns: totals over itself and the parents fewer than n steps below it.
    """
    grandparents = parents.selectExpr("node AS parent", "parent AS beyond")
    initial_state = {
        "furthest": F.coalesce("parent", "node"),
        "steps": F.expr("bigint(parent IS NOT NULL)"),
        "goes_on": F.isnotnull("parent"),
        "least_seen": F.col("node"),
    }
    chains = materialize(
        join_dimension(parents, grandparents, ["parent"]).withColumns(initial_state)
    )
    return repeat_until(
        _pointer_jump(chains, sums), lambda df: _pointer_jump(df, sums), _has_converged
    )


def _pointer_jump(chains: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Double the jump distance: merge in the ancestor's state and add sums from incoming nodes."""
    ancestor_state = chains.selectExpr(
        "node AS furthest",
        "struct(furthest, steps, goes_on, beyond, least_seen) AS ahead",
    )
    joined = join_dimension(chains, ancestor_state, ["furthest"])
    if sums:
        incoming_sums = _sum_by(chains.filter("goes_on"), "furthest", sums).toDF(
            "node", "arrived"
        )
        joined = joined.join(incoming_sums, "node", "left")
    updates = {
        "furthest": "ahead.furthest",
        "steps": "steps + ahead.steps",
        "goes_on": "ahead.goes_on",
        "beyond": "ahead.beyond",
        "least_seen": "least(least_seen, ahead.least_seen)",
        "saw_less": "ahead.least_seen < least_seen",
        **{name: f"{name} + coalesce(arrived.{name}, 0)" for name in sums},
    }
    updated = joined.withColumns({name: F.expr(expr) for name, expr in updates.items()})
    return updated.drop("parent", "ahead", "arrived")


def _has_converged(chains: DataFrame) -> bool:
    """Check that every unfinished chain has reached a cycle and visited its minimum node.

    Outside a cycle, one more step would end or merge some chains. On a cycle it does neither, so
    ``beyond`` has as many distinct values as ``furthest``.
    """
    converged_expr = (
        "count(DISTINCT furthest) = count(DISTINCT beyond) AND count_if(saw_less) = 0"
    )
    return chains.filter("goes_on").selectExpr(converged_expr).first()[0]


def _find_cycle_nodes(converged_chains: DataFrame) -> DataFrame:
    return converged_chains.filter("goes_on").selectExpr("furthest AS node").distinct()


def _sum_by(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    sums = F.struct(*(F.sum(name).alias(name) for name in measures))
    return df.groupBy(key).agg(sums.alias("sums"))
