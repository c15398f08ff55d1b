"""Rollups over hierarchies of any depth, including those with cycles.

Pointer doubling keeps one row per node: after iteration k, a node holds the sums of all nodes fewer than 2^k
levels below it and points to the ancestor 2^k levels up. Ancestor lists are never materialised.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillproof.filesystem import stage_and_clean_up
from tillproof.functions import named
from tillproof.operators.skew import lookup
from tillproof.session import staged


def subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` over each ``node`` and all its descendants, as defined by ``parent``.

    A node with a null or unknown parent is a root. Each node in a cycle counts every member exactly once.
    """
    return stage_and_clean_up(
        nodes.sparkSession, lambda: _sum_by_pointer_doubling(nodes, measures)
    )


def _sum_by_pointer_doubling(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    nodes = staged(nodes.select("node", "parent", *measures))
    state = nodes.selectExpr(
        "node", "parent", "parent AS ahead", "node AS lowest", *measures
    )
    prev_num_reached = None
    while True:
        # A staged table has accurate size statistics. A checkpoint keeps an estimate that is squared every iteration.
        state = staged(_doubling_step(state, measures))
        num_reached, num_changed = state.selectExpr(
            "count_if(reached)", "count_if(reached AND lowered)"
        ).first()
        # The set of nodes reachable in exactly 2^k steps shrinks until only nodes in cycles remain.
        if num_reached == 0 or (num_reached == prev_num_reached and num_changed == 0):
            break
        prev_num_reached = num_reached
    return (
        _resolve_cycles(state, nodes, measures)
        if num_reached
        else state.select("node", *measures)
    )


def _doubling_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    descendant_sums = state.groupBy(*named(node="ahead")).agg(
        *named(
            senders="count(*)",
            **{f"passed_{name}": f"sum({name})" for name in measures},
        )
    )
    ancestors = state.selectExpr(
        "node AS ahead", "ahead AS further", "lowest AS lowest_ahead"
    )
    return lookup(
        state.join(descendant_sums, "node", "left"), ancestors, ["ahead"]
    ).selectExpr(
        "node",
        "parent",
        "further AS ahead",
        "least(lowest, lowest_ahead) AS lowest",
        "lowest_ahead < lowest AS lowered",
        "senders IS NOT NULL AS reached",
        *(f"{name} + coalesce(passed_{name}, 0) AS {name}" for name in measures),
    )


def _resolve_cycles(
    state: DataFrame, nodes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute each cycle's sums from its members and their subtrees, since pointer doubling overcounts them."""
    cycle_nodes = state.filter("reached").selectExpr("node", "lowest AS circle")
    acyclic_nodes = state.filter("NOT reached")
    contributions = nodes.select("node", *measures).union(
        acyclic_nodes.select("parent", *measures)
    )
    sum_exprs = named(**{name: f"sum({name})" for name in measures})
    cycle_sums = (
        contributions.groupBy("node")
        .agg(*sum_exprs)
        .join(cycle_nodes, "node")
        .groupBy("circle")
        .agg(*sum_exprs)
    )
    resolved = lookup(cycle_nodes, cycle_sums, ["circle"])
    return acyclic_nodes.select("node", *measures).union(
        resolved.select("node", *measures)
    )
