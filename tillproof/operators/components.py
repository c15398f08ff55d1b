"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and the number of iterations is logarithmic rather than linear in the length of the longest path.
"""

from pyspark.sql import DataFrame

from tillproof.functions import named
from tillproof.operators.skew import lookup
from tillproof.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root``, or smallest node, of its component. Roots have no row of their own.

    ``edges`` must have two non-null columns of the same orderable type. Edges are treated as undirected.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    directed_edges = checkpoint(directed_edges.distinct())
    while not _has_converged(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    return lookup(df, edges.groupBy("node").agg(*named(smallest="min(root)")), ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = edges.selectExpr("root AS node", "node AS larger")
    return _with_min_neighbour(reversed_edges, edges).selectExpr(
        "larger AS node", "coalesce(smallest, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = _with_min_neighbour(edges, edges)
    return with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        *named(links="count(*)", has_root="any(has_root)")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()
