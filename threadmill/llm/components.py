"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge always points from a ``node`` to a smaller ``parent``. Neither step collects a node's neighbours: each uses
a partial min aggregation and a salted join, so even a hub with a third of all edges is spread over many tasks. Each
iteration is materialized to shared storage, so losing an executor does not recompute earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadmill.operators.skew import salted_join
from threadmill.runtime.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, given edges between integer ids ``a`` and ``b``.

    Each component's minimum node is omitted from the output, as are isolated nodes.
    """
    edges = materialize(
        edge_list.filter("a <> b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as parent")
        .distinct()
    )
    while _count_unconverged_nodes(edges):
        edges = materialize(small_star(large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) as parent")


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = salted_join(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) as node", "lowest as parent"
    ).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _count_unconverged_nodes(edges: DataFrame) -> int:
    """Count the nodes that have both a parent and another neighbour. A converged star forest has none."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_parent) and count(*) > 1 as unsettled"))
        .filter("unsettled")
        .count()
    )
