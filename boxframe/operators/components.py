"""Distributed connected components. The graph does not need to fit in a single task."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from boxframe.frames import materialize, materialize_compact
from boxframe.operators.joins import join_lookup

_EDGES_PER_TASK = 250_000

# Edge rewrite rules as (join key, new high, new low), where `lowest` is the joined node's smallest neighbour.
_LARGE_STAR = ("low", "high", "coalesce(lowest, low)")
_SMALL_STAR = ("high", "if(lowest < low, low, high)", "coalesce(lowest, low)")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest id it is connected to.

    The smallest node of each component is omitted from the result.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). Neighbours are aggregated rather than collected, so a node may have any degree.
    """
    endpoints = [
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    ]
    edges = materialize_compact(
        edge_list.select(*endpoints).where("high != low").distinct()
    )
    n_partitions = 1 + edges.count() // _EDGES_PER_TASK
    for join_key, high_expr, low_expr in cycle([_LARGE_STAR, _SMALL_STAR]):
        edges = edges.coalesce(n_partitions)
        unconverged = materialize_compact(
            _unconverged_nodes(edges).coalesce(n_partitions)
        ).toDF(join_key, "lowest")
        if not (n_unconverged := unconverged.count()):
            return edges.toDF("node", "component")
        updated = join_lookup(
            edges, unconverged, [join_key], table_rows=n_unconverged
        ).selectExpr(high_expr, low_expr)
        edges = materialize(
            updated.toDF("high", "low").distinct().coalesce(n_partitions)
        )


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star, each with its smallest neighbour."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return nodes.where("lowest < node AND degree > 1").drop("degree")
