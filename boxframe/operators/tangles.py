"""Partition the overlap graph of a crowded image into subgraphs that a single task can process sequentially."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from boxframe.frames import inline_or_materialize, materialize
from boxframe.limits import MAX_COMPONENT_EDGES
from boxframe.operators.components import connected_components
from boxframe.operators.joins import join_lookup


def split_oversized_components(
    edges: DataFrame,
    group_keys: Sequence[str],
    endpoints: Sequence[Column],
    weight: str = "1",
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of small subgraphs, tagged with a `part` ID, and the edges of oversized components (or None).

    A group within the size limit forms one subgraph; larger groups are split into connected components.
    `endpoints` identifies the two nodes of an edge. Node and subgraph IDs are hashes, and a collision only makes
    a subgraph larger. `edges` is scanned multiple times.
    """
    small_groups, large_groups = _split_by_size(
        edges.withColumn("part", xxhash64(*group_keys)), weight
    )
    if large_groups is None:
        return small_groups, None
    src, dst = (xxhash64(*group_keys, endpoint) for endpoint in endpoints)
    components = connected_components(
        large_groups.select(src.alias("one"), dst.alias("other"))
    )
    component_edges = join_lookup(
        large_groups.withColumn("node", src), components, ["node"]
    )
    small_components, oversized = _split_by_size(
        materialize(
            component_edges.selectExpr(*edges.columns, "coalesce(component, node) part")
        ),
        weight,
    )
    return small_groups.unionByName(small_components), (
        None if oversized is None else oversized.select(*edges.columns)
    )


def _split_by_size(edges: DataFrame, weight: str) -> tuple[DataFrame, DataFrame | None]:
    sizes = edges.groupBy("part").agg(expr(f"sum({weight}) AS size"))
    oversized = inline_or_materialize(
        sizes.where(col("size") > MAX_COMPONENT_EDGES.of(edges)).select("part")
    )
    if oversized.isEmpty():
        return edges, None
    return join_lookup(edges, oversized, ["part"], "left_anti"), join_lookup(
        edges, oversized, ["part"], "left_semi"
    )
