"""Compute subtree totals for an arbitrary forest in a logarithmic number of join rounds.

Implements parallel tree contraction (Miller and Reif, "Parallel Tree Contraction and Its Application", 1985). Each
round *rakes* every leaf into its parent, then *compresses* chains by splicing out single-child nodes. A live node
tracks two sums: `own` is its value plus everything raked into it, and `edge` is the sum over the nodes spliced out
between it and its current parent. Its total is therefore `own` plus the `edge` and total of each live child. A node's
total is final once it has no children left; totals of spliced nodes are resolved by unwinding the rounds in reverse
order. Children are only ever aggregated, so there is no limit on fan-out.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from boxframe.frames import materialize_as_parquet
from boxframe.schemas import require_columns


class Round(NamedTuple):
    """Post-rake state of the nodes that had children at the start of a round."""

    nodes: DataFrame
    n_unfinished: int
    n_spliced: int


def subtree_totals(forest: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum each integer column in `values` over the subtree of every `node`, including the node itself.

    `forest` has one row per node, with `node`, `parent` (null for roots), `n_children` and the value columns. Null
    values count as 0. Node IDs are structs that include a `depth` field. `forest` is scanned three times.
    """
    require_columns(forest, ["node", "parent", "n_children", *values], "forest")
    value_indices = range(len(values))
    own_cols = [
        coalesce(col(name).cast("bigint"), lit(0)).alias(f"own_{n}")
        for n, name in enumerate(values)
    ]
    live = forest.select(
        "node",
        "parent",
        "n_children",
        *own_cols,
        *(expr(f"0L AS edge_{n}") for n in value_indices),
    )
    return (
        _leaf_totals(live, value_indices)
        .union(_expand(_contract(live, value_indices), value_indices))
        .toDF("node", *values)
    )


def _contract(live: DataFrame, places: range) -> list[Round]:
    """Rake and compress until no node has children. Each round is materialized, and sizes shrink geometrically."""
    rounds = []
    while not rounds or rounds[-1].n_unfinished:
        observation = Observation()
        metrics = expr("count_if(n_children > 0) AS n_unfinished"), expr(
            "count_if(is_spliced) AS n_spliced"
        )
        raked = materialize_as_parquet(
            _rake(live, places).observe(observation, *metrics)
        )
        rounds.append(Round(raked, **observation.get))
        live = _compress(raked, places)
    return rounds


def _rake(live: DataFrame, places: range) -> DataFrame:
    """Aggregate leaves into their parents and flag the nodes to splice out, recording each one's only `child`."""
    child_aggregates = live.groupBy(col("parent").alias("node")).agg(
        expr("count_if(n_children > 0) AS n_left"),
        expr("max(if(n_children > 0, node, NULL)) AS child"),
        *(
            expr(f"sum(if(n_children = 0, own_{n} + edge_{n}, 0)) AS raked_{n}")
            for n in places
        ),
        *(
            expr(f"sum(if(n_children = 0, 0, edge_{n})) AS child_edge_{n}")
            for n in places
        ),
    )
    is_in_chain = (col("n_left") == 1) & isnotnull("parent")
    is_local_min = (_splice_priority("node") < _splice_priority("parent")) & (
        _splice_priority("node") < _splice_priority("child")
    )
    return (
        live.where("n_children > 0")
        .join(child_aggregates.hint("merge"), "node")
        .select(
            "node",
            "parent",
            col("n_left").alias("n_children"),
            "child",
            (is_in_chain & is_local_min).alias("is_spliced"),
            *(expr(f"own_{n} + raked_{n} AS own_{n}") for n in places),
            *(f"{name}_{n}" for name in ("edge", "child_edge") for n in places),
        )
    )


def _splice_priority(node_col: str) -> Column:
    """Return a node's splice priority. Only local minima are spliced out, so spliced nodes are never adjacent.

    Ordering by the lowest set bit of the depth halves a chain in every round; a hash breaks ties.
    """
    depth = col(node_col)["depth"].cast("bigint")
    lowest_bit = when(depth > 0, depth.bitwiseAND(-depth)).otherwise(1 << 62)
    return struct(lowest_bit.alias("lowest_bit"), xxhash64(node_col).alias("lot"))


def _compress(raked: DataFrame, places: range) -> DataFrame:
    """Remove each spliced node and reparent its child to the child's grandparent."""
    bypassed_exprs = [f"own_{n} + edge_{n} AS bypassed_{n}" for n in places]
    bypass_edges = raked.where("is_spliced").selectExpr(
        "child AS node", "parent AS grandparent", *bypassed_exprs
    )
    return (
        raked.where("NOT is_spliced")
        .join(bypass_edges.hint("merge"), "node", "left")
        .selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "n_children",
            *(f"own_{n}" for n in places),
            *(f"edge_{n} + coalesce(bypassed_{n}, 0) AS edge_{n}" for n in places),
        )
    )


def _expand(rounds: Sequence[Round], places: range) -> DataFrame:
    """Return totals for all first-round nodes. A spliced node's child is removed later, so it is resolved first."""
    resolved = None
    for nodes, _, n_spliced in reversed(rounds):
        resolved = (
            _leaf_totals(nodes, places)
            if resolved is None
            else resolved.union(_leaf_totals(nodes, places))
        )
        if n_spliced:
            resolved = _restore_spliced_nodes(
                resolved, nodes.where("is_spliced"), places
            )
    return resolved


def _restore_spliced_nodes(
    resolved: DataFrame, spliced: DataFrame, places: range
) -> DataFrame:
    """Add totals for the spliced parents of resolved nodes. `resolved` is read once, so it needs no materialization."""
    surplus_exprs = [f"own_{n} + child_edge_{n} AS surplus_{n}" for n in places]
    total_exprs = [
        f"total_{n} + if(is_above, surplus_{n}, 0) AS total_{n}" for n in places
    ]
    return (
        resolved.join(
            spliced.selectExpr("child AS node", "node AS above", *surplus_exprs).hint(
                "merge"
            ),
            "node",
            "left",
        )
        .selectExpr(
            "*",
            "explode(if(above IS NULL, array(false), array(false, true))) AS is_above",
        )
        .selectExpr("if(is_above, above, node) AS node", *total_exprs)
    )


def _leaf_totals(nodes: DataFrame, places: range) -> DataFrame:
    return nodes.where("n_children = 0").selectExpr(
        "node", *(f"own_{n} AS total_{n}" for n in places)
    )
