"""Detector post-processing: confidence thresholding and non-maximum suppression (NMS)."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    transform,
    when,
)

from boxframe.frames import materialize, spread_by
from boxframe.functions.geometry import Box, iou, may_intersect
from boxframe.operators.joins import sum_by_key, join_lookup, union_all
from boxframe.operators.overlap import JoinStats, with_other_corners, join_on_grid
from boxframe.operators.rowwise import map_rows
from boxframe.operators.tangles import split_oversized_components
from boxframe.schemas import CORNERS, require_columns

DEFAULT_CONFIDENCE = 0.25
DEFAULT_SUPPRESSION_IOU = 0.7

_GROUP = ["run_name", "image_id", "category_id"]
_PASSES_PER_SPLIT = 3


def confident(
    predictions: DataFrame, min_confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Return the predictions with a confidence of at least `min_confidence`."""
    return predictions.where(col("pred_conf") >= min_confidence)


def suppress_overlaps(
    predictions: DataFrame, max_iou: float = DEFAULT_SUPPRESSION_IOU
) -> DataFrame:
    """Apply greedy NMS per run, image and class, and return the kept predictions.

    A prediction is suppressed if its IoU with a higher-ranked kept prediction exceeds `max_iou`. Ranking is by
    descending confidence, then ascending `pred_id`. Each suppressed prediction counts towards `n_suppressed` of
    the highest-ranked kept prediction that suppresses it.
    """
    if not 0 <= max_iou < 1:
        raise ValueError(f"max_iou must be at least 0 and below 1, not {max_iou}")
    require_columns(
        predictions, ["pred_id", *_GROUP, "pred_conf", *CORNERS], "predictions"
    )
    ranked = predictions.selectExpr(
        *_GROUP, "struct(-pred_conf AS weakness, pred_id) AS turn", *CORNERS
    )
    join_stats = JoinStats.within(ranked, _GROUP)
    if join_stats.has_crowds:
        regular, skewed = join_stats.split(ranked)
        kept = _suppress_in_one_task(regular, max_iou).unionByName(
            _suppress_iteratively(skewed, max_iou)
        )
    else:
        kept = _suppress_in_one_task(ranked, max_iou)
    return kept.selectExpr(
        "turn.pred_id", *_GROUP, "-turn.weakness AS pred_conf", *CORNERS, "n_suppressed"
    )


def _suppress_in_one_task(ranked: DataFrame, max_iou: float) -> DataFrame:
    """Run NMS as a fold over each group in rank order, recording the position of each dropped box's suppressor."""

    def exceeds_max_iou(a: Column, b: Column) -> Column:
        box_a, box_b = (Box(*(entry[corner] for corner in CORNERS)) for entry in (a, b))
        return may_intersect(box_a, box_b) & (iou(box_a, box_b) > max_iou)

    def keep_or_suppress(acc: Column, entry: Column) -> Column:
        kept, suppressors = acc["kept"], acc["blamed"]
        suppressor_pos = array_position(
            transform(kept, lambda other: exceeds_max_iou(other, entry)), True
        )
        acc_if_kept = struct(
            array_append(kept, entry).alias("kept"), suppressors.alias("blamed")
        )
        acc_if_suppressed = struct(
            kept.alias("kept"),
            array_append(suppressors, suppressor_pos).alias("blamed"),
        )
        return when(suppressor_pos == 0, acc_if_kept).otherwise(acc_if_suppressed)

    initial_acc = expr(
        "struct(slice(entries, 1, 0) AS kept, CAST(array() AS ARRAY<BIGINT>) AS blamed)"
    )
    kept_with_counts_expr = """
        inline(transform(outcome.kept, (entry, i) -> named_struct(
            'entry', entry, 'n_suppressed', bigint(size(filter(outcome.blamed, culprit -> culprit = i + 1))))))
    """
    return (
        ranked.groupBy(*_GROUP)
        .agg(sort_array(collect_list(struct("turn", *CORNERS))).alias("entries"))
        .withColumn("outcome", aggregate("entries", initial_acc, keep_or_suppress))
        .selectExpr(*_GROUP, kept_with_counts_expr)
        .select(*_GROUP, "entry.*", "n_suppressed")
    )


def _suppress_iteratively(ranked: DataFrame, max_iou: float) -> DataFrame:
    """Run NMS on the overlap graph. Equivalent to `_suppress_in_one_task`, but scales to groups of any size.

    Identical boxes are deduplicated into one node, since the highest-ranked copy determines the outcome for all.
    Empty and inverted boxes overlap nothing, not even their duplicates.
    """
    is_proper = Box.of().is_proper
    nodes = materialize(
        ranked.where(is_proper)
        .groupBy(*_GROUP, *CORNERS)
        .agg(F.min("turn").alias("turn"), count("*").alias("n_copies"))
    )
    candidates = with_other_corners(
        nodes.selectExpr(*_GROUP, *CORNERS, "turn AS stronger")
    )
    edges = materialize(
        join_on_grid(nodes, candidates, _GROUP, max_iou)
        .where((col("iou") > max_iou) & (col("stronger") < col("turn")))
        .select(*_GROUP, "turn", "stronger", "n_copies")
    )
    suppressed = _find_suppressed_nodes(edges)
    counts = (
        _exclude_nodes(edges, suppressed, "stronger")
        .groupBy(*_GROUP, "turn", "n_copies")
        .agg(F.min("stronger").alias("culprit"))
        .selectExpr(*_GROUP, "culprit AS turn", "n_copies AS n_victims")
    )
    kept = _exclude_nodes(nodes, suppressed, "turn").join(
        sum_by_key([*_GROUP, "turn"], counts), [*_GROUP, "turn"], "left"
    )
    return union_all(
        kept.selectExpr(
            *ranked.columns, "n_copies - 1 + coalesce(n_victims, 0) AS n_suppressed"
        ),
        ranked.where(~is_proper).selectExpr("*", "0L AS n_suppressed"),
    )


def _find_suppressed_nodes(edges: DataFrame) -> DataFrame:
    """Resolve each small connected component in a single task, pruning oversized components until they fit."""
    node_keys, suppressed = [*_GROUP, "turn"], []
    while True:
        small_components, edges = split_oversized_components(
            edges, _GROUP, [col("turn"), col("stronger")]
        )
        sorted_edges = spread_by(
            small_components.select("part", *node_keys, "stronger"), "part"
        ).sortWithinPartitions("part", *node_keys)
        suppressed.append(
            materialize(
                map_rows(
                    sorted_edges,
                    _suppress_within_components,
                    small_components.select(*node_keys).schema.toNullable().toDDL(),
                )
            )
        )
        if edges is None:
            return union_all(*suppressed)
        for _ in range(_PASSES_PER_SPLIT):
            suppressed.append(_drop_next_to_kept(edges))
            edges = materialize(
                _exclude_nodes(
                    _exclude_nodes(edges, suppressed[-1], "turn"),
                    suppressed[-1],
                    "stronger",
                )
            )


def _drop_next_to_kept(edges: DataFrame) -> DataFrame:
    """Run one NMS pass: keep nodes with no higher-ranked unresolved neighbour and return the nodes they suppress."""
    edges_from_kept = _exclude_nodes(
        edges, materialize(edges.select(*_GROUP, "turn").distinct()), "stronger"
    )
    return materialize(edges_from_kept.select(*_GROUP, "turn").distinct())


def _suppress_within_components(edges: Iterator[tuple]) -> Iterator[tuple]:
    for (_, *group_key), component_edges in groupby(edges, itemgetter(0, 1, 2, 3)):
        suppressed = set()
        for *_, node, suppressor in component_edges:
            if suppressed.isdisjoint((repr(node), repr(suppressor))):
                suppressed.add(repr(node))
                yield *group_key, node


def _exclude_nodes(rows: DataFrame, nodes: DataFrame, node_col: str) -> DataFrame:
    """Anti-join `rows` with `nodes` on the group keys and `node_col`."""
    return join_lookup(
        rows,
        nodes.withColumnRenamed("turn", node_col),
        [*_GROUP, node_col],
        "left_anti",
    )
