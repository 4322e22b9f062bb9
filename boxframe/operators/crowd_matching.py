"""Confidence-order matching for images with too many predictions and too many truth boxes for one task.

Identical predictions are gathered in a *shape* and identical boxes in a *stack*, and only shapes and stacks are
linked. The links fall apart into connected parts, and a task walks through each part that is small enough.

A larger tangle is matched by deferred acceptance (Gale and Shapley, 1962). Every prediction proposes to its best
box; a box holds on to its strongest proposer and turns away all weaker predictions for good. Because all boxes rank
the predictions alike, the end state is exactly the greedy matching. As links are dropped the tangle falls apart too,
and its small parts are walked through.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, posexplode, struct

from boxframe.frames import materialize, spread_by
from boxframe.operators.joins import join_lookup, union_all
from boxframe.operators.overlap import OTHER_CORNERS, join_on_grid
from boxframe.operators.ranking import top_rows_per_group, with_position
from boxframe.operators.rowwise import map_rows
from boxframe.operators.tangles import split_oversized_components
from boxframe.schemas import CORNERS

_CONTEST = ["run_name", "image_id", "threshold_no"]
_SUITOR = [*_CONTEST, "turn"]
_QUEUE = [*_CONTEST, "stack"]
_ACCEPTED = [*_QUEUE, "turn", "iou", "copy_no"]

# Grouping identical boxes is only worthwhile above this many copies.
_FEW_COPIES = 3

# After this many passes, materialize the remaining candidates and check for components that now fit in one task.
_PASSES_PER_CHECKPOINT = 4


def match_by_proposals(
    predictions: DataFrame,
    ground_truth: DataFrame,
    join_keys: Sequence[str],
    thresholds: Sequence[float],
) -> DataFrame:
    """Return the matched predictions, with the matched box id for each threshold in `held_0`, `held_1`, etc.

    `iou` and the `ground_truth` columns describe the box matched at the first threshold.
    """
    dedup_keys = ["run_name", *join_keys, *CORNERS]
    priorities = materialize(
        predictions.selectExpr(
            *dedup_keys, "struct(-pred_conf AS weakness, pred_id) AS turn"
        )
    )
    pred_groups = priorities.groupBy(*dedup_keys).agg(
        F.min("turn.pred_id").alias("shape"), count("*").alias("n_turns")
    )
    grouped_boxes, has_duplicate_groups = _group_identical_boxes(
        pred_groups, ground_truth, join_keys, min(thresholds)
    )
    box_groups = grouped_boxes.where("copy_no = 1").select(
        *join_keys, *OTHER_CORNERS, "stack", "n_copies"
    )
    edges = materialize(
        join_on_grid(pred_groups, box_groups, join_keys, min(thresholds))
        .select(
            "*",
            posexplode(lit([float(t) for t in thresholds])).alias(
                "threshold_no", "threshold"
            ),
        )
        .where("iou >= threshold")
        .select(*_QUEUE, "shape", "n_turns", "iou", "n_copies")
    )
    duplicates = materialize(pred_groups.where("n_turns > 1").drop("n_turns"))
    priorities = join_lookup(priorities, duplicates, dedup_keys).selectExpr(
        "run_name", "image_id", "coalesce(shape, turn.pred_id) AS shape", "turn"
    )

    def get_value_at_threshold(threshold_no: int, column: str) -> Column:
        return expr(f"first({column}) FILTER (WHERE threshold_no = {threshold_no})")

    box_cols = ["iou", *ground_truth.drop(*join_keys, *OTHER_CORNERS).columns]
    return (
        _resolve_matches(edges, priorities, has_duplicate_groups)
        .join(grouped_boxes, ["image_id", "stack", "copy_no"])
        .groupBy("run_name", "image_id", col("turn.pred_id").alias("pred_id"))
        .agg(
            *(get_value_at_threshold(0, name).alias(name) for name in box_cols),
            *(
                get_value_at_threshold(i, "annotation_id").alias(f"held_{i}")
                for i in range(len(thresholds))
            ),
        )
    )


def _group_identical_boxes(
    pred_groups: DataFrame,
    ground_truth: DataFrame,
    join_keys: Sequence[str],
    min_iou: float,
) -> tuple[DataFrame, bool]:
    """Group heavily duplicated boxes under one `stack` id, so each prediction joins to the group only once.

    A group's `n_copies` boxes are matched in `copy_no` order. When a prediction has the same IoU with two different
    boxes, individual annotation ids break the tie, so those boxes stay ungrouped. Ungrouped boxes form groups of one.
    Return the boxes and a flag indicating whether any group may contain more than one box.
    """
    dedup_keys = [*join_keys, *OTHER_CORNERS]
    unique_boxes = ground_truth.groupBy(*dedup_keys).agg(
        F.min("annotation_id").alias("stack"), count("*").alias("n")
    )
    should_group = col("n") > _FEW_COPIES
    if unique_boxes.where(should_group).isEmpty():
        return (
            ground_truth.selectExpr(
                "*", "annotation_id AS stack", "1 AS n_copies", "1 AS copy_no"
            ),
            False,
        )

    tied_groups = (
        join_on_grid(pred_groups, unique_boxes, join_keys, min_iou)
        .withColumn(
            "n_equal",
            count("*").over(Window.partitionBy("run_name", "image_id", "shape", "iou")),
        )
        .where(should_group & (col("n_equal") > 1))
        .select("image_id", "stack")
        .distinct()
    )
    duplicates = materialize(
        unique_boxes.where(should_group).join(
            tied_groups, ["image_id", "stack"], "left_anti"
        )
    )
    grouped_boxes = join_lookup(ground_truth, duplicates, dedup_keys).selectExpr(
        *ground_truth.columns,
        "coalesce(stack, annotation_id) AS stack",
        "coalesce(n, 1) AS n_copies",
    )
    return (
        materialize(
            with_position(
                grouped_boxes, ["image_id", "stack"], ["annotation_id"], "copy_no"
            )
        ),
        True,
    )


def _resolve_matches(
    edges: DataFrame, priorities: DataFrame, has_duplicate_groups: bool
) -> DataFrame:
    """Return the matched pairs, with `copy_no` identifying the matched box within its group."""
    endpoints = [struct(lit(name), name) for name in ("shape", "stack")]
    pred_keys = ["run_name", "image_id", "shape"]
    # Put a prediction group's weight on one of its edges, so it counts only once towards the component size.
    weight_edges = (
        edges.where("n_turns > 1")
        .groupBy(*_CONTEST, "shape")
        .agg(F.min("stack").alias("carrier"))
    )
    marked = join_lookup(edges, materialize(weight_edges), [*_CONTEST, "shape"])
    small, oversized = split_oversized_components(
        marked, _CONTEST, endpoints, weight="if(stack <=> carrier, n_turns, 1)"
    )
    component_lookup = materialize(small.select(*_CONTEST, "shape", "part").distinct())
    matches = [
        _match_components(
            small, join_lookup(priorities, component_lookup, pred_keys, "inner")
        )
    ]

    if oversized is not None:
        oversized = oversized.join(priorities, pred_keys).selectExpr(
            *_QUEUE, "turn.pred_id AS shape", "turn", "iou", "n_copies"
        )
    while oversized is not None:
        candidates = all_candidates = materialize(oversized)
        for _ in range(_PASSES_PER_CHECKPOINT):
            proposals = _propose(candidates, has_duplicate_groups)
            if proposals.where("copy_no > n_copies").isEmpty():
                return union_all(*matches, proposals.select(*_ACCEPTED))
            # A full box group stays full and its priority cutoff only tightens, so the latest cutoffs are enough.
            cutoffs = proposals.where("copy_no = n_copies").selectExpr(
                *_QUEUE, "turn AS last_turn"
            )
            candidates = join_lookup(all_candidates, cutoffs, _QUEUE)
            candidates = candidates.where(
                "last_turn IS NULL OR turn <= last_turn"
            ).drop("last_turn")
        small, oversized = split_oversized_components(
            materialize(candidates), _CONTEST, endpoints
        )
        matches.append(
            _match_components(
                small.drop("turn"), small.select(*_SUITOR, "shape", "part").distinct()
            )
        )
    return union_all(*matches)


def _propose(options: DataFrame, has_duplicate_groups: bool) -> DataFrame:
    """Select each prediction's best remaining candidate and rank the proposals per box group as `copy_no`."""
    proposals = top_rows_per_group(
        options, 1, _SUITOR, [desc("iou"), "stack"], "copy_no"
    )
    if has_duplicate_groups:
        return materialize(
            with_position(materialize(proposals), _QUEUE, ["turn"], "copy_no")
        )
    return materialize(top_rows_per_group(proposals, 2, _QUEUE, ["turn"], "copy_no"))


def _match_components(edges: DataFrame, priorities: DataFrame) -> DataFrame:
    """Match each component in one task, reading its edges by descending IoU and then its predictions by priority."""

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, *match_key), component_rows in groupby(rows, itemgetter(0, 1, 2, 3)):
            # Ids may be structs, which arrive as unhashable dicts, so use their repr as the key.
            candidates_by_group = defaultdict(deque)
            match_counts = Counter()
            for (
                *_,
                priority,
                pred_group_id,
                box_group_id,
                iou,
                n_copies,
            ) in component_rows:
                candidates = candidates_by_group[repr(pred_group_id)]
                if priority is None:
                    candidates.append((repr(box_group_id), n_copies, box_group_id, iou))
                    continue
                while candidates and match_counts[candidates[0][0]] == candidates[0][1]:
                    candidates.popleft()
                if candidates:
                    key, _, box_group_id, iou = candidates[0]
                    match_counts[key] += 1
                    yield *match_key, box_group_id, priority, iou, match_counts[key]

    df = union_all(edges, priorities).select(
        "part", *_SUITOR, "shape", "stack", "iou", "n_copies"
    )
    ordered = spread_by(df, "part").sortWithinPartitions(
        "part", *_SUITOR, desc("iou"), "stack"
    )
    return map_rows(
        ordered,
        match_partition,
        df.selectExpr(*_ACCEPTED[:-1], "0L AS copy_no").schema.toNullable().toDDL(),
    )
