"""Error analysis: false negatives, causes of false positives, and disagreement between runs or matchers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    when,
)

from boxframe.evaluation.base import Evaluation
from boxframe.frames import materialize
from boxframe.functions.geometry import Box
from boxframe.operators.joins import sum_by_key, join_lookup
from boxframe.operators.matching import match_both_ways
from boxframe.operators.overlap import JoinStats, with_other_corners, best_overlaps
from boxframe.operators.ranking import top_rows_per_group
from boxframe.schemas import CORNERS, PREDICTION_KEY

# Minimum IoU at which a false positive is attributed to an object rather than to the background.
NEAR_IOU = 0.1

_BOX_KEY = ["image_id", "category", "annotation_id"]


def find_largest_false_negatives(evaluation: Evaluation, k: int = 20) -> DataFrame:
    """Return the `k` largest false negatives per run and category, with their `best_iou` over the run's predictions."""
    boxes = evaluation.truth.select(
        "annotation_id", "image_id", "category", *CORNERS, Box.of().area.alias("area")
    )
    unmatched = evaluation.per_run(
        boxes.join(_collect_runs_per_box(evaluation), _BOX_KEY, "left")
    )
    unmatched = unmatched.where("array_contains(runs, run_name) IS NOT TRUE").drop(
        "runs"
    )
    largest = materialize(
        top_rows_per_group(
            unmatched, k, ["run_name", "category"], [desc("area"), "annotation_id"]
        )
    )

    join_keys = ["run_name", "image_id"]
    candidates = join_lookup(
        evaluation.predictions.select(*join_keys, *CORNERS),
        largest.select(*join_keys),
        join_keys,
        "left_semi",
    )
    candidates = with_other_corners(materialize(candidates))
    overlaps = best_overlaps(
        largest,
        candidates,
        join_keys,
        JoinStats.of(largest, candidates),
        best_iou=lit(True),
    )
    return overlaps.select(
        "run_name",
        "category",
        "position",
        "annotation_id",
        "image_id",
        "area",
        "best_iou",
    )


def classify_false_positives(evaluation: Evaluation) -> DataFrame:
    """Return each false positive with its best same-class and other-class IoU, and the `cause` derived from them."""
    false_positives = (
        evaluation.matches(keep=CORNERS)
        .where("NOT tp")
        .select(*PREDICTION_KEY, "category", *CORNERS)
    )
    if evaluation.census.has_crowds:
        false_positives = materialize(false_positives)
    truth = with_other_corners(
        evaluation.truth.selectExpr("image_id", "category AS true_category", *CORNERS)
    )
    same_class = expr("category <=> true_category")
    overlaps = best_overlaps(
        false_positives,
        truth,
        ["image_id"],
        evaluation.census,
        same_iou=same_class,
        other_iou=~same_class,
    )
    same_iou = col("same_iou")
    other_iou = col("other_iou")
    cause = (
        when(same_iou >= evaluation.iou_threshold, "duplicate")
        .when(other_iou >= evaluation.iou_threshold, "wrong_class")
        .when(same_iou >= NEAR_IOU, "poor_location")
        .when(other_iou >= NEAR_IOU, "class_and_location")
        .otherwise("background")
    )
    return overlaps.select(
        "pred_id", "run_name", "category", "same_iou", "other_iou", cause.alias("cause")
    )


def agreement_between_runs(evaluation: Evaluation) -> DataFrame:
    """Count the ground truth boxes detected by both runs, only one or neither, per run pair and category.

    Boxes are pre-aggregated by the set of runs that detected them, so run pairs are generated once per distinct set.
    """
    run_set_counts = materialize(
        _collect_runs_per_box(evaluation).groupBy("category", "runs").count()
    )
    run_set_counts = run_set_counts.selectExpr("*", "posexplode(runs) AS (i, run_name)")
    tp_counts = sum_by_key(
        ["category", "run_name"],
        evaluation.per_run(evaluation.count_truth("category")),
        run_set_counts.selectExpr("category", "run_name", "count AS n_found"),
    )
    run_pairs = (
        tp_counts.selectExpr(
            "category", "run_name AS run_a", "n_found AS n_a", "n_truth"
        )
        .join(
            tp_counts.selectExpr("category", "run_name AS run_b", "n_found AS n_b"),
            "category",
        )
        .where("run_a < run_b")
    )
    shared_counts = run_set_counts.selectExpr(
        "category",
        "run_name AS run_a",
        "explode(slice(runs, i + 2, size(runs))) AS run_b",
        "count AS n_both",
    )
    return sum_by_key(
        ["run_a", "run_b", "category"], run_pairs, shared_counts
    ).selectExpr(
        "run_a",
        "run_b",
        "category",
        "n_both",
        "n_a - n_both AS n_only_a",
        "n_b - n_both AS n_only_b",
        "n_truth - n_a - n_b + n_both AS n_neither",
    )


def agreement_between_matchers(evaluation: Evaluation) -> DataFrame:
    """Compare input-order and confidence-order matching per run and category.

    Returns the true positive count of each matcher and the number of predictions whose match differs.
    """
    return (
        match_both_ways(
            evaluation.predictions,
            evaluation.truth,
            evaluation.iou_threshold,
            evaluation.census,
        )
        .where("category IS NOT NULL")
        .groupBy("run_name", "category")
        .agg(
            count("*").alias("n_pred"),
            count("input_order_box").alias("tp_input"),
            count("confidence_box").alias("tp_confidence"),
            expr("count_if(NOT input_order_box <=> confidence_box) AS n_changed"),
        )
    )


def _collect_runs_per_box(evaluation: Evaluation) -> DataFrame:
    """Return each matched ground truth box with the sorted list of `runs` that matched it."""
    return (
        evaluation.matches()
        .where("tp")
        .groupBy(*_BOX_KEY)
        .agg(sort_array(collect_list("run_name")).alias("runs"))
    )
