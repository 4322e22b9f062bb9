"""Compare overlap joins, both matchers and non-maximum suppression (NMS) with brute force on normal and skewed data."""

import random
from functools import partial
from itertools import zip_longest
from unittest.mock import Mock

import pytest

from boxframe.limits import HOT_KEY_ROWS, MAX_COMPONENT_EDGES
from boxframe.operators import crowd_matching, suppression
from boxframe.operators.matching import (
    match_at_thresholds,
    match_by_confidence,
    match_in_input_order,
)
from boxframe.operators.overlap import JoinStats, with_other_corners, join_on_grid
from boxframe.operators.suppression import suppress_overlaps
from boxframe.schemas import CORNERS
from tests import brute_force
from tests.support import collect_sorted_rows, settings
from tests.tiny_dataset import make_annotation, prediction, make_random_box, table

# (prediction count, ground-truth box count) for busy.jpg, given a per-task limit of 5 boxes on each side of the join.
BOX_COUNT_SCENARIOS = {
    "ordinary": (4, 4),
    "many boxes": (5, 60),
    "many predictions": (60, 5),
    "many of both": (24, 24),
}


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {HOT_KEY_ROWS.setting: 5}):
        yield


@pytest.fixture(params=BOX_COUNT_SCENARIOS)
def scene(request, spark, small_tasks):
    rng = random.Random(request.param)
    n_predictions, n_boxes = BOX_COUNT_SCENARIOS[request.param]
    sparse_image_ids = [f"{n}.jpg" for n in range(12)] * 4
    predictions = [
        prediction(
            n,
            make_random_box(rng),
            rng.choice([0.2, 0.5, 0.9]),
            image_id,
            run="second" if n % 9 == 0 else "first",
        )
        for n, image_id in enumerate(
            rng.sample(sparse_image_ids, len(sparse_image_ids))
            + ["busy.jpg"] * n_predictions
        )
    ]
    ground_truth = [
        make_annotation(n, make_random_box(rng), image_id)
        for n, image_id in enumerate(["busy.jpg"] * n_boxes + sparse_image_ids)
    ]
    return table(spark, "predictions", predictions), table(
        spark, "annotations", ground_truth
    )


def picks(matches) -> dict:
    return dict(matches.select("pred_id", "annotation_id").collect())


def test_only_confidence_matching_falls_back_to_next_best_box(spark):
    ground_truth = table(
        spark,
        "annotations",
        [make_annotation(1, (0, 0, 10, 10)), make_annotation(2, (0, 0, 10, 9))],
    )
    duplicate_predictions = table(
        spark,
        "predictions",
        [prediction(1, (0, 0, 10, 10), 0.3), prediction(2, (0, 0, 10, 10), 0.8)],
    )
    assert picks(match_in_input_order(duplicate_predictions, ground_truth)) == {
        1: 1,
        2: None,
    }
    assert picks(match_by_confidence(duplicate_predictions, ground_truth)) == {
        2: 1,
        1: 2,
    }


def test_iou_threshold_is_inclusive_and_null_category_never_matches(spark):
    ground_truth = table(
        spark,
        "annotations",
        [
            make_annotation(1, (0, 0, 10, 10)),
            make_annotation(2, (0, 0, 9, 9), category=None),
        ],
    )
    rows = [prediction(1, (0, 0, 10, 5)), prediction(2, (0, 0, 9, 9), category=None)]
    matches = match_by_confidence(table(spark, "predictions", rows), ground_truth)
    assert collect_sorted_rows(matches, "pred_id", "tp", "iou") == [
        (1, True, 0.5),
        (2, False, None),
    ]


def test_invalid_arguments_fail_fast(spark):
    predictions = table(spark, "predictions", [])
    ground_truth = table(spark, "annotations", [])
    with pytest.raises(ValueError, match="predictions: pred_conf, run_name"):
        match_by_confidence(predictions.drop("run_name", "pred_conf"), ground_truth)
    with pytest.raises(ValueError, match="thresholds"):
        match_in_input_order(predictions, ground_truth, 0)


def test_input_order_matching_equals_brute_force(scene):
    predictions, ground_truth = scene
    expected = brute_force.match_in_order(predictions.collect(), ground_truth.collect())
    assert collect_sorted_rows(
        match_in_input_order(predictions, ground_truth), "pred_id", "annotation_id"
    ) == sorted(expected.items())


def test_confidence_matching_equals_brute_force(scene):
    predictions, ground_truth = scene
    expected = brute_force.match(predictions.collect(), ground_truth.collect())
    ground_truth = ground_truth.withColumn("tag", -ground_truth.annotation_id)
    actual = collect_sorted_rows(
        match_by_confidence(predictions, ground_truth, keep_truth=["tag"]),
        "pred_id",
        "annotation_id",
        "tag",
    )
    assert actual == [
        (pred_id, annotation_id, annotation_id and -annotation_id)
        for pred_id, annotation_id in sorted(expected.items())
    ]


@pytest.mark.parametrize(
    "scene", ["many boxes", "many predictions", "many of both"], indirect=True
)
def test_multi_threshold_matching_equals_brute_force_per_threshold(scene):
    predictions, ground_truth = scene
    thresholds = [0.3, 0.5, 0.8, 1.0]
    expected_by_threshold = [
        brute_force.match(predictions.collect(), ground_truth.collect(), threshold)
        for threshold in thresholds
    ]
    actual = collect_sorted_rows(
        match_at_thresholds(predictions, ground_truth, thresholds),
        "pred_id",
        "tp_0",
        "tp_1",
        "tp_2",
        "tp_3",
    )
    assert actual == [
        (pred_id, *(matches[pred_id] is not None for matches in expected_by_threshold))
        for pred_id in sorted(expected_by_threshold[0])
    ]


def test_duplicates_on_both_sides_are_matched_without_cross_join(spark):
    box_exprs = [
        "'capture.jpg' image_id",
        "'car' category",
        "0D bbox_x1",
        "0D bbox_y1",
        "9D bbox_x2",
        "9D bbox_y2",
    ]
    predictions = spark.range(60_000).selectExpr(
        "id pred_id", "'first' run_name", "0.5D pred_conf", *box_exprs
    )
    ground_truth = spark.range(50_000).selectExpr("2 * id annotation_id", *box_exprs)
    matches = match_by_confidence(predictions, ground_truth)
    assert (
        matches.where(
            "annotation_id <=> if(pred_id < 50000, 2 * pred_id, NULL)"
        ).count()
        == 60_000
    )
    nms_result = suppress_overlaps(predictions.selectExpr("*", "1L category_id"))
    assert collect_sorted_rows(nms_result, "pred_id", "n_suppressed") == [(0, 59_999)]


@pytest.fixture
def passes(monkeypatch) -> Mock:
    """Count distributed matching and NMS iterations over entire connected components."""
    counter = Mock(side_effect=lambda func, *args: func(*args))
    for module, name in (
        (crowd_matching, "_propose"),
        (suppression, "_drop_next_to_kept"),
    ):
        monkeypatch.setattr(module, name, partial(counter, getattr(module, name)))
    return counter


def make_overlapping_box_chain(n_boxes: int, y: int = 0) -> list[tuple]:
    """Return a chain of boxes in which only adjacent boxes have an IoU above 0.7."""
    return [(10 * n, y, 10 * n + 100, y + 10) for n in range(n_boxes)]


def test_identical_predictions_on_jittered_boxes_need_no_distributed_iterations(
    spark, passes
):
    rng = random.Random(3)
    boxes = [
        tuple(corner + rng.uniform(-20, 20) for corner in (0, 0, 100, 100))
        for _ in range(1500)
    ]
    ground_truth = table(
        spark, "annotations", [make_annotation(n, box) for n, box in enumerate(boxes)]
    )
    predictions = table(
        spark,
        "predictions",
        [prediction(n, (0, 0, 100, 100), rng.random()) for n in range(1500)],
    )
    ranked_predictions = brute_force.sort_by_confidence(predictions.collect())
    expected = dict(
        zip_longest(
            (p.pred_id for p in ranked_predictions),
            brute_force.choices(ranked_predictions[0], ground_truth.collect(), 0.5),
        )
    )
    assert (
        picks(match_by_confidence(predictions, ground_truth)) == expected
        and passes.call_count == 0
    )


def test_nms_on_long_chain_needs_no_distributed_iterations(spark, passes):
    predictions = table(
        spark,
        "predictions",
        [prediction(n, box) for n, box in enumerate(make_overlapping_box_chain(5000))],
    )
    assert collect_sorted_rows(
        suppress_overlaps(predictions), "pred_id", "n_suppressed"
    ) == [(n, 1) for n in range(0, 5000, 2)]
    assert passes.call_count == 0


def test_oversized_components_are_pruned_until_they_fit_in_one_task(
    spark, small_tasks, passes
):
    boxes = make_overlapping_box_chain(12) + make_overlapping_box_chain(4, y=50)
    predictions = table(
        spark, "predictions", [prediction(n, box) for n, box in enumerate(boxes)]
    )
    with settings(spark, {MAX_COMPONENT_EDGES.setting: 6}):
        nms_result = collect_sorted_rows(
            suppress_overlaps(predictions), "pred_id", "n_suppressed"
        )
    assert (
        nms_result
        == sorted(brute_force.non_max_suppression(predictions.collect(), 0.7).items())
        and passes.call_count == 3
    )

    boxes = [(0, 0, 100, 100 + n) for n in range(7)] + [(500, 0, 600, 100)] * 2
    ground_truth = table(
        spark, "annotations", [make_annotation(n, box) for n, box in enumerate(boxes)]
    )
    predicted_boxes = [(0, 0, 100, 100 - n) for n in range(7)] + boxes[-3:]
    predictions = table(
        spark,
        "predictions",
        [prediction(n, box) for n, box in enumerate(predicted_boxes)],
    )
    with settings(spark, {MAX_COMPONENT_EDGES.setting: 45}):
        actual = picks(match_by_confidence(predictions, ground_truth))
    assert (
        actual == brute_force.match(predictions.collect(), ground_truth.collect())
        and passes.call_count == 3 + 4
    )


def test_iou_ties_between_duplicate_boxes_are_broken_by_id(spark, small_tasks):
    ground_truth_boxes = [
        (0, 0, 10, 12),
        (0, 0, 12, 10),
        (0, 0, 12, 10),
        (0, 0, 10, 12),
        (0, 0, 10, 14),
    ]
    ground_truth = table(
        spark,
        "annotations",
        [make_annotation(n, box) for n, box in enumerate(ground_truth_boxes * 4)],
    )
    predicted_boxes = [(0, 0, 10, 10)] * 4 + [(0, 0, 10, 15)] * 5
    predictions = table(
        spark,
        "predictions",
        [prediction(n, box) for n, box in enumerate(predicted_boxes)],
    )
    assert picks(match_by_confidence(predictions, ground_truth)) == brute_force.match(
        predictions.collect(), ground_truth.collect()
    )


@pytest.mark.parametrize("min_iou", [0, 0.1, 0.5, 0.9])
def test_grid_join_returns_each_overlapping_pair_once(spark, min_iou):
    rng = random.Random(5)

    def make_scaled_box() -> tuple:
        scale = rng.choice([1e-3, 0.2, 0.8, 1.6, 3.2, 12.8, 25.6, 1e4])
        origin = rng.choice([0, 0, -1024, 1e18])
        return tuple(origin + scale * corner for corner in make_random_box(rng))

    predictions = table(
        spark, "predictions", [prediction(n, make_scaled_box()) for n in range(150)]
    )
    ground_truth = table(
        spark,
        "annotations",
        [make_annotation(n, make_scaled_box()) for n in range(150)],
    )
    ground_truth_rows = ground_truth.collect()
    iou_by_pair = {
        (p.pred_id, t.annotation_id): brute_force.overlap(p, t)
        for p in predictions.collect()
        for t in ground_truth_rows
    }
    right_df = with_other_corners(
        ground_truth.select("annotation_id", "image_id", *CORNERS)
    )
    pairs = join_on_grid(predictions, right_df, ["image_id"], min_iou)
    expected = sorted(
        pair for pair, iou in iou_by_pair.items() if iou > 0 and iou >= min_iou
    )
    assert (
        expected and collect_sorted_rows(pairs, "pred_id", "annotation_id") == expected
    )


@pytest.mark.parametrize("scene", ["many boxes"], indirect=True)
def test_join_stats_flags_only_skewed_image_as_hot_key(scene):
    stats = JoinStats.of(*scene)
    assert (stats.crowded, stats.most_boxes, stats.most_matches) == (["busy.jpg"], 5, 5)
    assert (stats.n_others, stats.runs) == (108, ["first", "second"])


@pytest.mark.parametrize("scene", ["ordinary", "many predictions"], indirect=True)
def test_nms_equals_brute_force(scene):
    predictions, _ = scene
    nms_result = suppress_overlaps(predictions, 0.5)
    assert collect_sorted_rows(nms_result, "pred_id", "n_suppressed") == sorted(
        brute_force.non_max_suppression(predictions.collect(), 0.5).items()
    )


def test_suppressed_prediction_does_not_suppress_others(spark):
    chain = [
        prediction(n, (10 * n, 0, 10 * n + 100, 10), 0.9 - n / 10) for n in range(3)
    ]
    assert collect_sorted_rows(
        suppress_overlaps(table(spark, "predictions", chain)), "pred_id", "n_suppressed"
    ) == [(0, 1), (2, 0)]
