"""Tests comparing sketches, confidence intervals and fitted models with exact computations on the same rows."""

import math
from collections import defaultdict

import numpy as np
import pytest

from boxframe.evaluation.bootstrap import bootstrap_f1_intervals
from boxframe.evaluation.calibration import apply_calibration
from boxframe.evaluation.scores import count_outcomes_per_image
from boxframe.frames import create_local_dataframe
from boxframe.jobs.evaluation import calibrate
from boxframe.limits import SLICE_ROWS
from boxframe.operators.shapes import cluster_shapes
from boxframe.plans import evaluation, exploration
from boxframe.plans.road_dataset import build_evaluation
from boxframe.sinks.tables import StoredTable
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, settings
from tests.tiny_dataset import make_annotation, table


@pytest.fixture(scope="module")
def truth(spark, odd_rows):
    return build_evaluation(spark, str(odd_rows)).truth.collect()


@pytest.fixture(scope="module")
def runs(spark, odd_rows, truth):
    """Map each run to its (prediction, matched annotation ID) pairs, sorted by descending confidence."""
    predictions = build_evaluation(spark, str(odd_rows)).predictions.collect()
    matches = brute_force.match(predictions, truth)
    matches_by_run = defaultdict(list)
    for pred in brute_force.sort_by_confidence(predictions):
        matches_by_run[pred.run_name].append((pred, matches[pred.pred_id]))
    return matches_by_run


def test_approx_average_precision_is_within_tolerance_with_tied_confidences(
    spark, odd_rows, runs, truth
):
    actual = evaluation.approx_average_precision(spark, str(odd_rows)).collect()
    assert len(actual) == len(runs) * len({gt.category for gt in truth})
    for row in actual:
        tp_flags = [
            box_id is not None
            for pred, box_id in runs[row.run_name]
            if pred.category == row.category
        ]
        assert (row.n_pred, row.n_truth) == (
            len(tp_flags),
            sum(gt.category == row.category for gt in truth),
        )
        assert row.approx_ap == pytest.approx(
            brute_force.average_precision(tp_flags, row.n_truth), abs=0.02
        )


def test_confidence_intervals_match_reference_bootstrap(spark, odd_rows, runs, truth):
    intervals_df = evaluation.metric_confidence_intervals(spark, str(odd_rows))
    assert_same_rows(
        bootstrap_f1_intervals(
            count_outcomes_per_image(
                build_evaluation(spark, str(odd_rows))
            ).repartition(3)
        ),
        collect_sorted_rows(intervals_df),
    )
    assert intervals_df.count() == len(runs)
    for row in intervals_df.collect():
        f1_terms_by_image = defaultdict(lambda: np.zeros(2))
        for gt in truth:
            f1_terms_by_image[gt.image_id] += (0, 1)
        for pred, box_id in runs[row.run_name]:
            f1_terms_by_image[pred.image_id] += (2 * (box_id is not None), 1)
        f1_terms = np.array(list(f1_terms_by_image.values()))
        resampled = f1_terms[
            np.random.default_rng(0).integers(
                len(f1_terms), size=(20_000, len(f1_terms))
            )
        ].sum(axis=1)
        bounds = np.percentile(resampled[:, 0] / resampled[:, 1], [0.5, 6, 94, 99.5])
        assert (row.n_images, row.f1) == (
            len(f1_terms),
            pytest.approx(f1_terms[:, 0].sum() / f1_terms[:, 1].sum()),
        )
        assert (
            bounds[0] <= row.f1_low <= bounds[1]
            and bounds[2] <= row.f1_high <= bounds[3]
        )


def test_calibration_matches_isotonic_min_max_formula_and_applies_to_new_predictions(
    spark, odd_rows, runs, tmp_path
):
    expected = []
    for run, matches in runs.items():
        confidences = sorted({pred.pred_conf for pred, _ in matches})
        counts = [
            sum(pred.pred_conf == conf for pred, _ in matches) for conf in confidences
        ]
        tp = [
            sum(
                pred.pred_conf == conf and box_id is not None
                for pred, box_id in matches
            )
            for conf in confidences
        ]
        for i, conf in enumerate(confidences):
            means = [
                [
                    sum(tp[start:end]) / sum(counts[start:end])
                    for end in range(i + 1, len(counts) + 1)
                ]
                for start in range(i + 1)
            ]
            expected.append((run, conf, counts[i], tp[i], max(map(min, means))))
    with settings(spark, {SLICE_ROWS.setting: 2}):
        assert_same_rows(
            calibrate(build_evaluation(spark, str(odd_rows)), str(tmp_path)), expected
        )

    fitted = {(run, conf): value for run, conf, _, _, value in expected}
    new_predictions_df = create_local_dataframe(
        spark, [("first", 0.6), ("other", 0.6)], "run_name STRING, pred_conf DOUBLE"
    )
    calibrated_df = apply_calibration(
        new_predictions_df, StoredTable(spark, str(tmp_path)).read()
    )
    assert_same_rows(
        calibrated_df, [("first", 0.6, fitted["first", 0.55]), ("other", 0.6, None)]
    )


def test_miss_factor_weights_minimise_regularised_loss(spark, odd_rows, runs, truth):
    actual = evaluation.miss_factor_model(spark, str(odd_rows)).collect()
    assert {row.run_name for row in actual} == set(runs) - {"weak"}
    for run_name, n_boxes, n_found, *weights, log_loss in actual:
        boxes = [
            gt
            for gt in truth
            if gt.image_id in {pred.image_id for pred, _ in runs[run_name]}
        ]
        y = np.array(
            [
                gt.annotation_id in {box_id for _, box_id in runs[run_name]}
                for gt in boxes
            ]
        )
        areas = [(gt.bbox_x2 - gt.bbox_x1) * (gt.bbox_y2 - gt.bbox_y1) for gt in boxes]
        flags = [
            (bool(gt.occluded), bool(gt.truncated), gt.timeofday == "night")
            for gt in boxes
        ]
        x = np.array(
            [
                (1, math.log(max(area, 1) / 1024), *box_flags)
                for area, box_flags in zip(areas, flags)
            ]
        )
        probs = 1 / (1 + np.exp(-x @ weights))
        assert (n_boxes, n_found) == (len(y), y.sum())
        assert np.abs(x.T @ (probs - y) + weights).max() < 1e-5
        assert log_loss == pytest.approx(-np.log(np.where(y, probs, 1 - probs)).mean())


@pytest.fixture(params=["odd rows", "road dataset"])
def data_dir(request, odd_rows, data_root):
    return odd_rows if request.param == "odd rows" else data_root / "sf0.1"


def test_approx_image_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT coalesce(split, 'all'), category, count(*), count(DISTINCT image_id) FROM annotations
             WHERE category IS NOT NULL GROUP BY category, ROLLUP (split)"""
    exact_counts = {row[:3]: row[3] for row in run_sql(sql, data_dir)[1]}
    approx_counts = {
        row[:3]: row[3]
        for row in exploration.approx_image_counts(spark, str(data_dir)).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def query_valid_box_sizes(data_dir, condition: str = "true") -> list[tuple]:
    sql = f"""SELECT category, bbox_x2 - bbox_x1 AS w, bbox_y2 - bbox_y1 AS h FROM annotations
              WHERE category IS NOT NULL AND w > 0 AND h > 0 AND {condition} ORDER BY w * h, annotation_id"""
    return run_sql(sql, data_dir)[1]


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    measurements = defaultdict(list)
    for category, w, h in query_valid_box_sizes(data_dir):
        for measure, value in {
            "width": w,
            "height": h,
            "area": w * h,
            "aspect": w / h,
        }.items():
            measurements[category, measure].append(value)
    quantiles = exploration.approx_box_size_quantiles(spark, str(data_dir)).collect()
    assert len(quantiles) == 5 * len(measurements)
    for category, measure, pct, n, estimate in quantiles:
        values = np.array(measurements[category, measure])
        assert n == len(values)
        assert (values < estimate).sum() <= (pct + 1) * n / 100 and (
            values <= estimate
        ).sum() >= (pct - 1) * n / 100


def assert_cluster_quality(clusters_df, points: np.ndarray) -> None:
    cluster_ids, widths, heights, cluster_sizes, squared_errors = np.array(
        sorted(clusters_df.collect())
    ).T
    centroids = np.column_stack([widths, heights])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert list(cluster_ids) == list(range(min(9, len(np.unique(points, axis=0)))))
    assert (np.diff(widths * heights) >= 0).all()
    assert list(cluster_sizes) == list(np.bincount(assignments))
    assert squared_errors == pytest.approx(
        np.bincount(assignments, squared_distances.min(axis=1))
    )
    assert centroids == pytest.approx(
        np.array([points[assignments == i].mean(axis=0) for i in cluster_ids]), rel=0.02
    )
    area_buckets = [bucket for bucket in np.array_split(points, 9) if len(bucket)]
    assert (
        squared_errors.sum()
        <= sum(((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in area_buckets)
        + 1e-9
    )


def test_shape_clusters_on_train_split(spark, data_dir):
    points = np.array(
        [row[1:] for row in query_valid_box_sizes(data_dir, "split = 'train'")]
    )
    assert_cluster_quality(exploration.box_shape_clusters(spark, str(data_dir)), points)


@pytest.mark.parametrize(
    "shapes",
    [
        [(0.1, 0.7)] * 20 + [(3, 3), (50, 9)],
        [(4, 4)] * 60 + [(5 + i, 9) for i in range(12)],
    ],
    ids=["fewer shapes than centres", "one shape dominates"],
)
def test_shape_clusters_with_duplicate_shapes(spark, shapes):
    rows = [
        make_annotation(i, (0, 0, w, h))
        for i, (w, h) in enumerate([*shapes, (0, 5), (-3, -3)])
    ]
    assert_cluster_quality(
        cluster_shapes(table(spark, "annotations", rows)), np.array(shapes, float)
    )
