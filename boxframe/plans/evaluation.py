"""Queries that evaluate model runs against the ground truth of the validation split.

Unless stated otherwise, predictions are matched by descending confidence, per class, at an IoU threshold of 0.5.
"""

from pyspark.sql import DataFrame, SparkSession

from boxframe.evaluation import curves, errors, scores
from boxframe.evaluation.base import count_outcomes
from boxframe.evaluation.bootstrap import bootstrap_f1_intervals
from boxframe.evaluation.bucketed import EvaluationTables
from boxframe.evaluation.miss_factors import fit_miss_factors
from boxframe.jobs.evaluation import (
    calibrate,
    score_against_label_folder,
    score_prediction_folder,
    validate,
)
from boxframe.operators.matching import TRUTH_COLUMNS
from boxframe.operators.overlap import with_other_corners, overlapping_pairs
from boxframe.operators.suppression import confident, suppress_overlaps
from boxframe.plans.road_dataset import (
    IMAGE_FOLDERS,
    build_evaluation,
    read_text_table,
    read_tables,
)
from boxframe.schemas import CORNERS
from boxframe.session import new_work_folder
from boxframe.sources.tables import read_table


def pair_iou(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IoU of each prediction with every overlapping ground-truth box of the same image and class."""
    evaluation = build_evaluation(spark, data_dir)
    ground_truth = with_other_corners(evaluation.truth.select(*TRUTH_COLUMNS))
    pairs = overlapping_pairs(
        evaluation.predictions,
        ground_truth,
        ["image_id", "category"],
        evaluation.census,
    )
    return pairs.select(
        "pred_id", "annotation_id", "run_name", "image_id", "category", "iou"
    )


def match_input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match predictions to ground truth in input order, with no fallback if the best box is already matched."""
    matches = build_evaluation(spark, data_dir).matches_in_input_order()
    return matches.drop("pred_conf").withColumnRenamed("annotation_id", "annot_id")


def match_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match predictions to ground-truth boxes in descending order of confidence."""
    return build_evaluation(spark, data_dir).matches().drop("pred_conf")


def match_in_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by confidence after writing the tables bucketed by image, so that matching needs no shuffle."""
    return (
        _build_bucketed_tables(spark, data_dir).evaluation().matches().drop("pred_conf")
    )


def match_worst_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten images with the most false positives across runs, then read only their buckets to return matches."""
    tables = _build_bucketed_tables(spark, data_dir)
    ranked = count_outcomes(tables.evaluation().matches(), "image_id").sort(
        ["fp", "image_id"], ascending=[False, True]
    )
    return (
        tables.evaluation(images=[image.image_id for image in ranked.take(10)])
        .matches()
        .drop("pred_conf")
    )


def _build_bucketed_tables(spark: SparkSession, data_dir: str) -> EvaluationTables:
    annotations, predictions = read_tables(
        spark, data_dir, "annotations", "predictions"
    )
    tables = EvaluationTables(spark, new_work_folder(spark, "buckets"))
    return tables.replace_truth(annotations).replace_runs(predictions)


def suppress_overlapping_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter predictions by confidence and apply non-maximum suppression."""
    return suppress_overlaps(
        confident(read_table(spark, data_dir, "predictions"))
    ).drop(*CORNERS)


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TP, FP and FN counts and metrics per run and class, using input-order matching."""
    return scores.input_order_scores(build_evaluation(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics and support per run for each class in `class_names`, with micro, macro and weighted averages."""
    return scores.class_report(
        build_evaluation(spark, data_dir), read_table(spark, data_dir, "class_names")
    )


def confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per run and class at confidence thresholds from 0 to 100 percent."""
    return scores.scores_by_threshold(build_evaluation(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, including unmatched ground-truth boxes and unmatched predictions."""
    return scores.confusion_counts(build_evaluation(spark, data_dir))


def image_eval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TP, FP and FN counts per run and image, ranking the images with the most errors first."""
    return scores.rank_images_by_errors(
        scores.count_outcomes_per_image(build_evaluation(spark, data_dir))
    )


def metrics_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by weather, time of day and scene."""
    return scores.scores_by_condition(build_evaluation(spark, data_dir))


def recall_by_size_and_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's recall by class, object size, occlusion and truncation."""
    return scores.recall_by(
        build_evaluation(spark, data_dir), ["occluded", "truncated"]
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve and its precision envelope per run and class."""
    return curves.precision_recall_points(build_evaluation(spark, data_dir))


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class average precision and mAP at IoU 0.5, 0.75 and 0.5:0.95."""
    return validate(
        *read_tables(spark, data_dir, "predictions", "annotations"),
        new_work_folder(spark, "validation")
    )


def average_precision_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per run and class for small, medium and large objects."""
    return curves.average_precision_per_size(build_evaluation(spark, data_dir))


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision per run and class to within 0.02, using a confidence histogram."""
    return curves.estimate_average_precision(build_evaluation(spark, data_dir))


def best_confidence_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the confidence threshold with the highest F1 for each run and class."""
    return curves.find_best_thresholds(build_evaluation(spark, data_dir))


def largest_missed_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest false negatives per run and class, and how close each was to being matched."""
    return errors.find_largest_false_negatives(build_evaluation(spark, data_dir), 20)


def false_positive_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each false positive by cause: duplicate, wrong class, poor localization, both, or background."""
    return errors.classify_false_positives(build_evaluation(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs per class by the objects that both, only one or neither detected."""
    return errors.agreement_between_runs(build_evaluation(spark, data_dir))


def compare_matchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disagreements between input-order and confidence-order matching per run and class."""
    return errors.agreement_between_matchers(build_evaluation(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's F1 with a 95% confidence interval by bootstrapping over images."""
    return bootstrap_f1_intervals(
        scores.count_outcomes_per_image(build_evaluation(spark, data_dir))
    )


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each run's confidence scores to calibrated true-positive probabilities."""
    return calibrate(
        build_evaluation(spark, data_dir), new_work_folder(spark, "calibration")
    )


def miss_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model how size, occlusion, truncation and night-time affect each run's odds of detecting an object."""
    return fit_miss_factors(build_evaluation(spark, data_dir))


def evaluate_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for the prediction files, matched to validation annotations in input order."""
    annotations, class_names = read_tables(
        spark, data_dir, "annotations", "class_names"
    )
    prediction_files = read_text_table(spark, data_dir, "prediction_files")
    return score_prediction_folder(
        prediction_files,
        annotations,
        class_names,
        new_work_folder(spark, "file-scores"),
    )


def evaluate_label_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the prediction files against the validation label files and report on the ten most frequent classes."""
    images, class_names = read_tables(spark, data_dir, "image_files", "class_names")
    labels, predictions = (
        read_text_table(spark, data_dir, name)
        for name in ("label_files", "prediction_files")
    )
    output_dir = new_work_folder(spark, "folder-scores")
    return score_against_label_folder(
        images, labels, predictions, class_names, IMAGE_FOLDERS["val"], output_dir
    )["report"]
