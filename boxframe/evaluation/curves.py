"""Metrics that rank a run's predictions by confidence: precision-recall curves, average precision and best thresholds.

Average precision (AP) follows the COCO definition: the mean, over the 101 recall levels 0, 0.01, ..., 1, of the
maximum precision at or above each recall level.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lead, lit

from boxframe.evaluation.base import Evaluation, count_outcomes
from boxframe.frames import inline_or_materialize, materialize
from boxframe.functions.geometry import Box
from boxframe.functions.numbers import safe_divide
from boxframe.operators.joins import sum_by_key, join_lookup
from boxframe.operators.matching import match_at_thresholds
from boxframe.operators.ranking import OrderedScan

# The IoU thresholds 0.50, 0.55, ..., 0.95 that COCO averages over.
COCO_THRESHOLDS = tuple(pct / 100 for pct in range(50, 100, 5))

_CURVE_KEY = ["run_name", "category"]


def precision_recall_points(evaluation: Evaluation) -> DataFrame:
    """Return one curve point per prediction, by run and category, with the interpolated precision as `envelope`."""
    matches = (
        evaluation.matches()
        .where("category IS NOT NULL")
        .select("pred_id", *_CURVE_KEY, "pred_conf", "tp")
    )
    points = (
        _scan_by_confidence(matches, _CURVE_KEY)
        .sum_so_far(position=lit(1), cum_tp=expr("int(tp)"))
        .max_from_here(envelope=expr("cum_tp / position"))
        .rows
    )
    return join_lookup(points, evaluation.support, ["category"]).select(
        "pred_id",
        *_CURVE_KEY,
        "position",
        expr("-weakness AS pred_conf"),
        "cum_tp",
        safe_divide("cum_tp", "position").alias("precision"),
        safe_divide("cum_tp", "n_truth").alias("recall"),
        "envelope",
    )


def average_precision(
    evaluation: Evaluation, iou_thresholds: Sequence[float] = COCO_THRESHOLDS
) -> DataFrame:
    """Compute `ap` per run, category with ground truth, and `iou_threshold`.

    All thresholds share one join and one sort.
    """
    matches = match_at_thresholds(
        evaluation.predictions, evaluation.truth, iou_thresholds, evaluation.census
    )
    tp_flags = {f"cum_tp_{i}": expr(f"int(tp_{i})") for i in range(len(iou_thresholds))}
    ranked = (
        _scan_by_confidence(matches.drop("image_id"), _CURVE_KEY)
        .sum_so_far(position=lit(1), **tp_flags)
        .rows
    )

    stack_args = ", ".join(
        f"{float(t)}D, tp_{i}, cum_tp_{i}" for i, t in enumerate(iou_thresholds)
    )
    true_positives = (
        join_lookup(ranked, evaluation.support, ["category"], "inner")
        .selectExpr(
            "*",
            f"stack({len(iou_thresholds)}, {stack_args}) AS (iou_threshold, tp, cum_tp)",
        )
        .where("tp")
    )
    keys = [*_CURVE_KEY, "iou_threshold"]
    spine = evaluation.support.withColumn(
        "iou_threshold", explode(lit([float(t) for t in iou_thresholds]))
    )
    return sum_by_key(
        keys,
        evaluation.per_run(spine),
        _area_under_pr_curve(true_positives, keys, {"ap": "cum_tp / position"}),
    )


def summarise_average_precision(ap_by_threshold: DataFrame) -> DataFrame:
    """Return AP at IoU 0.5, at 0.75 and over all thresholds, per class (`kind` 'class') and as their mean ('all')."""
    return (
        ap_by_threshold.withColumn("kind", explode(lit(["class", "all"])))
        .groupBy(
            "run_name", "kind", expr("if(kind = 'class', category, NULL) AS category")
        )
        .agg(
            expr("sum(n_truth) FILTER (WHERE iou_threshold = 0.5D) AS n_truth"),
            expr("avg(ap) FILTER (WHERE iou_threshold = 0.5D) AS ap50"),
            expr("avg(ap) FILTER (WHERE iou_threshold = 0.75D) AS ap75"),
            expr("avg(ap) AS ap50_95"),
        )
    )


def average_precision_per_size(evaluation: Evaluation) -> DataFrame:
    """Compute `ap` per run, category and `size` class.

    A true positive uses the size of its ground truth box; a false positive uses the size of the predicted box.
    """
    size = Box.of().size_class
    sized_evaluation = replace(
        evaluation,
        predictions=evaluation.predictions.withColumn("own_size", size),
        rows=evaluation.rows.withColumn("size", size),
    )
    keys = [*_CURVE_KEY, "size"]
    matches = sized_evaluation.matches(keep=["own_size"], keep_truth=["size"])
    matches = matches.selectExpr(
        "pred_id", *_CURVE_KEY, "coalesce(size, own_size) AS size", "pred_conf", "tp"
    )
    scan = _scan_by_confidence(matches, keys)
    ranked = scan.sum_so_far(position=lit(1), cum_tp=expr("int(tp)")).rows

    truth_counts = inline_or_materialize(
        sized_evaluation.count_truth("category", "size")
    )
    true_positives = join_lookup(
        ranked.where("tp"), truth_counts, ["category", "size"], "inner"
    )
    return sum_by_key(
        keys,
        sized_evaluation.per_run(truth_counts),
        scan.rows.selectExpr(*keys, "1 AS n_pred"),
        _area_under_pr_curve(true_positives, keys, {"ap": "cum_tp / position"}),
    ).where("n_truth > 0")


def estimate_average_precision(
    evaluation: Evaluation, max_error: float = 0.02, n_bins: int = 8192
) -> DataFrame:
    """Compute `approx_ap` per run and category from a confidence histogram, without sorting the predictions.

    Ranking each bin's true positives last or first gives lower and upper bounds on AP; the estimate is their midpoint.
    Only curves whose bounds are too far apart, e.g. because of many tied confidences, fall back to exact ranking.
    """
    histogram = count_outcomes(
        evaluation.matches(), *_CURVE_KEY, expr(f"floor(pred_conf * {n_bins}) AS bin")
    )
    window = Window.partitionBy(*_CURVE_KEY).orderBy(desc("bin"))
    bins = materialize(
        histogram.withColumns(
            {
                "cum_tp": F.sum("tp").over(window),
                "position": F.sum(expr("tp + fp")).over(window),
            }
        )
    )
    bounds = {"low": "cum_tp / position", "high": "cum_tp / (position - fp)"}
    estimates = inline_or_materialize(
        sum_by_key(
            _CURVE_KEY,
            evaluation.per_run(evaluation.support),
            bins.selectExpr(*_CURVE_KEY, "tp + fp AS n_pred"),
            _area_under_pr_curve(
                bins.where("tp > 0").join(evaluation.support, "category"),
                _CURVE_KEY,
                bounds,
            ),
        ).where("n_truth > 0")
    )

    fallback_keys = estimates.where(f"high - low >= {2 * max_error}D").select(
        *_CURVE_KEY
    )
    if fallback_keys.isEmpty():
        estimates = estimates.withColumn("ap", lit(None))
    else:
        subset = replace(
            evaluation,
            predictions=join_lookup(
                evaluation.predictions, fallback_keys, _CURVE_KEY, "left_semi"
            ),
        )
        exact_ap = average_precision(subset, [evaluation.iou_threshold]).join(
            fallback_keys, _CURVE_KEY, "left_semi"
        )
        estimates = estimates.join(
            exact_ap.select(*_CURVE_KEY, "ap"), _CURVE_KEY, "left"
        )
    return estimates.selectExpr(
        *_CURVE_KEY, "n_truth", "n_pred", "coalesce(ap, (low + high) / 2) AS approx_ap"
    )


def find_best_thresholds(evaluation: Evaluation) -> DataFrame:
    """Find the confidence `threshold` that maximises F1 per run and category, breaking ties by highest threshold."""
    outcomes = materialize(
        count_outcomes(evaluation.matches(), *_CURVE_KEY, "pred_conf")
    )
    scan = OrderedScan.of(
        outcomes.withColumn("weakness", -col("pred_conf")), _CURVE_KEY, ["weakness"]
    )
    candidates = scan.sum_so_far(n_kept=expr("tp + fp"), cum_tp=col("tp")).rows
    best_f1_expr = "max(struct(2 * cum_tp / (n_kept + n_truth) AS f1, pred_conf AS threshold, n_kept, cum_tp AS tp))"
    return (
        join_lookup(candidates, evaluation.support, ["category"], "inner")
        .groupBy(*_CURVE_KEY, "n_truth")
        .agg(expr(best_f1_expr).alias("best"))
        .select(*_CURVE_KEY, "n_truth", "best.*")
        .selectExpr(
            *_CURVE_KEY,
            "threshold",
            "n_kept",
            "tp",
            "n_truth",
            "tp / n_kept AS precision",
            "tp / n_truth AS recall",
            "f1",
        )
    )


def _scan_by_confidence(matches: DataFrame, keys: Sequence[str]) -> OrderedScan:
    checkpointed = materialize(
        matches.selectExpr("* EXCEPT (pred_conf)", "-pred_conf AS weakness")
    )
    return OrderedScan.of(checkpointed, keys, ["weakness", "pred_id"])


def _area_under_pr_curve(
    points: DataFrame, keys: Sequence[str], precision_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute AP for each named precision expression from the curve points where `cum_tp` increases.

    Points are first aggregated to the maximum precision per recall level, so the envelope window has at most 101 rows.
    """
    recall_levels = points.groupBy(
        *keys, expr("100 * cum_tp div n_truth AS level")
    ).agg(
        *(
            expr(f"max({precision}) AS {name}")
            for name, precision in precision_exprs.items()
        )
    )
    window = Window.partitionBy(*keys).orderBy(desc("level"))
    n_levels = col("level") - lead("level", 1, -1).over(window)
    areas = recall_levels.select(
        *keys,
        *(
            (F.max(name).over(window) * n_levels).alias(name)
            for name in precision_exprs
        ),
    )
    return areas.groupBy(*keys).agg(
        *((F.sum(name) / 101).alias(name) for name in precision_exprs)
    )
