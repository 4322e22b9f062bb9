"""Match predictions to ground-truth boxes.

Predictions require `pred_id`, `run_name`, `image_id`, `category`, `pred_conf` and the corners; ground truth
requires `annotation_id`, `image_id`, `category` and the corners. The ids may be of any sortable type and only
need to be unique within an image. Each run is matched independently.

Detecting crowded images takes a scan, so callers that match the same tables twice can pass a precomputed
`JoinStats` as `census`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from boxframe.frames import materialize
from boxframe.limits import HOT_KEY_ROWS
from boxframe.operators.crowd_matching import match_by_proposals
from boxframe.operators.overlap import (
    OTHER_CORNERS,
    JoinStats,
    with_other_corners,
    join_on_grid,
)
from boxframe.operators.ranking import top_rows_per_group
from boxframe.schemas import CORNERS, PREDICTION_KEY, TRUTH_KEY, require_columns

DEFAULT_IOU = 0.5

_BY_CLASS = ["image_id", "category"]
_REQUIRED_COLUMNS = ("pred_id", "run_name", "image_id", "category", "pred_conf")
PREDICTION_COLUMNS = (*_REQUIRED_COLUMNS, *CORNERS)
TRUTH_COLUMNS = ("annotation_id", "image_id", "category", *CORNERS)

# `entries` holds the candidate pairs of one image, run and class, by descending confidence and, per prediction, IoU.
# It is split into `suitors`, one array of pairs per prediction; a prediction with no overlap has one pair with a null box.
_PREDICTION_OFFSETS = "filter(sequence(0, size(entries)), i -> NOT get(entries, i - 1).pred_id <=> get(entries, i).pred_id)"
_PAIRS_BY_PREDICTION = "transform(slice(starts, 2, size(starts)), (stop, i) -> slice(entries, starts[i] + 1, stop - starts[i]))"

# The box matched to each prediction. The sequential aggregate is skipped when no two predictions share a best box.
_MATCHED_BOXES = """if(
    is_contested,
    aggregate(suitors, slice(best, 1, 0).annotation_id, (taken, pairs) -> array_append(
        taken, get(array_except(filter(pairs, pair -> pair.iou >= {threshold}D).annotation_id, taken), 0))),
    transform(best, pair -> if(pair.iou >= {threshold}D, pair.annotation_id, NULL)))
"""


def match_in_input_order(
    predictions: DataFrame,
    truth: DataFrame,
    iou_threshold: float = DEFAULT_IOU,
    keep: Sequence[str] = (),
    census: JoinStats | None = None,
) -> DataFrame:
    """Return one row per prediction with `tp`, the matched `annotation_id` and the prediction columns in `keep`.

    Each prediction selects the same-class box with the highest IoU, even if already matched (ties: lowest id),
    and each box is assigned to the lowest `pred_id` that selected it. There is no fallback to the next-best box,
    so selections are independent and need no sequential processing.
    """
    on = _BY_CLASS
    predictions, truth, census = _prepare_inputs(
        predictions, truth, [iou_threshold], on, keep, (), census
    )
    pred_columns = [*_REQUIRED_COLUMNS, *keep]

    def match_ordinary(preds: DataFrame, truth_boxes: DataFrame) -> DataFrame:
        best_pairs = _best_pair_per_prediction(
            census.join_ordinary(preds, truth_boxes, on, iou_threshold, "left")
        )
        return best_pairs.select(
            *pred_columns,
            _assign_to_first_prediction("annotation_id").alias("annotation_id"),
        )

    def match_crowded(preds: DataFrame, truth_boxes: DataFrame) -> DataFrame:
        preds = materialize(preds)
        return preds.select(*pred_columns).join(
            _match_crowded_in_input_order(preds, truth_boxes, iou_threshold),
            PREDICTION_KEY,
            "left",
        )

    matched = census.route(predictions, truth, match_ordinary, match_crowded)
    return matched.selectExpr(
        *pred_columns, "annotation_id IS NOT NULL AS tp", "annotation_id"
    )


def match_by_confidence(
    predictions: DataFrame,
    truth: DataFrame,
    iou_threshold: float = DEFAULT_IOU,
    by_class: bool = True,
    keep: Sequence[str] = (),
    keep_truth: Sequence[str] = (),
    census: JoinStats | None = None,
) -> DataFrame:
    """Return one row per prediction with `tp` and the `annotation_id` and `iou` of its matched box.

    In order of descending confidence, then `pred_id`, each prediction is assigned the unmatched box with the
    highest IoU (ties: lowest id). `keep` and `keep_truth` list extra prediction and ground-truth columns to return.
    """
    matched = _match_greedily(
        predictions, truth, [iou_threshold], by_class, keep, keep_truth, census
    )
    return matched.selectExpr(
        *_REQUIRED_COLUMNS,
        *keep,
        "held_0 IS NOT NULL AS tp",
        "annotation_id",
        "iou",
        *keep_truth,
    )


def match_at_thresholds(
    predictions: DataFrame,
    truth: DataFrame,
    iou_thresholds: Sequence[float],
    census: JoinStats | None = None,
) -> DataFrame:
    """Match by confidence at several IoU thresholds with a single join, returning flags `tp_0`, `tp_1` and so on."""
    matched = _match_greedily(predictions, truth, iou_thresholds, True, (), (), census)
    tp_flags = [f"held_{n} IS NOT NULL AS tp_{n}" for n in range(len(iou_thresholds))]
    return matched.selectExpr(*_REQUIRED_COLUMNS, *tp_flags)


def match_both_ways(
    predictions: DataFrame,
    truth: DataFrame,
    iou_threshold: float = DEFAULT_IOU,
    census: JoinStats | None = None,
) -> DataFrame:
    """Return one row per prediction with its `input_order_box` and `confidence_box` ids, using a single join."""
    on, thresholds = _BY_CLASS, [iou_threshold]
    predictions, truth, census = _prepare_inputs(
        predictions, truth, thresholds, on, (), (), census
    )
    columns = [*_REQUIRED_COLUMNS, "input_order_box", "held_0 AS confidence_box"]

    def match_ordinary(preds: DataFrame, truth_boxes: DataFrame) -> DataFrame:
        matched = _match_within_groups(
            census.join_ordinary(preds, truth_boxes, on, iou_threshold, "left"),
            on,
            thresholds,
            _REQUIRED_COLUMNS,
        )
        return matched.withColumn(
            "input_order_box", _assign_to_first_prediction("first_choice")
        ).selectExpr(*columns)

    def match_crowded(preds: DataFrame, truth_boxes: DataFrame) -> DataFrame:
        preds = materialize(preds)
        truth_boxes = materialize(truth_boxes)
        input_order_matches = _match_crowded_in_input_order(
            preds, truth_boxes, iou_threshold
        ).withColumnRenamed("annotation_id", "input_order_box")
        confidence_matches = _match_crowded_by_confidence(
            preds, truth_boxes, on, thresholds, (), census
        )
        return (
            preds.join(input_order_matches, PREDICTION_KEY, "left")
            .join(confidence_matches, PREDICTION_KEY, "left")
            .selectExpr(*columns)
        )

    return census.route(predictions, truth, match_ordinary, match_crowded)


def _best_pair_per_prediction(pairs: DataFrame) -> DataFrame:
    return top_rows_per_group(
        pairs, 1, [*_BY_CLASS, "run_name", "pred_id"], [desc("iou"), "annotation_id"]
    )


def _assign_to_first_prediction(box_id_column: str) -> Column:
    box_window = Window.partitionBy(*_BY_CLASS, "run_name", box_id_column).orderBy(
        "pred_id"
    )
    return when(row_number().over(box_window) == 1, col(box_id_column))


def _match_crowded_in_input_order(
    predictions: DataFrame, truth: DataFrame, iou_threshold: float
) -> DataFrame:
    """Return the pairs matched in input order for crowded images."""
    deduplicated_truth = truth.groupBy(*_BY_CLASS, *OTHER_CORNERS).agg(
        F.min("annotation_id").alias("annotation_id")
    )
    best_pairs = _best_pair_per_prediction(
        join_on_grid(predictions, deduplicated_truth, _BY_CLASS, iou_threshold)
    )
    return best_pairs.groupBy(*TRUTH_KEY).agg(F.min("pred_id").alias("pred_id"))


def _match_greedily(
    predictions: DataFrame,
    truth: DataFrame,
    thresholds: Sequence[float],
    by_class: bool,
    keep: Sequence[str],
    keep_truth: Sequence[str],
    census: JoinStats | None,
) -> DataFrame:
    """Return each prediction with its matched box `held_<n>` per threshold, plus box columns for the first threshold."""
    on = _BY_CLASS if by_class else ["image_id"]
    predictions, truth, census = _prepare_inputs(
        predictions, truth, thresholds, on, keep, keep_truth, census
    )
    pred_columns = [*_REQUIRED_COLUMNS, *keep]

    def match_ordinary(preds: DataFrame, truth_boxes: DataFrame) -> DataFrame:
        pairs = census.join_ordinary(preds, truth_boxes, on, min(thresholds), "left")
        return _match_within_groups(
            pairs, on, thresholds, pred_columns, keep_truth
        ).drop("first_choice")

    def match_crowded(preds: DataFrame, truth_boxes: DataFrame) -> DataFrame:
        matched = _match_crowded_by_confidence(
            preds, truth_boxes, on, thresholds, keep_truth, census
        )
        return preds.select(*pred_columns).join(matched, PREDICTION_KEY, "left")

    return census.route(predictions, truth, match_ordinary, match_crowded)


def _match_crowded_by_confidence(
    predictions: DataFrame,
    truth: DataFrame,
    on: Sequence[str],
    thresholds: Sequence[float],
    keep_truth: Sequence[str],
    census: JoinStats,
) -> DataFrame:
    """Compute the match columns of `_match_greedily` for crowded images. Unmatched predictions may be omitted."""
    if census.most_matches > HOT_KEY_ROWS.of(predictions):
        return match_by_proposals(predictions, truth, on, thresholds)
    pairs = join_on_grid(predictions, truth, on, min(thresholds)).select(
        *_REQUIRED_COLUMNS, "annotation_id", "iou", *keep_truth
    )
    matched = _match_within_groups(
        _prune_candidate_pairs(pairs, thresholds, census),
        on,
        thresholds,
        _REQUIRED_COLUMNS,
        keep_truth,
    )
    return matched.drop("category", "pred_conf", "first_choice")


def _match_within_groups(
    pairs: DataFrame,
    on: Sequence[str],
    thresholds: Sequence[float],
    pred_columns: Sequence[str],
    keep_truth: Sequence[str] = (),
) -> DataFrame:
    """Greedily match each (`on`, run) group within a single task. The number of pairs per group must be bounded."""
    group_keys = [*on, "run_name"]
    pred_fields = [name for name in pred_columns if name not in group_keys]
    truth_fields = ["iou", *keep_truth]
    fields = [
        "-pred_conf AS weakness",
        "pred_id",
        "-iou AS misfit",
        "annotation_id",
        *pred_fields,
        *truth_fields,
    ]
    match_exprs = {
        f"held_{n}": _MATCHED_BOXES.format(threshold=float(t))
        for n, t in enumerate(thresholds)
    }
    best_box_ids = "array_compact(best.annotation_id)"
    return (
        pairs.groupBy(*group_keys)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({', '.join(dict.fromkeys(fields))}))) AS entries"
            )
        )
        .selectExpr(
            *group_keys,
            f"{_PREDICTION_OFFSETS} AS starts",
            f"{_PAIRS_BY_PREDICTION} AS suitors",
            "transform(suitors, pairs -> pairs[0]) AS best",
            f"size(array_distinct({best_box_ids})) < size({best_box_ids}) AS is_contested",
            *(f"{expr} AS {name}" for name, expr in match_exprs.items()),
        )
        .selectExpr(
            *group_keys, f"inline_outer(arrays_zip(suitors, {', '.join(match_exprs)}))"
        )
        .selectExpr(
            *group_keys,
            *match_exprs,
            *(f"suitors[0].{name} AS {name}" for name in pred_fields),
            "suitors[0].annotation_id AS first_choice",
            "held_0 AS annotation_id",
            *(
                f"get(suitors, int(array_position(suitors.annotation_id, held_0)) - 1).{name} AS {name}"
                for name in truth_fields
            ),
        )
    )


def _prune_candidate_pairs(
    pairs: DataFrame, thresholds: Sequence[float], census: JoinStats
) -> DataFrame:
    """Drop pairs that cannot match in images where one join side is small. The matching result is unchanged.

    If the small side has n rows, a run has at most n matches. A prediction can therefore only match one of its
    top n boxes by IoU, and a box can only match one of the n highest-confidence predictions whose IoU with it
    meets the threshold.
    """
    limit = HOT_KEY_ROWS.of(pairs)
    pairs = top_rows_per_group(
        pairs, limit, PREDICTION_KEY, [desc("iou"), "annotation_id"]
    )
    if census.most_boxes > limit:
        binned_pairs = pairs.withColumn(
            "grade", F.expr(" + ".join(f"int(iou >= {float(t)}D)" for t in thresholds))
        )
        pairs = top_rows_per_group(
            binned_pairs, limit, [*TRUTH_KEY, "grade"], [desc("pred_conf"), "pred_id"]
        )
    return pairs.drop("position", "grade")


def _prepare_inputs(
    predictions: DataFrame,
    truth: DataFrame,
    thresholds: Sequence[float],
    on: Sequence[str],
    keep: Sequence[str],
    keep_truth: Sequence[str],
    census: JoinStats | None,
) -> tuple[DataFrame, DataFrame, JoinStats]:
    if not thresholds or not all(0 < threshold <= 1 for threshold in thresholds):
        raise ValueError(
            f"IoU thresholds must lie above 0 and at most at 1, not {list(thresholds)}"
        )
    require_columns(predictions, [*PREDICTION_COLUMNS, *keep], "predictions")
    require_columns(truth, [*TRUTH_COLUMNS, *keep_truth], "truth")
    predictions = predictions.select(*dict.fromkeys([*PREDICTION_COLUMNS, *keep]))
    truth = with_other_corners(
        truth.select("annotation_id", *on, *CORNERS, *keep_truth)
    )
    return (
        predictions,
        truth,
        JoinStats.of(predictions, truth) if census is None else census,
    )
