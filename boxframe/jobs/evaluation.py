"""Evaluate predictions from files or tables and store the results. Rerunning overwrites the results of the same runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, struct

from boxframe.evaluation.base import Evaluation
from boxframe.evaluation.calibration import (
    apply_calibration,
    fit_calibration,
    count_outcomes_by_confidence,
)
from boxframe.evaluation.curves import average_precision, summarise_average_precision
from boxframe.evaluation.scores import (
    class_report,
    count_outcomes_per_image,
    input_order_scores,
)
from boxframe.frames import materialize
from boxframe.functions.geometry import DEFAULT_IMAGE_DIMENSIONS, ImageSize
from boxframe.functions.paths import file_name, label_folder, parent_folder, stem
from boxframe.jobs.box_files import ingest_prediction_folder, store_lines
from boxframe.operators.annotations import filter_split
from boxframe.operators.joins import union_all
from boxframe.operators.matching import DEFAULT_IOU
from boxframe.schemas import CORNERS
from boxframe.sinks.tables import StoredTable, store, store_report
from boxframe.sources.box_files import (
    LABEL_LINE,
    PREDICTION_LINE,
    LineFormat,
    parse_box_files,
)

# Run name assigned to predictions loaded from a folder.
_FOLDER_RUN_NAME = "folder"


def score_prediction_folder(
    files: DataFrame,
    annotations: DataFrame,
    class_names: DataFrame,
    output: str,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
    iou_threshold: float = DEFAULT_IOU,
) -> DataFrame:
    """Match a folder's predictions to the val annotations in input order and return per-class metrics.

    Writes `predictions` (with its quarantined rows), `matches` and `metrics` under `output`.
    """
    lines = ingest_prediction_folder(
        files, class_names, f"{output}/predictions", image_size
    ).accepted
    predictions = lines.withColumns(
        {"run_name": lit(_FOLDER_RUN_NAME), "pred_id": struct("file_name", "line_no")}
    )
    evaluation = Evaluation(
        predictions, filter_split(annotations, "val"), iou_threshold, _FOLDER_RUN_NAME
    )
    matches = (
        evaluation.matches_in_input_order(keep=CORNERS)
        .select("pred_id.*", "*")
        .drop("pred_id")
    )
    metrics = input_order_scores(evaluation, store(matches, f"{output}/matches"))
    return store(metrics.drop("run_name", "n_skipped"), f"{output}/metrics")


def score_against_label_folder(
    image_files: DataFrame,
    label_files: DataFrame,
    prediction_files: DataFrame,
    class_names: DataFrame,
    image_folder: str,
    output: str,
    n_classes: int = 10,
    iou_threshold: float = DEFAULT_IOU,
) -> dict[str, DataFrame]:
    """Evaluate the images in `image_folder` (non-recursive) using only their label and prediction files.

    Writes `lines` (with its quarantined rows), per-box `outcomes`, `image_counts` and a `report` on the
    most frequent classes under `output`.
    """
    image_id = stem(file_name("file_path")).alias("image_id")
    images = (
        image_files.where(parent_folder("file_path") == image_folder)
        .select(image_id)
        .distinct()
    )

    def parse_folder(
        files: DataFrame, folder: str, line_format: LineFormat, source: str
    ) -> DataFrame:
        matched_files = (
            files.where(parent_folder("file_path") == folder)
            .select("*", image_id)
            .join(images, "image_id", "semi")
        )
        parsed = parse_box_files(matched_files, line_format, class_names, unlisted=None)
        reason = expr("coalesce(reason, if(category IS NULL, 'unknown_class', NULL))")
        return parsed.withColumns(
            {"image_id": image_id, "source": lit(source), "reason": reason}
        )

    lines = union_all(
        parse_folder(label_files, label_folder(image_folder), LABEL_LINE, "truth"),
        parse_folder(prediction_files, "", PREDICTION_LINE, "prediction"),
    ).select(
        "file_path",
        "line_no",
        "source",
        "image_id",
        "category",
        *CORNERS,
        "pred_conf",
        "line",
        "reason",
    )
    boxes = store_lines(lines, f"{output}/lines").accepted
    ground_truth = boxes.where("source = 'truth'").withColumnRenamed(
        "line_no", "annotation_id"
    )
    predictions = boxes.where("source = 'prediction'").selectExpr(
        "*", "line_no pred_id", f"'{_FOLDER_RUN_NAME}' run_name"
    )

    evaluation = Evaluation(
        predictions, union_all(ground_truth, images), iou_threshold, _FOLDER_RUN_NAME
    )
    matches = materialize(evaluation.matches())
    ranked_classes = (
        evaluation.count_truth("category")
        .join(class_names, "category")
        .sort(desc("n_truth"), "category_id")
    )
    tables = {
        "outcomes": _box_outcomes(matches, ground_truth),
        "image_counts": count_outcomes_per_image(evaluation, matches).drop("run_name"),
        "report": class_report(
            evaluation, ranked_classes.limit(n_classes), matches
        ).drop("run_name"),
    }
    return store_report(image_files.sparkSession, output, tables)


def _box_outcomes(matches: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return each predicted and ground truth box with its `outcome` ('tp', 'fp' or 'fn') and matched line number."""
    prediction_outcomes = matches.selectExpr(
        "'prediction' source",
        "image_id",
        "pred_id line_no",
        "category",
        "if(tp, 'tp', 'fp') outcome",
        "annotation_id matched_line",
        "iou",
    )
    true_positives = matches.where("tp").select(
        "image_id", "annotation_id", "pred_id", "tp", "iou"
    )
    ground_truth_outcomes = ground_truth.join(
        true_positives, ["image_id", "annotation_id"], "left"
    ).selectExpr(
        "source",
        "image_id",
        "annotation_id line_no",
        "category",
        "if(tp, 'tp', 'fn') outcome",
        "pred_id matched_line",
        "iou",
    )
    return prediction_outcomes.unionByName(ground_truth_outcomes)


def validate(predictions: DataFrame, annotations: DataFrame, output: str) -> DataFrame:
    """Evaluate each run on the val split, write `average_precision` and per-run `metrics`, and return the metrics."""
    evaluation = Evaluation.on_val(predictions, annotations)
    ap_scores = _store_runs(
        evaluation, average_precision(evaluation), f"{output}/average_precision"
    )
    return _store_runs(
        evaluation, summarise_average_precision(ap_scores), f"{output}/metrics"
    )


def calibrate(evaluation: Evaluation, output: str) -> DataFrame:
    """Fit each run's calibration, store it in `output` for `apply_calibration`, and apply it to its training data."""
    outcomes = materialize(count_outcomes_by_confidence(evaluation.matches()))
    return apply_calibration(
        outcomes, _store_runs(evaluation, fit_calibration(outcomes), output)
    )


def _store_runs(evaluation: Evaluation, df: DataFrame, folder: str) -> DataFrame:
    return StoredTable(df.sparkSession, folder).replace_runs(df, evaluation.runs)
