"""Run a detector on images to list its detections, draw them, or evaluate them against label files.

Each Python worker loads the model once and runs it on batches of `batch_size` images. Non-maximum suppression (NMS)
runs in the task that decodes the image, so only the surviving detections are ever shuffled.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    ltrim,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from boxframe.detector.networks import DEFAULT_BATCH_SIZE, Detector, iter_candidates
from boxframe.evaluation.base import Evaluation
from boxframe.evaluation.curves import average_precision, summarise_average_precision
from boxframe.frames import materialize
from boxframe.functions import drawing
from boxframe.functions.geometry import Box, CenterBox, ImageSize
from boxframe.functions.paths import (
    file_name,
    label_folder,
    parent_folder,
    stem,
    text_file_path,
)
from boxframe.jobs.box_files import write_prediction_files
from boxframe.jobs.rendering import save_picture
from boxframe.operators.classes import decode_classes
from boxframe.operators.joins import union_all
from boxframe.operators.suppression import DEFAULT_CONFIDENCE, DEFAULT_SUPPRESSION_IOU
from boxframe.schemas import CORNERS, UNKNOWN_CLASS
from boxframe.session import run_concurrently
from boxframe.sinks.tables import StoredTable, VersionedFolder, store, store_report
from boxframe.sources.box_files import LABEL_LINE, parse_lines
from boxframe.sources.pictures import (
    Decoder,
    Picture,
    filter_by_folder,
    map_picture_stream,
)
from boxframe.workers import WorkerCache

_STATUS = "CASE WHEN kept IS NULL THEN 'unreadable' WHEN size(kept) = 0 THEN 'no_detections' ELSE 'ok' END AS status"

# Number of candidate pairs that NMS compares per chunk, which bounds its memory usage.
_PAIRS_AT_ONCE = 1 << 14


def detect_objects(
    pictures: DataFrame,
    detector: Detector,
    class_names: DataFrame,
    output: str,
    min_confidence: float = DEFAULT_CONFIDENCE,
    max_iou: float = DEFAULT_SUPPRESSION_IOU,
    decoder: Decoder | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Detect objects in every image, apply NMS, and return the table `<output>/detections`.

    Each image with detections also gets a prediction file, at the same relative path, in a new version of
    `<output>/labels`. `<output>/files` records every file's `status` ('ok', 'no_detections' or 'unreadable') and its
    `saved_file`. Truncated or undecodable files are also listed in `<output>/unreadable`.
    """
    inference_df = run_inference(
        pictures, detector, class_names, min_confidence, max_iou, decoder, batch_size
    )
    return write_detections(inference_df, class_names, output)


def write_detections(
    inference_df: DataFrame, class_names: DataFrame, output: str
) -> DataFrame:
    """Write the tables and prediction files of `detect_objects` from the output of `run_inference`."""
    spark = inference_df.sparkSession
    tables = {
        "detections": _explode_detections(inference_df, class_names),
        "files": _with_output_path(inference_df.selectExpr("file_path", _STATUS)),
        "unreadable": inference_df.where("kept IS NULL").select("file_path"),
    }
    detections, files, _ = store_report(spark, output, tables).values()
    # Join before exploding to shuffle and sort one row per image instead of one per detection.
    renamed = inference_df.join(files, "file_path").withColumn(
        "file_path", col("saved_file")
    )
    lines = _explode_detections(renamed, class_names).withColumn(
        "pred_id", col("detection_no")
    )
    with VersionedFolder(spark, f"{output}/labels").new_version() as folder:
        write_prediction_files(lines, folder, ImageSize.of_row())
    return detections


def read_detections_by_file(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `detect_objects`: one row per detection, plus a status-only row per file without any."""
    return _join_detections_to_files(
        *(
            StoredTable(spark, f"{output}/{name}").read()
            for name in ("files", "detections")
        )
    )


def detections_by_file(inference_df: DataFrame, class_names: DataFrame) -> DataFrame:
    """Build the same rows as `read_detections_by_file` from the output of `run_inference`."""
    return _join_detections_to_files(
        inference_df.selectExpr("file_path", _STATUS),
        _explode_detections(inference_df, class_names),
    )


def _join_detections_to_files(files: DataFrame, detections: DataFrame) -> DataFrame:
    status_df = files.select(
        "file_path", file_name("file_path").alias("image_id"), "status"
    )
    boxes_df = detections.select(
        "file_path", "detection_no", "category_id", "category", *CORNERS, "pred_conf"
    )
    return status_df.join(boxes_df, "file_path", "left")


def _with_output_path(files: DataFrame) -> DataFrame:
    """Add `saved_file`. When image paths differ only by extension, all but the first get a hash suffix."""
    base_path = ltrim(text_file_path(parent_folder("file_path"), "file_path"), lit("/"))
    is_first = (
        row_number().over(Window.partitionBy("status", base_path).orderBy("file_path"))
        == 1
    )
    hashed_path = concat_ws(
        ".", stem(base_path), substring(sha2("file_path", 256), 1, 16), lit("txt")
    )
    return files.withColumn(
        "saved_file",
        when(col("status") == "ok", when(is_first, base_path).otherwise(hashed_path)),
    )


def draw_detections(
    pictures: DataFrame,
    detector: Detector,
    class_names: DataFrame,
    image_folder: str,
    output: str,
    min_confidence: float = DEFAULT_CONFIDENCE,
    max_iou: float = DEFAULT_SUPPRESSION_IOU,
    decoder: Decoder | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Save a copy of each image directly in `image_folder` with boxes and captions for its detections, if any.

    The copies go to a new version of `<output>/pictures`. Returns `<output>/report`, with each file's `status` ('ok'
    or 'unreadable'), its detected classes and confidences (highest confidence first), and the saved copy and its size.
    """
    names = resolve_class_names(detector, class_names)
    colors = list(drawing.COLORS)
    schema = """image_id STRING, status STRING, n_detections BIGINT, categories ARRAY<STRING>,
        confidences ARRAY<DOUBLE>, saved_file STRING, width INT, height INT"""
    cached_detector = WorkerCache(pictures.sparkSession, detector)
    files = filter_by_folder(pictures, image_folder)
    with VersionedFolder(
        pictures.sparkSession, f"{output}/pictures"
    ).new_version() as folder:

        def draw_partition(decoded: Iterator[Picture]) -> Iterator[tuple]:
            for file, pixels, candidates in iter_candidates(
                decoded, cached_detector.value, batch_size
            ):
                name = file["file_path"].rpartition("/")[2]
                if pixels is None:
                    yield name, "unreadable", *[None] * 6
                    continue
                detections, canvas = _non_max_suppression(
                    candidates, min_confidence, max_iou
                ), drawing.color_copy(pixels)
                categories = [
                    names.get(int(class_id), UNKNOWN_CLASS)
                    for class_id in detections[:, 0]
                ]
                for category, (class_id, *corners, confidence, _) in zip(
                    categories[::-1], detections[::-1].tolist()
                ):
                    color = colors[int(class_id) % len(colors)]
                    drawing.outline(canvas, corners, color)
                    drawing.caption(
                        canvas, *corners[:2], f"{category} {confidence:.2f}", color
                    )
                yield name, "ok", len(detections), categories, detections[
                    :, 5
                ].tolist(), *save_picture(folder, name, canvas)

        report = map_picture_stream(
            files.select("file_path", "content"), draw_partition, schema, decoder
        )
    return store(report, f"{output}/report")


def validate_on_folder(
    pictures: DataFrame,
    label_files: DataFrame,
    detector: Detector,
    class_names: DataFrame,
    image_folder: str,
    output: str,
    max_iou: float = DEFAULT_SUPPRESSION_IOU,
    decoder: Decoder | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Compute a detector's average precision on the images directly in `image_folder`, against their label files.

    Returns `<output>/metrics`: one row of `kind` 'class' per class with ground truth, plus an 'all' summary row. No
    confidence threshold is applied, and the detections are saved as JSON result records in `<output>/detections`.
    `<output>/problems` lists undecodable images, images with no label file (treated as background), and skipped lines.
    """
    spark = pictures.sparkSession
    labels_path = label_folder(image_folder)
    inference_df = run_inference(
        filter_by_folder(pictures, image_folder),
        detector,
        class_names,
        -np.inf,
        max_iou,
        decoder,
        batch_size,
    )
    decoded = inference_df.where("kept IS NOT NULL").select(
        "file_path",
        "img_width",
        "img_height",
        text_file_path(lit(labels_path), "file_path").alias("label_path"),
    )
    labelled = decoded.join(
        filter_by_folder(label_files, labels_path).selectExpr(
            "file_path label_path", "body"
        ),
        "label_path",
        "left",
    )
    lines = parse_lines(
        labelled.withColumn("has_file", isnotnull("body")),
        LABEL_LINE,
        keep_empty_files=True,
    )
    reason_expr = """CASE WHEN NOT has_file THEN 'label_missing' WHEN reason IS NOT NULL THEN reason
        WHEN line IS NOT NULL AND category IS NULL THEN 'unknown_class' END"""
    lines = materialize(
        decode_classes(lines, class_names, unlisted=None).withColumn(
            "reason", expr(reason_expr)
        )
    )
    problems = union_all(
        inference_df.where("kept IS NULL").selectExpr(
            "file_path", "'undecodable' AS reason"
        ),
        lines.where("reason IS NOT NULL").select(
            "file_path", "reason", "label_path", "line_no", "line"
        ),
    )
    ground_truth = lines.where("reason IS NULL AND line IS NOT NULL").select(
        file_name("file_path").alias("image_id"),
        col("line_no").alias("annotation_id"),
        "category",
        *CenterBox.of().in_pixels(ImageSize.of_row()).named(),
    )

    detections = _explode_detections(inference_df, class_names)
    records = detections.select(
        "image_id",
        "category_id",
        Box.of().xywh().alias("bbox"),
        expr("pred_conf AS score"),
    )
    predictions = detections.withColumns(
        {"run_name": lit(""), "pred_id": struct("image_id", "pred_id")}
    )
    ap_by_threshold, *_ = run_concurrently(
        spark,
        lambda: store(
            average_precision(Evaluation(predictions, ground_truth, only_run="")),
            f"{output}/average_precision",
        ),
        lambda: StoredTable(spark, f"{output}/detections", "json").replace(records),
        lambda: store(problems, f"{output}/problems"),
    )
    return store(_summarise_metrics(ap_by_threshold, detections), f"{output}/metrics")


def _summarise_metrics(ap_by_threshold: DataFrame, detections: DataFrame) -> DataFrame:
    count_cols = ["n_truth", "n_pred"]
    score_cols = ["ap50", "ap75", "ap50_95"]
    pred_counts = detections.groupBy("category").agg(count("*").alias("n_pred"))
    per_class = (
        summarise_average_precision(ap_by_threshold)
        .where("kind = 'class'")
        .join(pred_counts, "category", "left")
    )
    overall = per_class.agg(
        lit("all").alias("kind"),
        *(F.sum(c).alias(c) for c in count_cols),
        *(avg(c).alias(c) for c in score_cols),
    )
    return (
        union_all(per_class, overall)
        .fillna(0, count_cols)
        .select("kind", "category", *count_cols, *score_cols)
    )


def resolve_class_names(detector: Detector, class_names: DataFrame) -> dict[int, str]:
    """Map class ids to names. Raises ValueError if the detector declares `class_ids` missing from `class_names`."""
    names = dict(class_names.select("category_id", "category").collect())
    if missing_ids := sorted(set(getattr(detector, "class_ids", ())) - set(names)):
        raise ValueError(
            f"The detector has classes that the class list lacks: {missing_ids}"
        )
    return names


def run_inference(
    pictures: DataFrame,
    detector: Detector,
    class_names: DataFrame,
    min_confidence: float,
    max_iou: float,
    decoder: Decoder | None,
    batch_size: int,
) -> DataFrame:
    """Return one row per file with its image size and post-NMS detections (`kept`), all null if decoding fails."""
    resolve_class_names(detector, class_names)
    cached_detector = WorkerCache(pictures.sparkSession, detector)

    def detect_partition(decoded: Iterator[Picture]) -> Iterator[tuple]:
        for file, pixels, candidates in iter_candidates(
            decoded, cached_detector.value, batch_size
        ):
            if pixels is None:
                yield file["file_path"], None, None, None
            else:
                detections = _non_max_suppression(candidates, min_confidence, max_iou)
                yield file["file_path"], pixels.shape[1], pixels.shape[
                    0
                ], detections.tolist()

    schema = (
        "file_path STRING, img_width INT, img_height INT, kept ARRAY<ARRAY<DOUBLE>>"
    )
    return map_picture_stream(
        pictures.select("file_path", "content"), detect_partition, schema, decoder
    )


def _explode_detections(inference_df: DataFrame, class_names: DataFrame) -> DataFrame:
    field_exprs = [
        f"values[{i}] AS {name}"
        for i, name in enumerate([*CORNERS, "pred_conf"], start=1)
    ]
    df = inference_df.selectExpr("*", "posexplode(kept) AS (detection_no, values)")
    df = df.withColumn("image_id", file_name("file_path"))
    df = df.selectExpr(
        "*",
        "int(values[6]) AS pred_id",
        "bigint(values[0]) AS category_id",
        *field_exprs,
    )
    metadata_cols = [
        "file_path",
        "image_id",
        "img_width",
        "img_height",
        "detection_no",
        "pred_id",
        "category_id",
        "category",
    ]
    return decode_classes(df, class_names).select(*metadata_cols, *CORNERS, "pred_conf")


def _non_max_suppression(
    candidates: np.ndarray, min_confidence: float, max_iou: float
) -> np.ndarray:
    """Filter by `min_confidence`, apply greedy per-class NMS at `max_iou`, and return rows by descending confidence.

    A seventh column holds each row's original index in `candidates`, which also breaks ties.
    """
    order = np.argsort(-candidates[:, 5], kind="stable")
    ranked = np.column_stack([candidates[order], order])
    remaining = ranked[ranked[:, 5] >= min_confidence]
    kept_chunks = [ranked[:0]]
    while len(remaining):
        chunk = remaining[: max(_PAIRS_AT_ONCE // len(remaining), 1)]
        pairwise_keep = _spares(chunk, remaining, max_iou)
        keep_mask = np.ones(len(remaining), bool)
        pairwise_keep |= np.tri(*pairwise_keep.shape, dtype=bool)
        for i in np.flatnonzero(~pairwise_keep.all(axis=1)).tolist():
            if keep_mask[i]:
                keep_mask &= pairwise_keep[i]
        kept_chunks.append(chunk[keep_mask[: len(chunk)]])
        remaining = remaining[len(chunk) :][keep_mask[len(chunk) :]]
    return np.concatenate(kept_chunks)


def _spares(leaders: np.ndarray, others: np.ndarray, max_iou: float) -> np.ndarray:
    """Return a `leaders` x `others` mask that is True where the classes differ or the IoU is at most `max_iou`."""
    (leader_class_id, left, top, right, bottom), (class_id, x1, y1, x2, y2) = (
        leaders.T[:5, :, None],
        others.T[:5].copy(),
    )
    inter_width = np.minimum(x2, right) - np.maximum(x1, left)
    inter_height = np.minimum(y2, bottom) - np.maximum(y1, top)
    intersection = np.maximum(inter_width, 0) * np.maximum(inter_height, 0)
    union = (x2 - x1) * (y2 - y1) + (right - left) * (bottom - top) - intersection
    iou = np.divide(
        intersection, union, out=np.zeros(intersection.shape), where=intersection > 0
    )
    return (class_id != leader_class_id) | (iou <= max_iou)
