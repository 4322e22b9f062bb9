"""Queries for image processing, detector training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date, unix_date

from boxframe.detector.examples import TrainingData
from boxframe.detector.export import export_onnx
from boxframe.detector.incremental import DetectionStore
from boxframe.detector.inference import (
    detect_objects,
    draw_detections,
    read_detections_by_file,
    validate_on_folder,
)
from boxframe.detector.training import load_best_model, train, tune
from boxframe.jobs import rendering
from boxframe.jobs.label_review import draw_label_files
from boxframe.jobs.packing import pack_table
from boxframe.jobs.pictures import add_image_sizes, profile_brightness
from boxframe.operators.annotations import filter_split
from boxframe.operators.file_checks import find_image_files
from boxframe.operators.overlays import overlay_rectangles
from boxframe.operators.profiles import first_unlabelled_images
from boxframe.plans.road_dataset import (
    IMAGE_FOLDERS,
    OCCLUDED_CARS_AT_NIGHT,
    PICTURE_ROOT,
    read_text_table,
    read_tables,
    get_configured_detector,
)
from boxframe.session import new_work_folder
from boxframe.sources.tables import read_table, repartition_to_cores

_VAL_FOLDER = IMAGE_FOLDERS["val"]


def _read_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "image_files"))


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    label_files = read_text_table(spark, data_dir, "label_files")
    class_names = read_table(spark, data_dir, "class_names")
    return TrainingData(
        _read_pictures(spark, data_dir), label_files, class_names, IMAGE_FOLDERS
    )


def add_image_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotation's actual image dimensions and flag mismatches with the assumed size."""
    annotations, images = read_tables(spark, data_dir, "annotations", "image_files")
    dimensions_df = add_image_sizes(
        annotations, images, new_work_folder(spark, "dimensions")
    )
    return dimensions_df.select(
        "annotation_id", "image_id", "width", "height", "size_differs"
    )


def locate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each annotated image's path under `PICTURE_ROOT` and count its copies."""
    return find_image_files(
        *read_tables(spark, data_dir, "annotations", "image_files"), PICTURE_ROOT
    )


def fetch_unlabelled_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all images for lookup, then fetch every copy of the first ten unlabelled images by name."""
    annotations, images = read_tables(spark, data_dir, "annotations", "image_files")
    image_ids = [
        row.image_id for row in first_unlabelled_images(annotations, 10).collect()
    ]
    matched_df = pack_table(images, new_work_folder(spark, "packed")).find(image_ids)
    return matched_df.selectExpr(
        "file_name AS image_id", "file_path", "n_bytes", "sha2(content, 256) AS sha256"
    )


def profile_image_brightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and brightness of decoded images per folder and resolution."""
    return profile_brightness(
        _read_pictures(spark, data_dir), new_work_folder(spark, "brightness")
    )


def overlay_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlay rectangles for a viewer: val ground truth in green and all predictions in red."""
    annotations, predictions = read_tables(
        spark, data_dir, "annotations", "predictions"
    )
    return overlay_rectangles(filter_split(annotations, "val"), predictions)


def render_box_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save val images with ground truth and predictions from the first run by name; return one row per image."""
    images, annotations, predictions = read_tables(
        spark, data_dir, "image_files", "annotations", "predictions"
    )
    (run_name,) = predictions.agg(F.min("run_name")).first()
    output_dir = new_work_folder(spark, "overlays")
    report = rendering.draw_truth_and_predictions(
        images, annotations, predictions, run_name, _VAL_FOLDER, output_dir
    )
    return report.withColumn("run_name", lit(run_name).cast("string"))


def render_label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save ten random images with their label-file boxes and class names, to visually check an export."""
    tables = read_tables(
        spark, data_dir, "image_files", "annotations", "label_files", "class_names"
    )
    return rendering.draw_sampled_labels(
        *tables, new_work_folder(spark, "label-samples")
    )


def render_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each annotated image with its label-file boxes and class names; return one row per image."""
    tables = read_tables(
        spark, data_dir, "image_files", "annotations", "label_files", "class_names"
    )
    return draw_label_files(*tables, new_work_folder(spark, "label-review"))


def render_review_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save box overlays for 20 random images, 20 random annotations and eight occluded cars at night."""
    tables = read_tables(spark, data_dir, "image_files", "annotations")
    return rendering.draw_review_samples(
        *tables, OCCLUDED_CARS_AT_NIGHT, new_work_folder(spark, "review-samples")
    )


def render_contact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save contact sheets of the first ten unlabelled images and first eight val samples; return one row per entry."""
    tables = read_tables(spark, data_dir, "image_files", "annotations")
    return rendering.draw_contact_sheets(
        *tables, PICTURE_ROOT, new_work_folder(spark, "contact-sheets")
    )


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the built-in detector and return validation metrics per epoch, flagging the best model."""
    return train(
        _load_training_data(spark, data_dir), new_work_folder(spark, "training")
    )


def tune_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 300 five-epoch trials and return their hyperparameters and validation metrics, flagging the best trial."""
    return tune(_load_training_data(spark, data_dir), new_work_folder(spark, "tuning"))


def export_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the built-in detector, export it to ONNX and report per-image parity between the two models."""
    training_data = _load_training_data(spark, data_dir)
    output_dir = new_work_folder(spark, "export")
    train(training_data, f"{output_dir}/training")
    return export_onnx(
        load_best_model(spark, f"{output_dir}/training"),
        training_data.class_names,
        training_data.pictures,
        output_dir,
    )


def predict_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured detector on every file, including a row for each that is unreadable or has no detections."""
    detector = get_configured_detector(spark, data_dir)
    class_names = read_table(spark, data_dir, "class_names")
    output_dir = new_work_folder(spark, "detections")
    detect_objects(_read_pictures(spark, data_dir), detector, class_names, output_dir)
    return read_detections_by_file(spark, output_dir)


def predict_newest_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same rows as `predict_images` in two incremental refreshes.

    The second refresh runs inference only on the latest day's uploads.
    """
    images, class_names = read_tables(spark, data_dir, "image_files", "class_names")
    modified_day = unix_date(to_date("modified_at"))
    store = DetectionStore(
        new_work_folder(spark, "found"),
        get_configured_detector(spark, data_dir),
        "supplied",
        class_names,
    )
    store.refresh_from_table(
        images.where(modified_day < images.agg(F.max(modified_day)).first()[0])
    )
    store.refresh_from_table(images)
    return store.by_file()


def render_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each val image with the configured detector's predictions overlaid; return one row per file."""
    detector = get_configured_detector(spark, data_dir)
    class_names = read_table(spark, data_dir, "class_names")
    output_dir = new_work_folder(spark, "drawn-detections")
    return draw_detections(
        _read_pictures(spark, data_dir), detector, class_names, _VAL_FOLDER, output_dir
    )


def validate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the configured detector's per-class and overall average precision on the val images and label files."""
    label_files, class_names = read_tables(
        spark, data_dir, "label_files", "class_names"
    )
    detector = get_configured_detector(spark, data_dir)
    output_dir = new_work_folder(spark, "validation")
    return validate_on_folder(
        _read_pictures(spark, data_dir),
        label_files,
        detector,
        class_names,
        _VAL_FOLDER,
        output_dir,
    )
