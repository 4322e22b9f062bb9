"""Queries that build training data from annotations and validate existing training data."""

from pyspark.sql import DataFrame, SparkSession

from boxframe.jobs.pictures import audit_training_folder
from boxframe.jobs.tensors import TrainingTensors, describe_samples
from boxframe.jobs.training_set import (
    export_labels,
    prepare_training_folder,
    store_training_samples,
    write_manifest,
)
from boxframe.operators import batching
from boxframe.operators.annotations import find_annotation_errors, with_geometry
from boxframe.operators.classes import build_class_map, encode_classes, train_class_ids
from boxframe.operators.file_checks import count_files_by_image, find_stale_labels
from boxframe.operators.joins import union_all
from boxframe.plans.road_dataset import dataset_settings, read_text_table, read_tables
from boxframe.schemas import SPLITS
from boxframe.session import new_work_folder
from boxframe.sources.tables import read_table, repartition_to_cores


def class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class with its id and row count per split. Classes found only in val have a null id."""
    return build_class_map(read_table(spark, data_dir, "annotations"))


def box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotation's box centre and size, in pixel and normalised coordinates, and its class id."""
    annotations = read_table(spark, data_dir, "annotations")
    enriched = encode_classes(with_geometry(annotations), train_class_ids(annotations))
    return enriched.select(
        "annotation_id",
        "image_id",
        "split",
        *enriched.columns[len(annotations.columns) :]
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training folder from the raw label exports and read it back as one row per label line."""
    lines = prepare_training_folder(
        spark, dataset_settings(data_dir), new_work_folder(spark, "training-set")
    )
    return lines.selectExpr(
        "file_path AS label_path",
        "line_no",
        "int(category_id) AS category_idx",
        "cx",
        "cy",
        "w",
        "h",
    )


def resume_label_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted export in `label_files` and report the action taken for each image."""
    annotations, existing_files = read_tables(
        spark, data_dir, "annotations", "label_files"
    )
    return export_labels(
        annotations, new_work_folder(spark, "label-export"), existing_files
    ).report


def write_dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training manifest and read back its root path, split folders and class names."""
    return write_manifest(
        read_table(spark, data_dir, "annotations"), new_work_folder(spark, "manifest")
    ).as_row(spark)


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample per usable box: image path, float32 corner coordinates and class id."""
    annotations = read_table(spark, data_dir, "annotations")
    return store_training_samples(
        annotations, new_work_folder(spark, "samples")
    ).accepted


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples, images and data loader batches in each split."""
    return batching.loader_sizes(read_table(spark, data_dir, "annotations"))


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a batch and a position within it for one shuffled epoch over its split."""
    return batching.assign_batches(
        read_table(spark, data_dir, "annotations").select("annotation_id", "split")
    )


def collate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate each split's samples into data loader batches, preserving input order."""
    annotations = read_table(spark, data_dir, "annotations")
    samples = batching.as_samples(annotations, train_class_ids(annotations)).where(
        "reason IS NULL"
    )
    return batching.collate(batching.assign_batches(samples, shuffle=False))


def load_pixel_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the annotated images as tensors and return each loaded sample with its mean pixel values."""
    annotations, images = read_tables(spark, data_dir, "annotations", "image_files")
    tensors = TrainingTensors(spark, new_work_folder(spark, "tensors"))
    tensors.replace(annotations, repartition_to_cores(images))
    return union_all(*(describe_samples(tensors.loader(split)) for split in SPLITS))


def annotation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotations that would corrupt a label file or an evaluation, with one row per validation error."""
    errors = find_annotation_errors(
        *read_tables(spark, data_dir, "annotations", "class_names")
    )
    return errors.select("annotation_id", "fault", "image_id", "split")


def audit_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the image file and label file of each annotated image, and decode the label lines."""
    annotations, images, class_names = read_tables(
        spark, data_dir, "annotations", "image_files", "class_names"
    )
    label_files = read_text_table(spark, data_dir, "label_files")
    return audit_training_folder(
        annotations, images, label_files, class_names, new_work_folder(spark, "audit")
    )


def stale_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each existing label file still matches the annotations."""
    annotations, class_names = read_tables(
        spark, data_dir, "annotations", "class_names"
    )
    return find_stale_labels(
        annotations, read_text_table(spark, data_dir, "label_files"), class_names
    )


def file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the annotation rows, image files, label files and prediction files for each image name."""
    *tables, pred_files = read_tables(
        spark, data_dir, "annotations", "image_files", "label_files", "prediction_files"
    )
    return count_files_by_image(
        *tables, pred_files.withColumnRenamed("file_name", "file_path")
    )
