"""Backfills: each query replays an archived table through a streaming job and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from boxframe.plans.road_dataset import read_tables
from boxframe.session import new_work_folder
from boxframe.sources.tables import table_path
from boxframe.streaming import files, labels
from boxframe.streaming.feeds import (
    LABEL_DOCUMENT_SCHEMA,
    PICTURE_FILE_SCHEMA,
    PREDICTION_FILE_SCHEMA,
    replay_table,
)


def _read_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, "label_docs"), LABEL_DOCUMENT_SCHEMA
    )


def stream_flatten_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and flatten the streamed label documents."""
    output_dir = new_work_folder(spark, "flat-labels")
    labels.keep_flat_labels(_read_label_stream(spark, data_dir), output_dir)
    return labels.read_flat_labels(spark, output_dir)


def stream_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest label document for each image, regardless of arrival order."""
    output_dir = new_work_folder(spark, "current-labels")
    labels.keep_current_documents(_read_label_stream(spark, data_dir), output_dir)
    latest = labels.read_current_documents(spark, output_dir)
    return latest.selectExpr(
        "name AS image_id",
        "doc_id",
        "split",
        "labelled_at",
        "array_size(labels) AS n_objects",
    )


def stream_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled objects and documents per day, split and class."""
    output_dir = new_work_folder(spark, "daily-counts")
    labels.keep_daily_counts(_read_label_stream(spark, data_dir), output_dir)
    return labels.read_daily_counts(spark, output_dir)


def stream_evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives, false negatives and invalid lines per incoming prediction file."""
    output_dir = new_work_folder(spark, "live-scores")
    stream = replay_table(
        spark, table_path(data_dir, "prediction_files"), PREDICTION_FILE_SCHEMA
    )
    files.start_prediction_scoring(
        stream, *read_tables(spark, data_dir, "annotations", "class_names"), output_dir
    )
    return files.read_file_scores(spark, output_dir)


def stream_image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of uploaded images with their format and actual dimensions."""
    output_dir = new_work_folder(spark, "catalog")
    files.keep_picture_catalog(
        replay_table(spark, table_path(data_dir, "image_files"), PICTURE_FILE_SCHEMA),
        output_dir,
    )
    return files.read_picture_catalog(spark, output_dir)
