"""Queries that ingest and export labels and predictions in external formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from boxframe.jobs.box_files import (
    export_prediction_records,
    export_prediction_text,
    ingest_label_folder,
    ingest_prediction_folder,
)
from boxframe.jobs.coco import export_coco, ingest_coco
from boxframe.jobs.coco_merge import merge_coco
from boxframe.jobs.ingest import ingest_labels, upsert_annotations
from boxframe.operators.documents import first_documents, flatten_documents
from boxframe.plans.road_dataset import (
    read_coco_documents,
    dataset_settings,
    read_text_table,
    read_tables,
)
from boxframe.session import new_work_folder
from boxframe.sinks.csv_cache import CsvCache
from boxframe.sources.tables import read_table


def ingest_label_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw label exports into a flat annotation table and read it back from storage."""
    return ingest_labels(
        spark, dataset_settings(data_dir), new_work_folder(spark, "ingest")
    ).accepted


def first_documents_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first 20 documents of each split to preview a large feed."""
    return flatten_documents(
        first_documents(read_table(spark, data_dir, "label_docs"), 20)
    )


def merge_label_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each image's latest label document into the annotation table, replacing its existing rows."""
    annotations, documents = read_tables(spark, data_dir, "annotations", "label_docs")
    return upsert_annotations(annotations, documents, new_work_folder(spark, "merged"))


def merge_newest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same table as `merge_label_deliveries` in two incremental upserts.

    The second upsert merges the latest batch and rewrites only the affected shards.
    """
    annotations, documents = read_tables(spark, data_dir, "annotations", "label_docs")
    labelled_at_micros = unix_micros("labelled_at")
    output_dir = new_work_folder(spark, "merged")
    is_latest = (
        labelled_at_micros == documents.agg(F.max(labelled_at_micros)).first()[0]
    )
    upsert_annotations(
        annotations, documents.where(~is_latest), output_dir, min_shards=16
    )
    return upsert_annotations(annotations, documents.where(is_latest), output_dir)


def reload_annotation_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the annotation table through CSV, which converts 'NA', 'None' and empty strings to null."""
    cache = CsvCache(spark, new_work_folder(spark, "csv-cache"))
    return cache.load_or_write(read_table(spark, data_dir, "annotations"))


def ingest_coco_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest COCO annotations as boxes with class names and corner coordinates in pixels."""
    return ingest_coco(
        read_coco_documents(spark, data_dir), new_work_folder(spark, "coco-boxes")
    ).accepted


def merge_coco_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge COCO documents into one per split with new IDs, then read back annotations and unannotated images."""
    files = read_coco_documents(spark, data_dir)
    class_names = read_table(spark, data_dir, "class_names")
    return merge_coco(files, class_names, new_work_folder(spark, "coco-merged"))


def export_coco_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export annotations as COCO documents and read back one row per annotation."""
    annotations, class_names = read_tables(
        spark, data_dir, "annotations", "class_names"
    )
    return export_coco(annotations, class_names, new_work_folder(spark, "coco-export"))


def parse_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the per-image label files into boxes with class names and pixel coordinates."""
    files = read_text_table(spark, data_dir, "label_files")
    class_names = read_table(spark, data_dir, "class_names")
    return ingest_label_folder(
        files, class_names, new_work_folder(spark, "label-boxes")
    ).accepted


def ingest_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the per-image prediction files into boxes with normalised and pixel coordinates."""
    files = read_text_table(spark, data_dir, "prediction_files")
    class_names = read_table(spark, data_dir, "class_names")
    return ingest_prediction_folder(
        files, class_names, new_work_folder(spark, "predictions")
    ).accepted


def export_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export predictions as one text file per run and image, and read back one row per line.

    Only predictions that meet the confidence threshold are exported.
    """
    return export_prediction_text(
        read_table(spark, data_dir, "predictions"),
        new_work_folder(spark, "prediction-text"),
    )


def export_prediction_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's predictions as JSON result records and read back one row per record."""
    predictions = read_table(spark, data_dir, "predictions")
    records = export_prediction_records(
        predictions, new_work_folder(spark, "prediction-json")
    )
    bbox_exprs = [f"bbox[{i}] AS {name}" for i, name in enumerate("xywh")]
    return records.selectExpr(
        "run_name", "image_id", "category_id", *bbox_exprs, "score"
    )
