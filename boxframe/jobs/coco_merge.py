"""Merge COCO documents into one document per split, as profiling and evaluation tools expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, raise_error, when

from boxframe.frames import materialize, create_local_dataframe, materialize_as_parquet
from boxframe.functions.paths import stem
from boxframe.jobs.coco import build_document_fragments
from boxframe.operators.joins import join_lookup, union_all
from boxframe.operators.ranking import with_position
from boxframe.schemas import SPLITS
from boxframe.sinks.files import write_pieces
from boxframe.sinks.tables import ValidatedTable, VersionedFolder
from boxframe.sources.coco import parse_coco_documents
from boxframe.sources.json_objects import read_json_objects

_IMAGE = ["file_path", "coco_image_id"]


def merge_coco(files: DataFrame, class_names: DataFrame, output: str) -> DataFrame:
    """Write `train.json` and `val.json` as a new version of `<output>/documents`, and return `load_merged_coco`.

    Categories come from `class_names`. Images and annotations are renumbered from 1, ordered by file and array index;
    images are not deduplicated by name. Rejected files, image records and annotations, including those with an unknown
    class name, are quarantined in `<output>/records`. No task holds a whole document in memory when writing or reading.
    """
    spark = files.sparkSession
    class_lookup = class_names.selectExpr("category AS listed_name", "category_id")
    reason = expr(
        "coalesce(reason, if(kind = 'entry' AND category_id IS NULL, 'class_not_listed', NULL))"
    )
    records = join_lookup(
        parse_coco_documents(files), class_lookup, ["listed_name"]
    ).withColumn("reason", reason)
    valid_records = ValidatedTable(spark, f"{output}/records").replace(records).accepted
    numbered = materialize_as_parquet(
        with_position(
            valid_records, ["split", "kind"], ["file_path", "entry_no"], "fresh_id"
        )
    )

    images = numbered.where("kind = 'image'").withColumnRenamed("fresh_id", "image_no")
    annotations = join_lookup(
        numbered.where("kind = 'entry'"),
        images.select(*_IMAGE, "image_no"),
        _IMAGE,
        "inner",
    )
    image_key_exprs = [
        "concat(split, '.json') AS file_path",
        "image_no AS coco_image_id",
    ]
    fragments = build_document_fragments(
        images.selectExpr(
            *image_key_exprs, "image_id", "img_width AS width", "img_height AS height"
        ),
        annotations.selectExpr(
            *image_key_exprs, "fresh_id AS annotation_id", "category_id", *"xywh"
        ),
        class_names,
        even_if_empty=create_local_dataframe(
            spark, [(f"{split}.json",) for split in SPLITS], "file_path STRING"
        ),
    )
    with VersionedFolder(spark, f"{output}/documents").new_version() as folder:
        write_pieces(materialize(fragments), folder, ["section", "piece"])
    return load_merged_coco(spark, output)


def read_merged_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read the merged documents as a file table suitable for `profile_coco` and `ingest_coco`."""
    return read_json_objects(spark, f"{output}/documents").withColumn(
        "split", stem("file_path")
    )


def load_merged_coco(spark: SparkSession, output: str) -> DataFrame:
    """Load the merged documents as one row per annotation with its image metadata, plus one row per unannotated image.

    Raises an error on read if the documents were corrupted after the merge.
    """
    corruption_error = raise_error(
        concat_ws(": ", lit("A merged document is damaged"), "file_path", "reason")
    )
    kind = when(isnull("reason"), col("kind")).otherwise(corruption_error)
    records = materialize_as_parquet(
        parse_coco_documents(read_merged_documents(spark, output)).withColumn(
            "kind", kind
        )
    )
    annotations = records.where("kind = 'entry'")
    unannotated_images = records.where("kind = 'image'").join(
        annotations.select(*_IMAGE).distinct(), _IMAGE, "left_anti"
    )
    return union_all(annotations, unannotated_images).selectExpr(
        "split",
        "coco_image_id",
        "coco_entry_id AS entry_id",
        "image_id AS file_name",
        "img_width AS width",
        "img_height AS height",
        "coco_category_id AS category_id",
        "listed_name AS category",
        *"xywh",
    )
