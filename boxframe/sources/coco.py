"""Parse COCO documents: arrays of images, annotations and categories that reference each other by ID."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from boxframe.frames import inline_or_materialize, materialize_as_parquet
from boxframe.functions.geometry import Box
from boxframe.functions.strict_json import parse_json_elements, parse_json_strict
from boxframe.operators.joins import join_lookup, union_all
from boxframe.schemas import UNKNOWN_CLASS, require_columns
from boxframe.sources.folders import select_split_files
from boxframe.sources.json_objects import read_json_objects

# Element schema of each top-level array in a document.
ITEM_TYPES = {
    "images": "STRUCT<id: BIGINT, file_name: STRING, width: INT, height: INT>",
    "annotations": "STRUCT<id: STRING, image_id: BIGINT, category_id: BIGINT, bbox: ARRAY<DOUBLE>>",
    "categories": "STRUCT<id: BIGINT, name: STRING>",
}

# Combine a document's images and annotations into one array. Categories are few, so they are looked up inline.
_RECORDS_EXPR = """concat(
    transform(coalesce(document.images, array()), (image, i) -> named_struct(
        'kind', 'image', 'entry_no', i, 'coco_image_id', image.id, 'listing', image,
        'listed_name', NULL, 'entry', NULL)),
    transform(coalesce(document.annotations, array()), (entry, i) -> named_struct(
        'kind', 'entry', 'entry_no', i, 'coco_image_id', entry.image_id, 'listing', NULL,
        'listed_name', get(document.categories, int(array_position(category_ids, entry.category_id)) - 1).name,
        'entry', entry)))"""

_REJECT_REASON_EXPR = """CASE
    WHEN kind IS NULL THEN 'file_not_a_json_object'
    WHEN kind = 'image' THEN CASE
        WHEN coco_image_id IS NULL THEN 'image_without_id'
        WHEN entry_no != first_listing.entry_no THEN 'image_id_listed_before'
    END
    WHEN coco_image_id IS NULL OR first_listing IS NULL THEN 'entry_of_unlisted_image'
    WHEN entry.bbox IS NULL OR size(entry.bbox) != 4 OR x + y + w + h IS NULL THEN 'entry_without_four_numbers'
END"""

_IMAGE_KEY = ["file_path", "coco_image_id"]


def read_coco_files(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Read each split's document, or folder of documents, into one file table. Documents may be of any size."""
    return union_all(
        *(
            select_split_files(read_json_objects(spark, location), split)
            for split, location in locations.items()
        )
    )


def parse_coco_documents(files: DataFrame) -> DataFrame:
    """Return one row per image record, annotation and unreadable file, distinguished by `kind`.

    Annotations include their image's name and size, their category's `listed_name`, and `x`, `y`, `w` and `h`.
    IDs are scoped to a file, and duplicate IDs resolve to their first occurrence. Rejected rows have a `reason`.
    The result is the same whether or not `read_json_objects` has split a document into parts.
    """
    require_columns(files, ["file_path", "split", "body"], "COCO files")
    if "is_part" in files.columns:
        is_part = col("is_part").eqNullSafe(True)
        records = union_all(
            _parse_whole_files(files.where(~is_part)),
            _parse_file_parts(files.where(is_part)),
        )
    else:
        records = _parse_whole_files(files)
    return records.withColumns(
        {name: get("entry.bbox", i) for i, name in enumerate("xywh")}
    ).selectExpr(
        "file_path",
        "split",
        "coalesce(kind, 'file') AS kind",
        "entry_no",
        "coco_image_id",
        "first_listing.listing.file_name AS image_id",
        "first_listing.listing.width AS img_width",
        "first_listing.listing.height AS img_height",
        "try_cast(entry.id AS BIGINT) AS coco_entry_id",
        "entry.category_id AS coco_category_id",
        "listed_name",
        *"xywh",
        f"{_REJECT_REASON_EXPR} AS reason",
    )


def _parse_whole_files(files: DataFrame) -> DataFrame:
    """Parse unsplit files, matching annotations to images with a window to avoid scanning large image arrays."""
    image_record = expr("if(kind = 'image', struct(entry_no, listing), NULL)")
    return (
        files.select(
            "file_path", "split", _parse_document(col("body")).alias("document")
        )
        .selectExpr(
            "*",
            "document IS NULL AS is_unreadable",
            "document.categories.id AS category_ids",
        )
        .selectExpr(
            "file_path", "split", "is_unreadable", f"inline_outer({_RECORDS_EXPR})"
        )
        .where("is_unreadable OR kind IS NOT NULL")
        .withColumn(
            "first_listing", F.min(image_record).over(Window.partitionBy(*_IMAGE_KEY))
        )
    )


def _parse_file_parts(parts: DataFrame) -> DataFrame:
    """Parse file parts, joining annotations to images and categories across parts. Tolerates skew on the image key."""
    items, corrupt_files = _extract_part_items(parts)
    images, annotations, categories = (
        items.where(col("member") == name) for name in ITEM_TYPES
    )
    source_columns = ["file_path", "split", "entry_no"]
    join_key_exprs = ["entry.image_id AS coco_image_id", "entry.category_id"]
    images = images.selectExpr(
        *source_columns,
        "'image' AS kind",
        "images.id AS coco_image_id",
        "images AS listing",
    )
    annotations = annotations.selectExpr(
        *source_columns, "'entry' AS kind", "annotations AS entry"
    ).selectExpr("*", *join_key_exprs)
    category_names = categories.groupBy(
        "file_path", col("categories.id").alias("category_id")
    ).agg(min_by("categories.name", "entry_no").alias("listed_name"))
    deduplicated_images = images.groupBy(*_IMAGE_KEY).agg(
        F.min(struct("entry_no", "listing")).alias("first_listing")
    )
    named_annotations = join_lookup(
        annotations, inline_or_materialize(category_names), ["file_path", "category_id"]
    )
    return union_all(
        join_lookup(
            union_all(images, named_annotations),
            materialize_as_parquet(deduplicated_images),
            _IMAGE_KEY,
        ),
        corrupt_files,
    )


def _extract_part_items(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the array items of files whose parts all parse, and the files that failed to parse.

    If a top-level key is duplicated, its last occurrence is used.
    """
    zipped_arrays = arrays_zip(
        *(coalesce(f"document.{name}", array()).alias(name) for name in ITEM_TYPES)
    )
    part_columns = ["file_path", "split", "member", "member_start", "is_unreadable"]
    items = materialize_as_parquet(
        parts.withColumn("document", _parse_document(col("body")))
        .withColumn("is_unreadable", isnull("document"))
        .select(
            *part_columns,
            "first_item",
            posexplode_outer(zipped_arrays).alias("n", "item"),
        )
        .selectExpr(*part_columns, "first_item + n AS entry_no", "item.*")
    )
    members = inline_or_materialize(
        items.groupBy("file_path", "split", "member")
        .agg(
            F.max("member_start").alias("member_start"),
            F.max("is_unreadable").alias("is_unreadable"),
        )
        .withColumn(
            "is_unreadable",
            F.max("is_unreadable").over(Window.partitionBy("file_path")),
        )
    )
    valid_members = members.where("NOT is_unreadable").select(
        "file_path", "member_start"
    )
    valid_items = join_lookup(
        items.where("entry_no IS NOT NULL"),
        valid_members,
        valid_members.columns,
        "left_semi",
    )
    return (
        valid_items,
        members.where("is_unreadable").select("file_path", "split").distinct(),
    )


def _parse_document(body: Column) -> Column:
    """Parse `body` as a COCO document. If an item has a value of the wrong type, only that item becomes null."""

    def parse(item_types: dict[str, str]) -> Column:
        fields_ddl = ", ".join(
            f"{name}: ARRAY<{item_type}>" for name, item_type in item_types.items()
        )
        return parse_json_strict(body, f"STRUCT<{fields_ddl}>")

    raw_items = parse(dict.fromkeys(ITEM_TYPES, "STRING"))
    parsed_per_item = struct(
        *(
            parse_json_elements(raw_items[name], item_type).alias(name)
            for name, item_type in ITEM_TYPES.items()
        )
    )
    return coalesce(parse(ITEM_TYPES), when(raw_items.isNotNull(), parsed_per_item))


def with_named_boxes(records: DataFrame) -> DataFrame:
    """Add the `category` and pixel corner coordinates used by the rest of the library."""
    category = coalesce("listed_name", lit(UNKNOWN_CLASS)).alias("category")
    return records.select("*", category, *Box.from_xywh(*map(col, "xywh")).named())
