"""Ingest, profile and export datasets in COCO format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    from_json,
    inline,
    lit,
    min_by,
    rtrim,
    sort_array,
    struct,
    to_json,
    when,
)

from boxframe.frames import materialize
from boxframe.functions.geometry import Box
from boxframe.functions.paths import parent_folder
from boxframe.operators.distributions import distribution
from boxframe.operators.joins import join_lookup, union_all
from boxframe.operators.profiles import area_profile, center_heatmap, crowding_histogram
from boxframe.operators.quantiles import describe_exactly
from boxframe.schemas import CORNERS, require_columns
from boxframe.sinks.files import (
    concat_ordered_lines,
    chunk_id_for,
    read_written_extents,
    write_pieces,
)
from boxframe.sinks.tables import (
    ValidationResult,
    ValidatedTable,
    VersionedFolder,
    store,
    store_report,
)
from boxframe.sources.box_files import split_lines
from boxframe.sources.coco import parse_coco_documents, with_named_boxes

# Approximate number of annotation rows per exported document.
ROWS_PER_DOCUMENT = 100_000


def ingest_coco(files: DataFrame, output: str) -> ValidationResult:
    """Ingest COCO annotations as pixel-coordinate boxes with class names, partitioned by split. Quarantine rejects."""
    annotations = with_named_boxes(parse_coco_documents(files)).where("kind != 'image'")
    metadata_columns = [
        "file_path",
        "entry_no",
        "split",
        "image_id",
        "img_width",
        "img_height",
    ]
    boxes = annotations.select(*metadata_columns, "category", *CORNERS, "reason")
    return ValidatedTable(files.sparkSession, output).replace(boxes, ["split"])


def profile_coco(files: DataFrame, output: str) -> dict[str, DataFrame]:
    """Profile each split of a COCO dataset and write the report tables to `output`.

    Parsed records are written to `<output>/records`, with rejected files, image records and annotations quarantined.
    """
    valid_records = (
        ValidatedTable(files.sparkSession, f"{output}/records")
        .replace(parse_coco_documents(files))
        .accepted
    )
    boxes = with_named_boxes(valid_records.where("kind = 'entry'"))
    images = valid_records.groupBy(
        "split", "file_path", "coco_image_id", "img_width", "img_height"
    ).agg(expr("count_if(kind = 'entry') AS n_boxes"))
    tables = {
        "summary": _summarise_splits(images, boxes),
        "class_frequency": distribution(boxes, ["category"]),
        "boxes_per_image": crowding_histogram(images),
        "box_area": area_profile(boxes),
        "center_heatmap": center_heatmap(boxes),
    }
    return store_report(files.sparkSession, output, tables)


def _summarise_splits(images: DataFrame, boxes: DataFrame) -> DataFrame:
    image_stats = images.groupBy("split").agg(
        expr("count(*) AS n_images"),
        expr("count_if(n_boxes = 0) AS n_empty_images"),
        expr("count(DISTINCT img_width, img_height) AS n_resolutions"),
        expr("sum(n_boxes) AS n_boxes"),
        expr("avg(n_boxes) AS mean_boxes"),
        expr("max(n_boxes) AS max_boxes"),
    )
    class_stats = boxes.groupBy("split").agg(
        count_distinct("listed_name").alias("n_classes")
    )
    area_stats = describe_exactly(
        boxes.selectExpr("split", "w * h AS area"), ["split"], "area", {"median": 0.5}
    )
    return (
        image_stats.join(class_stats, "split", "left")
        .join(area_stats, "split", "left")
        .selectExpr(
            "split",
            "n_images",
            "n_empty_images",
            "n_resolutions",
            "n_boxes",
            "coalesce(n_classes, 0) AS n_classes",
            "mean_boxes",
            "max_boxes",
            *(f"{stat} AS {stat}_area" for stat in ("min", "median", "max")),
        )
    )


def export_coco(
    annotations: DataFrame,
    class_names: DataFrame,
    output: str,
    rows_per_document: int = ROWS_PER_DOCUMENT,
) -> DataFrame:
    """Export each split as self-contained COCO documents and return the annotations as read back.

    The documents become the current version of `<output>/documents`. Rows with an unknown class or a missing
    box are written to `<output>/left_out`. An image's ID is its lowest `annotation_id` in the split.
    """
    required_columns = ["annotation_id", "split", "image_id", "category", *CORNERS]
    require_columns(
        annotations, [*required_columns, "img_width", "img_height"], "annotations"
    )
    n_documents = annotations.count() // rows_per_document + 1
    images = materialize(
        annotations.groupBy("split", "image_id").agg(
            expr(
                f"format_string('%s/%06d.json', split, pmod(xxhash64(image_id), {n_documents})) AS file_path"
            ),
            F.min("annotation_id").alias("coco_image_id"),
            min_by("img_width", "annotation_id").alias("width"),
            min_by("img_height", "annotation_id").alias("height"),
        )
    )
    reason = when(col("category_id").isNull(), "class_not_listed").when(
        ~Box.of().is_complete, "no_box"
    )
    rows = (
        annotations.select(*required_columns)
        .join(class_names, "category", "left")
        .withColumn("reason", reason)
    )
    valid_annotations = join_lookup(
        rows.where("reason IS NULL"), images, ["split", "image_id"], "inner"
    )

    store(
        rows.where("reason IS NOT NULL").select(*required_columns, "reason"),
        f"{output}/left_out",
    )
    valid_annotations = valid_annotations.withColumns(
        {name: Box.of().xywh()[i] for i, name in enumerate("xywh")}
    )
    fragments = materialize(
        build_document_fragments(images, valid_annotations, class_names)
    )
    with VersionedFolder(
        annotations.sparkSession, f"{output}/documents"
    ).new_version() as folder:
        extents = write_pieces(fragments, folder, ["section", "piece"])
    return _read_entries(read_written_extents(extents, folder))


def build_document_fragments(
    images: DataFrame,
    annotations: DataFrame,
    class_names: DataFrame,
    even_if_empty: DataFrame | None = None,
) -> DataFrame:
    """Build JSON fragments for each `file_path` in `images` or `even_if_empty`, one image or annotation per line."""

    def serialise_section(
        df: DataFrame, section: int, id_column: str, *fields: Column | str
    ) -> DataFrame:
        return (
            df.withColumn("line", to_json(struct(*fields)))
            .groupBy("file_path", chunk_id_for(id_column).alias("piece"))
            .agg(concat_ordered_lines("line", id_column, ",\n").alias("text"))
            .withColumns({"section": lit(section), "separator": lit(",\n")})
        )

    categories = to_json(
        sort_array(collect_list(expr("struct(category_id AS id, category AS name)")))
    )
    header = concat(
        lit('{"categories":'),
        class_names.agg(categories).scalar(),
        lit(',\n"images":[\n'),
    )
    section_separator = lit('\n],\n"annotations":[\n')
    footer = lit("\n]}\n")
    paths = (
        images.select("file_path")
        if even_if_empty is None
        else even_if_empty.union(images.select("file_path"))
    )
    static_fragments = (
        paths.distinct()
        .withColumn("texts", array(header, section_separator, footer))
        .selectExpr("file_path", "posexplode(texts) AS (n, text)")
        .selectExpr("file_path", "2 * n AS section", "text", "'' AS separator")
    )
    image_fields = (
        col("image_id").alias("file_name"),
        col("coco_image_id").alias("id"),
        "width",
        "height",
    )
    id_fields = (
        col("annotation_id").alias("id"),
        col("coco_image_id").alias("image_id"),
        "category_id",
    )
    box_fields = (
        array(*"xywh").alias("bbox"),
        expr("w * h AS area"),
        lit(0).alias("iscrowd"),
    )
    return union_all(
        static_fragments,
        serialise_section(images, 1, "coco_image_id", *image_fields),
        serialise_section(annotations, 3, "annotation_id", *id_fields, *box_fields),
    )


def _read_entries(fragments: DataFrame) -> DataFrame:
    def parse_records(first_field: str, schema: str) -> DataFrame:
        lines = F.filter(
            split_lines(), lambda line: line.startswith(f'{{"{first_field}":')
        )
        json_array = concat(lit("["), rtrim(array_join(lines, ""), lit(",")), lit("]"))
        return fragments.select(
            "file_path", inline(from_json(json_array, f"ARRAY<STRUCT<{schema}>>"))
        )

    images = parse_records(
        "file_name", "file_name STRING, id BIGINT"
    ).withColumnRenamed("id", "image_id")
    annotations = parse_records(
        "id", "id BIGINT, image_id BIGINT, category_id BIGINT, bbox ARRAY<DOUBLE>"
    )
    return join_lookup(
        annotations, materialize(images), ["file_path", "image_id"]
    ).select(
        col("id").alias("annotation_id"),
        parent_folder("file_path").alias("split"),
        "file_name",
        col("image_id").alias("coco_image_id"),
        "category_id",
        *(col("bbox")[i].alias(name) for i, name in enumerate("xywh")),
    )
