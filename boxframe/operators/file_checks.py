"""Reconcile the annotation table with its image, label and prediction files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, size, when

from boxframe.frames import spread_by
from boxframe.functions.geometry import (
    DEFAULT_IMAGE_DIMENSIONS,
    Box,
    CenterBox,
    ImageSize,
)
from boxframe.functions.paths import (
    file_name,
    image_file,
    image_name_from_box_file,
    is_box_file,
    label_file_path,
)
from boxframe.operators.annotations import aggregate_by_image
from boxframe.operators.classes import decode_classes
from boxframe.operators.joins import sum_by_key, join_lookup
from boxframe.operators.ranking import with_position
from boxframe.schemas import CORNERS
from boxframe.sources.box_files import (
    LABEL_LINE,
    parse_valid_lines,
    split_lines,
    parse_lines,
)


def with_actual_size(annotations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each image's actual `width` and `height`, and flag rows where they differ from the annotated size."""
    sizes = catalog.where("width IS NOT NULL").select("file_path", "width", "height")
    return join_lookup(
        annotations.withColumn("file_path", image_file()), sizes, ["file_path"]
    ).selectExpr(
        *annotations.columns,
        "width",
        "height",
        "width != img_width OR height != img_height AS size_differs"
    )


def find_image_files(annotations: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Match images by name to files at any depth under `root`, returning the first path and the match count."""
    candidates = files.where(col("file_path").startswith(root.rstrip("/") + "/"))
    files_by_name = candidates.groupBy(file_name("file_path").alias("image_id")).agg(
        F.min("file_path").alias("file_path"), count("*").alias("n_copies")
    )
    return (
        annotations.select("image_id")
        .distinct()
        .join(files_by_name, "image_id", "left")
        .fillna(0, "n_copies")
    )


def count_files_by_image(
    annotations: DataFrame,
    image_files: DataFrame,
    label_files: DataFrame,
    prediction_files: DataFrame,
) -> DataFrame:
    """Count the annotation rows and the image, label and prediction files for each image found in any input."""

    def select_box_files(files: DataFrame, count_col: str) -> DataFrame:
        image_id = image_name_from_box_file("file_path").alias("image_id")
        return files.where(is_box_file("file_path")).select(
            image_id, lit(1).alias(count_col)
        )

    return sum_by_key(
        ["image_id"],
        annotations.selectExpr("image_id", "1 AS n_annotation_rows"),
        image_files.select(
            file_name("file_path").alias("image_id"), lit(1).alias("n_image_files")
        ),
        select_box_files(label_files, "n_label_files"),
        select_box_files(prediction_files, "n_prediction_files"),
    )


def audit_labels(
    annotations: DataFrame,
    catalog: DataFrame,
    label_files: DataFrame,
    class_names: DataFrame,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
) -> DataFrame:
    """Parse each image's label lines into class names and pixel boxes, with a validation `status`.

    File-level problems produce one row per image with status 'image_missing', 'label_missing' or 'empty'.
    Otherwise, each line produces a row with status 'ok' or 'bad_line'.
    """
    readable_images = catalog.where("width IS NOT NULL").selectExpr(
        "file_path AS picture"
    )
    images = aggregate_by_image(annotations).join(
        readable_images, image_file() == col("picture"), "left"
    )
    files = _with_label_file(images, label_files, "left").selectExpr(
        "image_id",
        "CASE WHEN picture IS NULL THEN 'image_missing' WHEN body IS NULL THEN 'label_missing'"
        " WHEN body = '' THEN 'empty' END AS file_fault",
        "if(picture IS NULL, NULL, body) AS body",
    )
    lines = decode_classes(
        parse_lines(files, LABEL_LINE, keep_empty_files=True), class_names
    )
    decoded_cols = {
        "category": col("category"),
        **CenterBox.of().as_drawn(image_size).whole_pixels()._asdict(),
    }
    is_ok = col("status") == "ok"
    return lines.withColumn(
        "status", expr("coalesce(file_fault, reason, 'ok')")
    ).select(
        "image_id",
        "line_no",
        "status",
        *(when(is_ok, value).alias(name) for name, value in decoded_cols.items())
    )


def find_stale_labels(
    annotations: DataFrame,
    label_files: DataFrame,
    class_names: DataFrame,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
    tolerance: float = 1.5,
) -> DataFrame:
    """Compare each existing label file, line by line, with what a fresh export would write.

    A file is `stale` if it has a malformed line, a different line count, a class mismatch, or a box coordinate
    that is off by more than `tolerance` pixels.
    """
    encoded = annotations.join(
        class_names.selectExpr("category", "category_id AS expected_id"),
        "category",
        "left",
    )
    is_expected = col("expected_id").isNotNull() & Box.of().is_complete
    expected = encoded.where(is_expected).select(
        "image_id", "annotation_id", "expected_id", *CORNERS
    )

    file_cols = ["image_id", "file_path", "n_expected", "n_lines"]
    actual = (
        _with_label_file(
            aggregate_by_image(encoded, count_if(is_expected).alias("n_expected")),
            label_files,
            "inner",
        )
        .withColumns(
            {"n_lines": size(split_lines()), "lines": parse_valid_lines(LABEL_LINE)}
        )
        .selectExpr(*file_cols, "posexplode_outer(lines) AS (i, line)")
        .selectExpr(*file_cols, "bigint(i + 1) AS position", "line.*")
    )
    is_mismatch = (col("category_id") != col("expected_id")) | (
        _max_corner_deviation(image_size) > tolerance
    )
    return (
        actual.join(
            with_position(expected, ["image_id"], ["annotation_id"]),
            ["image_id", "position"],
            "left",
        )
        .groupBy(*file_cols)
        .agg(
            count("position").alias("n_found"),
            count_if(is_mismatch).alias("n_differing"),
        )
        .selectExpr(
            "image_id",
            "file_path AS label_path",
            "n_expected",
            "n_found",
            "n_differing",
            "n_found != n_expected OR n_found != n_lines OR n_differing > 0 AS stale",
        )
    )


def _with_label_file(images: DataFrame, label_files: DataFrame, how: str) -> DataFrame:
    with_label_paths = spread_by(
        images.withColumn("file_path", label_file_path()), "file_path"
    )
    return with_label_paths.join(
        label_files.select("file_path", "body"), "file_path", how
    )


def _max_corner_deviation(image_size: ImageSize) -> Column:
    return greatest(
        *(
            F.abs(actual - expected)
            for actual, expected in zip(CenterBox.of().as_drawn(image_size), Box.of())
        )
    )
