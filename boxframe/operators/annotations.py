"""Filters and validation for the flat annotation table, which has one row per labelled object."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, min_by, when

from boxframe.functions.geometry import Box, ImageSize
from boxframe.schemas import CORNERS, require_columns, require_split


def filter_split(annotations: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, either 'train' or 'val'."""
    require_columns(annotations, ["split"], "annotations")
    return annotations.where(col("split") == require_split(split))


def labelled_boxes(annotations: DataFrame) -> DataFrame:
    """Return the rows where the category and all four box coordinates are non-null."""
    require_columns(annotations, ["category", *CORNERS], "annotations")
    return annotations.where(
        " AND ".join(f"{name} IS NOT NULL" for name in ("category", *CORNERS))
    )


def ground_truth_boxes(annotations: DataFrame) -> DataFrame:
    """Return the labelled boxes in the val split, used as ground truth for detector evaluation."""
    return labelled_boxes(filter_split(annotations, "val"))


def where_equal(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Return the rows where each column in `conditions` equals its given value. Nulls never match."""
    require_columns(df, conditions)
    for name, value in conditions.items():
        df = df.where(col(name) == value)
    return df


def aggregate_by_image(annotations: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by `image_id`, returning the first `image_path` by `annotation_id` and any extra aggregates."""
    first_path = min_by("image_path", "annotation_id").alias("image_path")
    return annotations.groupBy("image_id").agg(first_path, *aggregates)


def with_geometry(annotations: DataFrame) -> DataFrame:
    """Add each box's center and size, both in pixels and normalized by the image size."""
    require_columns(annotations, [*CORNERS, "img_width", "img_height"], "annotations")
    box = Box.of()
    pixel_cols = {
        "center_x": box.center_x,
        "center_y": box.center_y,
        "width": box.width,
        "height": box.height,
    }
    normalized_cols = {
        f"{name}_norm": value
        for name, value in zip(pixel_cols, box.normalised(ImageSize.of_row()))
    }
    return annotations.withColumns({**pixel_cols, **normalized_cols})


def find_annotation_errors(annotations: DataFrame, class_names: DataFrame) -> DataFrame:
    """Find errors that would invalidate a label file or an evaluation, with one row per annotation and `fault`.

    A row with no category and no box coordinates represents an unlabelled image and is valid.
    """
    require_columns(
        annotations, ["category", *CORNERS, "img_width", "img_height"], "annotations"
    )
    has_box = Box.of().is_complete
    checks = {
        "no_category": expr("category IS NULL"),
        "unknown_class": expr("category IS NOT NULL AND is_listed IS NULL"),
        "no_box": ~has_box,
        "inverted": has_box & expr("bbox_x2 < bbox_x1 OR bbox_y2 < bbox_y1"),
        "empty": has_box & expr("bbox_x2 = bbox_x1 OR bbox_y2 = bbox_y1"),
        "out_of_frame": has_box
        & expr(
            "least(bbox_x1, bbox_x2, bbox_y1, bbox_y2) < 0"
            " OR greatest(bbox_x1, bbox_x2) > img_width OR greatest(bbox_y1, bbox_y2) > img_height"
        ),
    }
    return (
        annotations.dropna(how="all", subset=["category", *CORNERS])
        .join(
            class_names.selectExpr("category", "true AS is_listed"), "category", "left"
        )
        .withColumn(
            "fault",
            explode(
                array(*(when(condition, name) for name, condition in checks.items()))
            ),
        )
        .where("fault IS NOT NULL")
        .select(*annotations.columns, "fault")
    )
