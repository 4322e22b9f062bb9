"""Profile box locations, sizes and counts per image."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
)

from boxframe.frames import inline_or_materialize
from boxframe.functions.geometry import DEFAULT_IMAGE_DIMENSIONS, Box, ImageSize
from boxframe.operators.annotations import labelled_boxes
from boxframe.operators.joins import join_lookup
from boxframe.operators.overlap import JoinStats, with_other_corners, best_overlaps
from boxframe.operators.quantiles import describe_exactly
from boxframe.operators.ranking import top_rows
from boxframe.schemas import CORNERS, require_columns

AREA_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def boxes_per_image(annotations: DataFrame) -> DataFrame:
    """Return `n_boxes` per split and image, counting only rows with a category and all four corners."""
    is_labelled_box = col("category").isNotNull() & Box.of().is_complete
    return annotations.groupBy("split", "image_id").agg(
        count_if(is_labelled_box).alias("n_boxes")
    )


def crowding_histogram(images: DataFrame) -> DataFrame:
    """Count images per split and `n_boxes`, with the cumulative share of images within each split."""
    split_window = Window.partitionBy("split")
    cumulative_share = F.sum("n_images").over(split_window.orderBy("n_boxes")) / F.sum(
        "n_images"
    ).over(split_window)
    counts = images.groupBy("split", "n_boxes").agg(count("*").alias("n_images"))
    return counts.withColumn("cumulative_share", cumulative_share)


def area_profile(
    annotations: DataFrame, group_by: Sequence[str] = ("split", "category")
) -> DataFrame:
    """Compute the count, mean, min, max and exact quantiles of signed box area per group."""
    areas = labelled_boxes(annotations).select(*group_by, Box.of().area.alias("area"))
    return describe_exactly(areas, group_by, "area", AREA_QUANTILES).selectExpr(
        *group_by,
        "n",
        "mean AS mean_area",
        "min AS min_area",
        *AREA_QUANTILES,
        "max AS max_area",
    )


def estimate_size_quantiles(
    annotations: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate quantiles of width, height, area and aspect ratio per category, over valid boxes."""
    box = Box.of()
    measures = {
        "width": box.width,
        "height": box.height,
        "area": box.area,
        "aspect": box.width / box.height,
    }
    fractions = lit([percentile / 100 for percentile in percentiles])
    estimates = [
        percentile_approx(v, fractions, QUANTILE_ACCURACY).alias(name)
        for name, v in measures.items()
    ]
    return (
        labelled_boxes(annotations)
        .where(box.is_proper)
        .groupBy("category")
        .agg(count("*").alias("n"), *estimates)
        .unpivot(["category", "n"], list(measures), "measure", "estimates")
        .selectExpr("*", "posexplode(estimates) AS (i, estimate)")
        .select(
            "category",
            "measure",
            get(lit(list(percentiles)), "i").alias("pct"),
            "n",
            "estimate",
        )
    )


def center_heatmap(
    annotations: DataFrame,
    cell_size: int = 40,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
) -> DataFrame:
    """Count box centres per split, category and grid cell. Centres outside the image are clamped to its edge."""

    def cell_index(center: Column, extent: int) -> Column:
        last_cell = (extent - 1) // cell_size
        return least(greatest(floor(center / cell_size), lit(0)), lit(last_cell)).cast(
            "int"
        )

    box = Box.of()
    return (
        labelled_boxes(annotations)
        .withColumns(
            {
                "cell_x": cell_index(box.center_x, image_size.width),
                "cell_y": cell_index(box.center_y, image_size.height),
            }
        )
        .groupBy("split", "category", "cell_x", "cell_y")
        .agg(count("*").alias("n"))
        .withColumn("share", expr("n / sum(n) OVER (PARTITION BY split, category)"))
    )


def overlap_profile(
    objects: DataFrame, image_key: str = "doc_id", object_key: str = "object_no"
) -> DataFrame:
    """Build a ten-bin histogram, per split and category, of each box's maximum IoU with another box in its image."""
    boxes = labelled_boxes(objects).select(
        image_key, object_key, "split", "category", *CORNERS
    )
    distinct_boxes = boxes.groupBy(image_key, *CORNERS).agg(
        F.min(object_key).alias("first"), F.max(object_key).alias("last")
    )
    is_another_box = (col(object_key) != col("first")) | (
        col(object_key) != col("last")
    )
    stats = JoinStats.within(boxes, [image_key], image_key)
    return (
        best_overlaps(
            boxes,
            with_other_corners(distinct_boxes),
            [image_key],
            stats,
            overlap=is_another_box,
        )
        .groupBy("split", "category", expr("int(least(floor(10 * overlap), 9)) AS bin"))
        .agg(count("*").alias("n"), avg("overlap").alias("mean_overlap"))
    )


def extreme_area_rows(annotations: DataFrame, group_by: str = "category") -> DataFrame:
    """Return the full rows of the smallest and largest box per `group_by` value (ties: lowest id).

    The min and max areas are computed first from the corners alone, so only rows with those areas are compared in full.
    """
    require_columns(annotations, ["annotation_id", group_by, *CORNERS], "annotations")
    boxes = annotations.select(Box.of().area.alias("bbox_area"), "*")
    area_bounds = inline_or_materialize(
        boxes.groupBy(group_by).agg(
            F.min("bbox_area").alias("least"), F.max("bbox_area").alias("most")
        )
    )
    row = struct(*boxes.columns)
    return (
        join_lookup(boxes, area_bounds, [group_by], "inner")
        .where("bbox_area IN (least, most)")
        .groupBy(group_by)
        .agg(
            min_by(row, expr("struct(bbox_area, annotation_id)")).alias("min"),
            min_by(row, expr("struct(-bbox_area, annotation_id)")).alias("max"),
        )
        .unpivot([], ["min", "max"], "area_type", "row")
        .select("area_type", "row.*")
    )


def first_unlabelled_images(annotations: DataFrame, k: int = 10) -> DataFrame:
    """Return the first `k` images that have a row with a null category, along with the total count of such images."""
    images = (
        annotations.where("category IS NULL")
        .groupBy("image_id")
        .agg(F.min("annotation_id").alias("first_annotation_id"))
    )
    n_images = images.agg(count("*")).scalar()
    return top_rows(images, k, ["first_annotation_id"]).withColumn(
        "n_unlabelled", n_images
    )
