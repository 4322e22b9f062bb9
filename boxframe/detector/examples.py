"""Build training examples by matching each image's region proposals to the boxes in its label file."""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from boxframe.detector.regions import find_regions
from boxframe.frames import materialize, create_local_dataframe
from boxframe.functions.geometry import ImageSize
from boxframe.functions.paths import label_folder, parent_folder, text_file_path
from boxframe.operators.joins import join_lookup, union_all
from boxframe.operators.matching import match_by_confidence
from boxframe.schemas import CORNERS
from boxframe.sources.box_files import LABEL_LINE, parse_box_files
from boxframe.sources.pictures import Decoder, Pixels, map_pictures

BACKGROUND_ID = -1

# Image size multipliers applied to each train image in multi-scale training.
SCALES = (0.5, 1, 1.5)


class TrainingData(NamedTuple):
    pictures: DataFrame
    label_files: DataFrame
    class_names: DataFrame
    image_folders: Mapping[str, str]
    """Image folder for each split, as it appears in the file tables."""
    decoder: Decoder | None = None

    def checksum(self) -> str:
        """Return a checksum of the images, label files and classes that is independent of row order."""
        hashes = union_all(
            self.pictures.selectExpr("xxhash64(file_path, content) AS hash"),
            self.label_files.selectExpr("xxhash64(file_path, body) AS hash"),
            self.class_names.selectExpr("xxhash64(category_id, category) AS hash"),
        )
        return str(hashes.selectExpr("sum(CAST(hash AS DECIMAL(38)))").first()[0])


def build_examples(
    data: TrainingData,
    image_size: int,
    min_pixels: int,
    unlabelled_is_background: bool,
    multi_scale: bool = False,
) -> DataFrame:
    """Return one row per file in each split's image folder, plus one per rejected line in the label files used.

    Rejected rows have a `reason`, and rejected label lines also have a `line_no`. In valid rows, `regions` holds the
    flattened descriptors, `class_ids` holds each region's class or `BACKGROUND_ID`, and `n_truth` counts the
    ground-truth boxes. An image has at most as many regions as it has pixels at its `size`. With `multi_scale`, each
    train image is decoded once and produces a row for each of the `SCALES`.
    """
    folder_rows = [
        (split, folder, label_folder(folder))
        for split, folder in data.image_folders.items()
    ]
    folders = create_local_dataframe(
        data.pictures.sparkSession,
        folder_rows,
        "split STRING, images STRING, labels STRING",
    )
    image_listing = materialize(
        data.pictures.join(
            broadcast(folders), parent_folder("file_path") == col("images")
        )
        .select(
            "file_path",
            "split",
            text_file_path("labels", "file_path").alias("image_id"),
        )
        .join(
            data.label_files.selectExpr("file_path AS image_id", "true AS is_wanted"),
            "image_id",
            "left",
        )
        .fillna(unlabelled_is_background, "is_wanted")
    )
    selected_images = image_listing.where("is_wanted").select(
        "file_path", "image_id", "split"
    )

    def propose_regions(file: dict, pixels: Pixels | None) -> Iterator[tuple]:
        if pixels is not None:
            scales = SCALES if multi_scale and file["split"] == "train" else [1]
            for size in {math.ceil(scale * image_size) for scale in scales}:
                yield file["file_path"], file["image_id"], size, find_regions(
                    pixels, size, min_pixels
                ).tolist()

    files = join_lookup(
        data.pictures.select("file_path", "content"),
        selected_images,
        ["file_path"],
        "inner",
    )
    decoded = map_pictures(
        files,
        propose_regions,
        "file_path STRING, image_id STRING, size INT, found ARRAY<ARRAY<DOUBLE>>",
        data.decoder,
    )
    label_lines = materialize(
        parse_box_files(
            data.label_files,
            LABEL_LINE,
            data.class_names,
            ImageSize(image_size, image_size),
            unlisted=None,
        )
        .withColumn(
            "reason",
            expr("coalesce(reason, if(category IS NULL, 'unknown_class', NULL))"),
        )
        .selectExpr(
            "file_path AS image_id",
            "line_no AS annotation_id",
            "category_id",
            "category",
            *CORNERS,
            "reason",
        )
    )
    ground_truth = label_lines.where("reason IS NULL")

    # Match each (image, size) pair to its label file as a separate run, in descending order of region fill ratio.
    corners = [
        f"region[{i}] * {image_size} AS {corner}" for i, corner in enumerate(CORNERS)
    ]
    run_name = "concat(size, '/', file_path) AS run_name"
    regions = decoded.selectExpr(
        run_name, "* EXCEPT (found)", "posexplode(found) AS (pred_id, region)"
    )
    regions = regions.selectExpr(
        "*", *corners, "region[5] AS pred_conf", "string(NULL) AS category"
    )
    group_keys = ["file_path", "size"]
    labelled = (
        match_by_confidence(
            regions,
            ground_truth,
            by_class=False,
            keep=[*group_keys, "region"],
            keep_truth=["category_id"],
        )
        .fillna(BACKGROUND_ID, "category_id")
        .groupBy(*group_keys)
        .agg(
            sort_array(collect_list(struct("pred_id", "region", "category_id"))).alias(
                "found"
            )
        )
    )
    reason = """CASE WHEN NOT is_wanted THEN 'no_label_file' WHEN is_decoded IS NULL THEN 'undecodable'
        WHEN found IS NULL THEN 'no_regions' END AS reason"""
    examples = (
        image_listing.join(ground_truth.groupBy("image_id").count(), "image_id", "left")
        .join(
            decoded.selectExpr("file_path", "true AS is_decoded").distinct(),
            "file_path",
            "left",
        )
        .join(labelled, "file_path", "left")
        .selectExpr(
            "file_path",
            "split",
            "size",
            "flatten(found.region) AS regions",
            "found.category_id AS class_ids",
            "coalesce(count, 0) AS n_truth",
            reason,
        )
    )
    rejected_lines = label_lines.where("reason IS NOT NULL").join(
        selected_images, "image_id", "left_semi"
    )
    return union_all(
        examples,
        rejected_lines.selectExpr(
            "image_id AS file_path", "annotation_id AS line_no", "reason"
        ),
    )
