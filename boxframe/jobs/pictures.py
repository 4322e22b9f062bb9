"""Jobs that read image files. Corrupt files are reported and never fail the job."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat, count, lit

from boxframe.frames import materialize
from boxframe.functions.geometry import DEFAULT_IMAGE_DIMENSIONS, ImageSize
from boxframe.functions.paths import parent_folder
from boxframe.operators.file_checks import audit_labels, with_actual_size
from boxframe.sinks.tables import StoredTable, store
from boxframe.sources.folders import list_files_with_mtime, list_files
from boxframe.sources.picture_headers import scan_picture_headers
from boxframe.sources.pictures import Decoder, Pixels, catalog_pictures, map_pictures
from boxframe.storage import qualify_path

# A file is considered unchanged if it matches its catalog entry on all of these columns.
_FILE_VERSION_KEY = ["file_path", "n_bytes", "modified_ns"]

# This many rows of uint8 values can be summed without overflowing uint16.
_ROWS_PER_SUM = 256


def add_image_sizes(
    annotations: DataFrame, images: DataFrame, output: str
) -> DataFrame:
    """Add the actual image size to each annotation and report unreadable files in `<output>/unreadable`."""
    return _measured(annotations, materialize(catalog_pictures(images)), output)


def add_image_sizes_from_folder(
    annotations: DataFrame, root: str, output: str
) -> DataFrame:
    """Like `add_image_sizes`, but read file headers under `root`. List only the image folders' common ancestor."""
    spark = annotations.sparkSession
    folder = concat("image_path", lit("/"))
    path_range = (
        annotations.agg(F.min(folder).alias("first"), F.max(folder).alias("last"))
        .fillna("")
        .first()
    )
    listing = list_files(spark, root, commonprefix(list(path_range)).rpartition("/")[0])
    return _measured(
        annotations, scan_picture_headers(spark, root, listing=listing), output
    )


def _measured(annotations: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    store(
        catalog.where("width IS NULL").select("file_path", "n_bytes"),
        f"{output}/unreadable",
    )
    return with_actual_size(annotations, catalog)


def refresh_catalog(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Incrementally refresh the catalog table in `output` from a filesystem folder, and return it.

    Each subfolder is listed once, inside a task. Only files that are new, or whose size or `modified_ns` has changed
    since the last refresh, are opened; the others have an `n_bytes_read` of 0. Rows for deleted files are dropped.
    """
    table = StoredTable(spark, output)
    folder_uri = qualify_path(spark, folder).rstrip("/")
    listing = list_files_with_mtime(spark, folder_uri)

    def scan_headers(files: DataFrame) -> DataFrame:
        return scan_picture_headers(spark, folder_uri, listing=files).join(
            files.drop("n_bytes"), "file_path"
        )

    if table.note("folder") != folder_uri:
        return table.replace(scan_headers(listing), folder=folder_uri)
    unchanged = (
        table.read()
        .join(listing, _FILE_VERSION_KEY, "left_semi")
        .withColumn("n_bytes_read", lit(0))
    )
    changed = materialize(listing.join(table.read(), _FILE_VERSION_KEY, "left_anti"))
    return table.replace(
        scan_headers(changed).unionByName(unchanged), folder=folder_uri
    )


def audit_training_folder(
    annotations: DataFrame,
    images: DataFrame,
    label_files: DataFrame,
    class_names: DataFrame,
    output: str,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
) -> DataFrame:
    """Parse each image's label file and report missing files and malformed lines in `<output>/problems`."""
    audit = materialize(
        audit_labels(
            annotations, catalog_pictures(images), label_files, class_names, image_size
        )
    )
    problems = audit.where("status IN ('image_missing', 'label_missing', 'bad_line')")
    store(problems.select("image_id", "line_no", "status"), f"{output}/problems")
    return audit


def profile_brightness(
    images: DataFrame, output: str, decoder: Decoder | None = None
) -> DataFrame:
    """Aggregate file counts and brightness by folder and resolution. Report skipped files in `<output>/left_out`."""

    def measure_image(file: dict, pixels: Pixels | None) -> Iterator[tuple]:
        if pixels is None:
            yield file["file_path"], None, None, None
        else:
            yield file["file_path"], pixels.shape[1], pixels.shape[0], _mean_brightness(
                pixels
            )

    schema = "file_path STRING, width INT, height INT, brightness DOUBLE"
    image_stats = map_pictures(
        images.select("file_path", "content"), measure_image, schema, decoder
    )
    store(
        image_stats.where("brightness IS NULL").select("file_path"),
        f"{output}/left_out",
    )
    return (
        image_stats.where("brightness IS NOT NULL")
        .groupBy(parent_folder("file_path").alias("folder"), "width", "height")
        .agg(
            count("*").alias("n_files"),
            avg("brightness").alias("mean_brightness"),
            F.min("brightness").alias("min_brightness"),
            F.max("brightness").alias("max_brightness"),
        )
    )


def _mean_brightness(pixels: Pixels) -> float:
    """Return exactly `pixels.mean()`, summing uint8 values as integers to avoid casting each one to a double."""
    if pixels.dtype != np.uint8 or not pixels.size:
        return float(pixels.mean())
    chunks = (
        pixels[start : start + _ROWS_PER_SUM]
        for start in range(0, len(pixels), _ROWS_PER_SUM)
    )
    return (
        sum(int(chunk.sum(axis=0, dtype=np.uint16).sum()) for chunk in chunks)
        / pixels.size
    )
