"""Jobs that build an object detector's training folder: a manifest and one label file per image."""

from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    struct,
)

from boxframe.frames import materialize
from boxframe.functions.geometry import Box, ImageSize
from boxframe.functions.paths import is_box_file, label_file_path, label_folder
from boxframe.jobs.ingest import ingest_labels
from boxframe.operators.annotations import filter_split, with_geometry
from boxframe.operators.batching import as_samples
from boxframe.operators.classes import encode_classes, train_class_ids
from boxframe.operators.joins import join_lookup, union_all
from boxframe.schemas import SPLITS, require_columns
from boxframe.session import run_concurrently
from boxframe.settings import DatasetSettings
from boxframe.sinks.files import (
    concat_ordered_lines,
    chunk_id_for,
    read_written_lines,
    concat_with_spaces,
    write_pieces,
)
from boxframe.sinks.manifest import Manifest
from boxframe.sinks.packed_files import PackedFolder
from boxframe.sinks.tables import (
    ValidationResult,
    ValidatedTable,
    VersionedFolder,
    store,
)
from boxframe.sources.box_files import LABEL_LINE
from boxframe.sources.folders import list_files


class LabelExport(NamedTuple):
    report: DataFrame
    """One row per image with `label_path`, `action` ('written', 'kept' or 'no_lines') and the `n_lines` written."""
    extents: DataFrame
    """The file extents that were written, for use with `read_written_lines`."""


def prepare_training_folder(
    spark: SparkSession, settings: DatasetSettings, output: str, force: bool = False
) -> DataFrame:
    """Build a training folder from raw label files and return the label lines read back from the written files.

    Writes the manifest and the `annotations` and `boxes` (with geometry and class ids) tables under `output`.
    Label files are always rewritten; `force` also rebuilds the rest, and is required if the manifest's classes differ.

    If the images are in a filesystem folder, label files are written alongside them and nothing is deleted: if stale
    ones remain, the job lists them in `<output>/leftovers` and fails. Otherwise they go to a new version of
    `<output>/files`.
    """
    annotations = ingest_labels(spark, settings, output, force).accepted
    class_ids = train_class_ids(annotations)
    manifest = Manifest.describe(settings.train_images, settings.val_images, class_ids)
    if force or not Manifest.exists(spark, output):
        manifest.write(spark, output)
    elif Manifest.read(spark, output).names != manifest.names:
        raise ValueError(
            f"The manifest in {output} numbers other classes than the labels have; force a new one"
        )

    boxes = encode_classes(with_geometry(annotations), class_ids)
    ordered = boxes.withColumns(
        {"turn": coalesce("object_no", lit(0)), "piece": struct("file_path", "doc_no")}
    )
    label_root = resolve_label_root(spark, settings, output)
    is_in_place = label_root == settings.root
    with (
        nullcontext(label_root)
        if is_in_place
        else VersionedFolder(spark, label_root).new_version()
    ) as root:
        store_boxes = partial(store, boxes, f"{output}/boxes", ["split"])
        _, extents = run_concurrently(
            spark,
            store_boxes,
            lambda: _export_labels(ordered, root, present=None).extents,
        )
    if is_in_place:
        _check_no_stale_labels(extents, settings, f"{output}/leftovers")
    return read_written_lines(extents, root, LABEL_LINE)


def resolve_label_root(
    spark: SparkSession, settings: DatasetSettings, output: str
) -> str:
    """Return the root path under which `prepare_training_folder` creates the label folders."""
    return (
        settings.root
        if settings.root and not PackedFolder.at(spark, settings.root)
        else f"{output}/files"
    )


def _check_no_stale_labels(
    extents: DataFrame, settings: DatasetSettings, output: str
) -> None:
    """Fail on label files that this export did not write, since they would feed incorrect labels to training."""
    folders = {
        label_folder(folder).rstrip("/") for folder in settings.image_folders.values()
    }
    present = union_all(
        *(list_files(extents.sparkSession, settings.root, folder) for folder in folders)
    )
    written_paths = extents.select(
        regexp_replace("file_path", "/+", "/").alias("file_path")
    )
    stale_files = store(
        present.where(is_box_file("file_path")).join(
            written_paths, "file_path", "left_anti"
        ),
        output,
    )
    if n_files := stale_files.count():
        raise FileExistsError(
            f"Remove the {n_files} outdated label files that the table {output} lists"
        )


def export_labels(
    annotations: DataFrame,
    root: str,
    external_files: DataFrame | None = None,
    force: bool = False,
) -> LabelExport:
    """Write the label files missing from `root`, or all of them if `force` is set.

    `external_files` lists the `file_path` of additional files to treat as existing, such as an archived part
    of the folder. Files are written atomically, so rerunning after an interruption resumes the export.
    """
    present = None
    if not force:
        present = list_files(annotations.sparkSession, root).select("file_path")
        if external_files is not None:
            present = present.union(external_files.select("file_path"))
    ordered = annotations.withColumns(
        {"turn": col("annotation_id"), "piece": chunk_id_for("annotation_id")}
    )
    return _export_labels(
        encode_classes(ordered, train_class_ids(annotations)), root, present
    )


def _export_labels(
    boxes: DataFrame, root: str, present: DataFrame | None
) -> LabelExport:
    """Write each image's lines, ordered by `piece` then `turn`, to the label folder of its first row."""
    chunks = materialize(
        boxes.withColumn(
            "line",
            concat_with_spaces(
                "category_idx", *Box.of().normalised(ImageSize.of_row())
            ),
        )
        .groupBy("image_id", "piece")
        .agg(
            min_by("image_path", "turn").alias("image_path"),
            count("line").alias("n_lines"),
            concat_ordered_lines("line", "turn").alias("text"),
        )
    )
    images = chunks.groupBy("image_id").agg(
        label_file_path(min_by("image_path", "piece")).alias("file_path"),
        F.sum("n_lines").alias("n_lines"),
        F.sum(octet_length("text")).alias("n_bytes"),
    )
    if present is None:
        images = images.withColumn("is_present", lit(False))
    else:
        images = images.join(
            present.distinct().withColumn("is_present", lit(True)), "file_path", "left"
        )
    action = expr(
        "CASE WHEN is_present THEN 'kept' WHEN n_lines > 0 THEN 'written' ELSE 'no_lines' END"
    )
    images = materialize(images.withColumn("action", action))

    targets = images.where("action = 'written'")
    to_write = join_lookup(
        chunks.where("n_lines > 0"),
        targets.select("image_id", "file_path"),
        ["image_id"],
        "inner",
    )
    extents = write_pieces(
        to_write.withColumn("separator", lit("\n")), root, ["piece"], sizes=targets
    )
    report = images.selectExpr(
        "image_id",
        "file_path AS label_path",
        "action",
        "if(action = 'written', n_lines, 0) AS n_lines",
    )
    return LabelExport(report, extents)


def write_manifest(
    annotations: DataFrame, output: str, force: bool = False
) -> Manifest:
    """Write the manifest for `annotations` if `output` has none or `force` is set, then read it back."""
    spark = annotations.sparkSession
    if force or not Manifest.exists(spark, output):
        require_columns(
            annotations,
            ["annotation_id", "split", "image_path", "category"],
            "annotations",
        )
        folders = annotations.agg(
            *(
                expr(f"min(image_path) FILTER (WHERE split = '{split}')")
                for split in SPLITS
            )
        )
        Manifest.describe(*folders.first(), train_class_ids(annotations)).write(
            spark, output
        )
    return Manifest.read(spark, output)


def store_training_samples(
    annotations: DataFrame, output: str, split: str | None = None
) -> ValidationResult:
    """Write samples for one or both splits, partitioned by split. Reject rows without a class id or a box."""
    selected = annotations if split is None else filter_split(annotations, split)
    samples = as_samples(selected, train_class_ids(annotations))
    return ValidatedTable(annotations.sparkSession, output).replace(samples, ["split"])
