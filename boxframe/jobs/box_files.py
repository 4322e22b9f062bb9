"""Ingest folders of per-image bounding box files and export predictions for other tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, raise_error, when

from boxframe.evaluation.base import list_run_names
from boxframe.frames import materialize
from boxframe.functions.geometry import (
    DEFAULT_IMAGE_DIMENSIONS,
    Box,
    CenterBox,
    ImageSize,
)
from boxframe.functions.paths import stem
from boxframe.operators.suppression import DEFAULT_CONFIDENCE, confident
from boxframe.schemas import CORNERS, require_columns
from boxframe.sinks.files import (
    concat_ordered_lines,
    chunk_id_for,
    read_written_lines,
    concat_with_spaces,
    write_pieces,
)
from boxframe.sinks.tables import (
    ValidationResult,
    ValidatedTable,
    StoredTable,
    VersionedFolder,
)
from boxframe.sources.box_files import LABEL_LINE, PREDICTION_LINE, parse_box_files

_EXPORTED_COLUMNS = (
    "pred_id",
    "run_name",
    "image_id",
    "category_id",
    *CORNERS,
    "pred_conf",
)


def ingest_label_folder(
    files: DataFrame,
    class_names: DataFrame,
    output: str,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
    strict: bool = False,
) -> ValidationResult:
    """Ingest label files as pixel-coordinate boxes with class names. Each file's parent folder determines its split."""
    lines = parse_box_files(
        files, LABEL_LINE, class_names, image_size
    ).withColumnRenamed("folder", "split")
    columns = [
        "file_path",
        "line_no",
        "split",
        "image_id",
        "category_id",
        "category",
        *CORNERS,
    ]
    return store_lines(lines.select(*columns, "line", "reason"), output, strict)


def ingest_prediction_folder(
    files: DataFrame,
    class_names: DataFrame,
    output: str,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
    strict: bool = False,
) -> ValidationResult:
    """Ingest prediction files, storing each box in both its original normalised coordinates and pixel coordinates."""
    lines = parse_box_files(
        files, PREDICTION_LINE, class_names, image_size
    ).withColumnRenamed("file_path", "file_name")
    metadata_columns = ["file_name", "line_no", "image_id", "category_id", "category"]
    columns = [*metadata_columns, *CenterBox.of().named("norm_"), *CORNERS, "pred_conf"]
    return store_lines(lines.select(*columns, "line", "reason"), output, strict)


def store_lines(
    lines: DataFrame, output: str, strict: bool = False
) -> ValidationResult:
    """Store parsed lines and quarantine invalid ones with their raw text. The first column must name the source file.

    In `strict` mode, an invalid line fails the job instead and leaves the table unchanged.
    """
    rejected_line = col("line")
    if strict:
        rejected_line = raise_error(
            format_string("Bad line %d in %s: %s", "line_no", lines.columns[0], "line")
        )
    lines = lines.withColumn(
        "line", when(col("reason").isNotNull(), rejected_line).cast("string")
    )
    result = ValidatedTable(lines.sparkSession, output).replace(lines)
    return result._replace(accepted=result.accepted.drop("line"))


def write_prediction_files(
    predictions: DataFrame, root: str, image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS
) -> DataFrame:
    """Write one line per prediction to its `file_path`, ordered by `pred_id`, and return the lines as read back."""
    line = concat(
        concat_with_spaces(
            "category_id", *Box.of().normalised(image_size), "pred_conf"
        ),
        lit("\n"),
    )
    fragments = (
        predictions.withColumn("line", line)
        .groupBy("file_path", chunk_id_for("pred_id").alias("piece"))
        .agg(
            concat_ordered_lines("line", "pred_id", "").alias("text"),
            lit("").alias("separator"),
        )
    )
    return read_written_lines(
        write_pieces(materialize(fragments), root, ["piece"]), root, PREDICTION_LINE
    )


def export_prediction_text(
    predictions: DataFrame,
    root: str,
    min_confidence: float = DEFAULT_CONFIDENCE,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
) -> DataFrame:
    """Filter predictions by `min_confidence` and write them to `<run>/labels/<image stem>.txt`.

    Files are written to a new version of `root`, which becomes current for these runs (`VersionedFolder.location_of`).
    """
    require_columns(predictions, _EXPORTED_COLUMNS, "predictions")
    file_path = concat("run_name", lit("/labels/"), stem("image_id"), lit(".txt"))
    filtered_predictions = confident(predictions, min_confidence)
    with VersionedFolder(predictions.sparkSession, root).new_version(
        runs=list_run_names(predictions)
    ) as folder:
        return write_prediction_files(
            filtered_predictions.withColumn("file_path", file_path), folder, image_size
        )


def export_prediction_records(predictions: DataFrame, output: str) -> DataFrame:
    """Overwrite these runs' COCO result records, stored as JSON Lines per run, and return them as read back."""
    require_columns(predictions, _EXPORTED_COLUMNS, "predictions")
    records = predictions.select(
        "run_name",
        "image_id",
        "category_id",
        Box.of().xywh().alias("bbox"),
        col("pred_conf").alias("score"),
    )
    return StoredTable(predictions.sparkSession, output, "json").replace_runs(
        records, list_run_names(predictions)
    )
