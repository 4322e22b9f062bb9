"""Build training samples, one per annotated box, and group them into data loader batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from boxframe.functions.geometry import Box
from boxframe.functions.paths import image_file
from boxframe.operators.classes import encode_classes
from boxframe.operators.ranking import with_position
from boxframe.operators.sampling import DEFAULT_SEED, random_order
from boxframe.schemas import CORNERS, require_columns

DEFAULT_BATCH_SIZE = 16


def as_samples(annotations: DataFrame, class_ids: DataFrame) -> DataFrame:
    """Convert annotations to samples with an image path, box and label.

    `reason` explains why a row is invalid, and is null for valid samples.
    """
    required_cols = [
        "annotation_id",
        "split",
        "image_path",
        "image_id",
        "category",
        *CORNERS,
    ]
    require_columns(annotations, required_cols, "annotations")
    reason = when(col("category_idx").isNull(), "no_class_id").when(
        ~Box.of().is_complete, "no_box"
    )
    return encode_classes(annotations.select(*required_cols), class_ids).select(
        "annotation_id",
        "split",
        image_file().alias("image_file"),
        array(*CORNERS).cast("array<float>").alias("bbox"),
        col("category_idx").cast("bigint").alias("label"),
        reason.alias("reason"),
    )


def loader_sizes(
    annotations: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the sample, image and batch counts and the size of the last batch for each split."""
    _require_batch_size(batch_size)
    counts = annotations.groupBy("split").agg(
        count("*").alias("n_samples"), count_distinct("image_id").alias("n_images")
    )
    return counts.selectExpr(
        "*",
        f"(n_samples - 1) div {batch_size} + 1 AS n_batches",
        f"int((n_samples - 1) % {batch_size} + 1) AS last_batch_size",
    )


def assign_batches(
    samples: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    shuffle: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `batch_no` and `slot` per split, in seeded random order if `shuffle` is set, otherwise by `annotation_id`."""
    _require_batch_size(batch_size)
    sort_key = random_order("annotation_id", seed) if shuffle else lit(0)
    numbered = with_position(
        samples.withColumn("place", sort_key), ["split"], ["place", "annotation_id"]
    )
    return numbered.selectExpr(
        *samples.columns,
        f"(position - 1) div {batch_size} AS batch_no",
        f"int((position - 1) % {batch_size}) AS slot",
    )


def collate(batched_samples: DataFrame) -> DataFrame:
    """Return one row per batch, with sample ids, image files, boxes and labels as parallel arrays."""
    samples = sort_array(
        collect_list(struct("slot", "annotation_id", "image_file", "bbox", "label"))
    )
    return (
        batched_samples.groupBy("split", "batch_no")
        .agg(samples.alias("samples"))
        .selectExpr(
            "split",
            "batch_no",
            "samples.annotation_id AS annotation_ids",
            "samples.image_file AS image_files",
            "samples.bbox AS bboxes",
            "samples.label AS class_ids",
        )
    )


def _require_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
