"""Streaming jobs that process incoming image and prediction files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from boxframe.evaluation.base import count_outcomes
from boxframe.frames import materialize, spread_by
from boxframe.functions.geometry import DEFAULT_IMAGE_DIMENSIONS, ImageSize
from boxframe.functions.paths import image_name_from_box_file, is_box_file
from boxframe.limits import TRUTH_PARTITION_ROWS
from boxframe.operators.annotations import ground_truth_boxes
from boxframe.operators.joins import sum_by_key, filter_by_values
from boxframe.operators.matching import (
    DEFAULT_IOU,
    PREDICTION_COLUMNS,
    TRUTH_COLUMNS,
    match_by_confidence,
)
from boxframe.session import run_concurrently
from boxframe.sinks.packed_files import lookup_options
from boxframe.sinks.tables import MAX_PARTS, StoredTable
from boxframe.sources.box_files import PREDICTION_LINE, parse_box_files
from boxframe.sources.pictures import catalog_pictures
from boxframe.streaming.feeds import start

_ROW_GROUP_BYTES = 128 << 10


def keep_picture_catalog(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each uploaded file's name, length, format and actual dimensions to a catalog, exactly once."""
    writer = (
        catalog_pictures(feed)
        .writeStream.format("parquet")
        .option("path", f"{output}/table")
    )
    return start(feed.sparkSession, writer, output, interval)


def read_picture_catalog(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/table")


def start_prediction_scoring(
    feed: DataFrame,
    annotations: DataFrame,
    class_names: DataFrame,
    output: str,
    interval: str | None = None,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
    iou_threshold: float = DEFAULT_IOU,
    compact_every: int = MAX_PARTS,
) -> StreamingQuery:
    """Score incoming prediction files against the validation ground truth and maintain running totals per class.

    Both output tables record their last batch ID, so replaying a batch after a restart is idempotent.
    The ground truth is rewritten on every start, hash-partitioned by image ID and sorted into small row groups.
    """
    store_truth(annotations, f"{output}/truth")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = (
            StoredTable(batch_df.sparkSession, f"{output}/{name}")
            for name in ("files", "classes", "truth")
        )
        file_table, class_table, truth_table = tables
        counts = materialize(
            _count_per_file_and_class(
                batch_df, truth_table, class_names, image_size, iou_threshold
            )
        )

        def append_file_scores() -> None:
            if not file_table.has_batch(batch_id):
                file_scores = sum_by_key(
                    ["file_name", "image_id"], counts.drop("category")
                )
                file_table.append(file_scores, compact_every, batch_id=batch_id)

        def update_class_totals() -> None:
            if not class_table.has_batch(batch_id):
                previous_totals = [class_table.read()] if class_table.exists() else []
                new_counts = counts.where("tp + fp + fn > 0").select(
                    "category", "tp", "fp", "fn"
                )
                class_table.replace(
                    sum_by_key(["category"], new_counts, *previous_totals),
                    batch_id=batch_id,
                )

        run_concurrently(batch_df.sparkSession, append_file_scores, update_class_totals)

    return start(
        feed.sparkSession, feed.writeStream.foreachBatch(score_batch), output, interval
    )


def read_file_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the `tp`, `fp`, `fn` and `n_bad` counts for each file."""
    return StoredTable(spark, f"{output}/files").read()


def read_class_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the running `tp`, `fp` and `fn` totals per category. Unlisted classes are grouped under null."""
    return StoredTable(spark, f"{output}/classes").read()


def store_truth(annotations: DataFrame, path: str) -> StoredTable:
    """Write the validation ground truth boxes for lookup by `read_truth_for_images`."""
    boxes = ground_truth_boxes(annotations).select(*TRUTH_COLUMNS)
    n_partitions = 1 + boxes.count() // TRUTH_PARTITION_ROWS.of(boxes)
    partitioned_boxes = boxes.withColumn(
        "part", _image_partition_id(n_partitions)
    ).hint("rebalance", "part")
    truth_table = StoredTable(
        annotations.sparkSession,
        path,
        options=lookup_options("image_id", _ROW_GROUP_BYTES),
    )
    truth_table.replace(
        partitioned_boxes.sortWithinPartitions("part", "image_id"),
        ["part"],
        n_parts=n_partitions,
    )
    return truth_table


def read_truth_for_images(truth_table: StoredTable, images: DataFrame) -> DataFrame:
    """Read the images' ground truth boxes with partition pruning, plus row group skipping for small image sets."""
    partition_ids = (
        images.select(_image_partition_id(truth_table.note("n_parts")))
        .distinct()
        .collect()
    )
    pruned_truth = (
        truth_table.read()
        .where(col("part").isin([part for (part,) in partition_ids]))
        .drop("part")
    )
    return filter_by_values(pruned_truth, "image_id", images.select("image_id"))


def _image_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("image_id"), lit(n_partitions))


def _count_per_file_and_class(
    batch_df: DataFrame,
    truth_table: StoredTable,
    class_names: DataFrame,
    image_size: ImageSize,
    iou_threshold: float,
) -> DataFrame:
    """Count match outcomes, treating each file as a separate run so its score is independent of batching."""
    files = batch_df.where(is_box_file("file_name")).selectExpr(
        "file_name AS file_path", "body"
    )
    runs = files.select(
        col("file_path").alias("run_name"),
        image_name_from_box_file("file_path").alias("image_id"),
    )
    lines = parse_box_files(
        spread_by(files, "file_path"),
        PREDICTION_LINE,
        class_names,
        image_size,
        unlisted=None,
    )
    lines = lines.withColumnsRenamed({"file_path": "run_name", "line_no": "pred_id"})
    lines, truth = run_concurrently(
        batch_df.sparkSession,
        lambda: materialize(lines.select(*PREDICTION_COLUMNS, "reason")),
        lambda: materialize(read_truth_for_images(truth_table, runs)),
    )

    group_keys = ["run_name", "image_id", "category"]
    counts = sum_by_key(
        group_keys,
        runs,
        count_outcomes(
            match_by_confidence(lines.where("reason IS NULL"), truth, iou_threshold),
            *group_keys,
        ),
        truth.groupBy("image_id", "category")
        .agg(count("*").alias("n_truth"))
        .join(runs, "image_id"),
        lines.where("reason IS NOT NULL").selectExpr(
            "run_name", "image_id", "1 AS n_bad"
        ),
    )
    return counts.selectExpr(
        "run_name AS file_name",
        "image_id",
        "category",
        "tp",
        "fp",
        "n_truth - tp AS fn",
        "n_bad",
    )
