"""Incrementally update the detections for a growing image collection without reprocessing unchanged images.

A refresh compares file metadata (paths and modification times) with the stored values, without reading any image
content. Only new and changed files are then read. They are repartitioned across all tasks, because new uploads tend to
cluster in a few partitions of a scan. The stored rows are small compared with the images and are rewritten in full.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from boxframe.detector.inference import (
    detections_by_file,
    write_detections,
    run_inference,
)
from boxframe.detector.networks import DEFAULT_BATCH_SIZE, Detector
from boxframe.frames import inline_or_materialize, spread_by, materialize_as_parquet
from boxframe.operators.joins import join_lookup
from boxframe.operators.suppression import DEFAULT_CONFIDENCE, DEFAULT_SUPPRESSION_IOU
from boxframe.schemas import require_columns
from boxframe.sinks.tables import StoredTable
from boxframe.sources.folders import list_files_with_mtime, read_extents
from boxframe.sources.pictures import DECODER_SETTING
from boxframe.sources.tables import repartition_to_cores
from boxframe.storage import Folder, qualify_path

_HOUR_MICROS = 3_600_000_000


@dataclass(frozen=True)
class DetectionStore:
    """A table in `folder` that stores one detector's results for each image.

    Deleted files are removed from the table, and unreadable files are not retried until they change. An interrupted
    refresh leaves the table unchanged. Changing `model_id`, a threshold or the decoder setting triggers a full refresh.
    """

    folder: str
    detector: Detector
    model_id: str
    """An identifier that changes whenever the detector does, such as a hash of the model file."""
    class_names: DataFrame
    min_confidence: float = DEFAULT_CONFIDENCE
    max_iou: float = DEFAULT_SUPPRESSION_IOU
    batch_size: int = DEFAULT_BATCH_SIZE

    def refresh_from_table(self, files: DataFrame) -> int:
        """Refresh from a file table with unique paths and return the number of files processed.

        A file counts as changed if `modified_at` differs in either direction. Files with a null timestamp are always
        processed.
        """
        require_columns(files, ["file_path", "modified_at", "content"], "picture files")
        metadata = files.select("file_path", "modified_at")
        return self._refresh(
            metadata,
            "table",
            lambda: repartition_to_cores(files),
            lambda pending: _read_pending_files(files, pending),
        )

    def refresh_from_folder(self, root: str) -> int:
        """Refresh recursively from a filesystem folder and return the number of files processed.

        A file counts as changed if its size or modification time differs.
        """
        spark = self.class_names.sparkSession
        root_uri = qualify_path(spark, root).rstrip("/")
        if not Folder(root_uri).exists():
            raise FileNotFoundError(f"No such folder: {root}")
        metadata = list_files_with_mtime(spark, root_uri)

        def read_files(files: DataFrame = metadata) -> DataFrame:
            return read_extents(files.withColumn("offset", lit(0)), root_uri)

        return self._refresh(metadata, root_uri, read_files, read_files)

    def by_file(self) -> DataFrame:
        """Return one row per detection, plus a row with only a `status` for each file without detections."""
        return detections_by_file(self._table.read(), self.class_names)

    def publish(self, output: str) -> DataFrame:
        """Write and return the same output as `detect_objects` for all images, without running the model."""
        return write_detections(self._table.read(), self.class_names, output)

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.class_names.sparkSession, self.folder)

    def _refresh(
        self,
        metadata: DataFrame,
        source: str,
        read_all: Callable[[], DataFrame],
        read_pending: Callable[[DataFrame], DataFrame],
    ) -> int:
        table = self._table
        decoder = metadata.sparkSession.conf.get(DECODER_SETTING, "builtin")
        run_config = [source, self.model_id, self.min_confidence, self.max_iou, decoder]
        if table.note("origin") != run_config:
            return table.replace(
                self._visit(read_all(), metadata), origin=run_config
            ).count()
        existing = table.read()
        pending = materialize_as_parquet(
            metadata.join(existing, metadata.columns, "left_anti")
        )
        rows = existing.join(metadata, metadata.columns, "left_semi")
        if n_pending := pending.count():
            rows = rows.unionByName(self._visit(read_pending(pending), pending))
        table.replace(rows, origin=run_config)
        return n_pending

    def _visit(self, images: DataFrame, metadata: DataFrame) -> DataFrame:
        options = self.min_confidence, self.max_iou, None, self.batch_size
        return run_inference(images, self.detector, self.class_names, *options).join(
            metadata, "file_path"
        )


def _read_pending_files(files: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the pending files with their content.

    Filtering on their timestamp range lets the scan skip row groups, provided Parquet stores the timestamps as 64-bit
    UTC instants. One late-arriving file can widen the range to the whole table, so rows are also filtered to the hours
    that contain a pending file before the shuffle.
    """
    micros = unix_micros(col("modified_at").cast("timestamp"))
    min_mtime, max_mtime = (
        timestamp_micros(lit(bound).cast("bigint")).cast(
            files.schema["modified_at"].dataType
        )
        for bound in pending.agg(F.min(micros), F.max(micros)).first()
    )
    files_in_range = files.where(
        col("modified_at").between(min_mtime, max_mtime) | isnull("modified_at")
    )
    hour = coalesce(floor(micros / _HOUR_MICROS), lit(0)).alias("hour")
    pending_hours = inline_or_materialize(pending.select(hour).distinct())
    candidates = join_lookup(
        files_in_range.select("file_path", "content", hour),
        pending_hours,
        ["hour"],
        "left_semi",
    )
    return join_lookup(
        spread_by(candidates, "file_path"),
        pending.select("file_path"),
        ["file_path"],
        "left_semi",
    )
