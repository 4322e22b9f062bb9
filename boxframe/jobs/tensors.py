"""Training tensors: images decoded once into fixed-shape shards, and a loader for pixels, boxes and labels.

A shard is a sequence of Zstandard frames, each holding one uint8 image shaped (channels, height, width): either RGB,
or a single grayscale channel that the loader broadcasts to all three. The task that decodes the images writes the
shard, and a sample stores only the location of its frame. Pixel data is therefore never shuffled, regardless of how
many samples share an image or how they are assigned to batches.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from boxframe.frames import spread_by, materialize_as_parquet
from boxframe.functions.geometry import DEFAULT_IMAGE_DIMENSIONS, ImageSize
from boxframe.operators.annotations import filter_split
from boxframe.operators.batching import DEFAULT_BATCH_SIZE, as_samples, assign_batches
from boxframe.operators.classes import train_class_ids
from boxframe.operators.joins import join_lookup
from boxframe.operators.rowwise import map_rows
from boxframe.operators.sampling import DEFAULT_SEED
from boxframe.sinks.tables import (
    ValidationResult,
    ValidatedTable,
    VersionedFolder,
    store,
)
from boxframe.sources.pictures import Decoder, Picture, Pixels, map_picture_stream
from boxframe.storage import Folder

Transform = Callable[[Pixels], Pixels]
"""Transforms a sample's RGB image, shaped (height, width, 3). All outputs in a batch must have the same shape."""

_IMAGE_KEY = ["split", "file_path"]
_LOCATION_COLUMNS = ["shard", "offset", "n_bytes", "n_channels"]
_CODEC = "zstd"

# Number of decompressed images each reader caches for reuse by later samples.
_IMAGE_CACHE_SIZE = 8


class TrainingTensors(VersionedFolder):
    """A folder containing `pixels/<split>` and the `samples` and `classes` tables, published atomically."""

    def replace(
        self,
        annotations: DataFrame,
        pictures: DataFrame,
        frame: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
        decoder: Decoder | None = None,
    ) -> TrainingTensors:
        """Write a sample for each annotation with a class id, all four box coordinates and a decodable image.

        Images are resized to `frame` with nearest-neighbor sampling (rounding down); boxes are not rescaled.
        """
        class_ids = train_class_ids(annotations)
        samples = as_samples(annotations, class_ids).withColumnRenamed(
            "image_file", "file_path"
        )
        image_keys = materialize_as_parquet(
            samples.where("reason IS NULL").select(*_IMAGE_KEY).distinct()
        )
        files = join_lookup(
            pictures.select("file_path", "content"), image_keys, ["file_path"], "inner"
        )
        shape = (3, frame.height, frame.width)
        with self.new_version(shape=shape) as address:
            schema = """split STRING, file_path STRING, is_decoded BOOLEAN, shard STRING, offset BIGINT, n_bytes BIGINT,
                n_channels INT"""
            locations = map_picture_stream(
                files,
                partial(_write_shards, address=address, shape=shape),
                schema,
                decoder,
            )
            error_sql = "CASE WHEN is_decoded IS NULL THEN 'picture_missing' WHEN NOT is_decoded THEN 'undecodable' END"
            joined = join_lookup(samples, locations, _IMAGE_KEY).withColumn(
                "reason", expr(f"coalesce(reason, {error_sql})")
            )
            ValidatedTable(self._spark, f"{address}/samples").replace(
                joined.drop("is_decoded"), ["split"]
            )
            store(class_ids, f"{address}/classes")
        return self

    def samples(self) -> ValidationResult:
        """Return accepted samples with `bbox`, `label` and shard location, and rejected rows with their `reason`."""
        return ValidatedTable(self._spark, f"{self.locations()[0]}/samples").read()

    def loader(
        self,
        split: str,
        batch_size: int = DEFAULT_BATCH_SIZE,
        shuffle: bool = False,
        seed: int = DEFAULT_SEED,
        transform: Transform | None = None,
    ) -> BatchLoader:
        """Batch 'train' or 'val', ordered by `annotation_id` or shuffled with `seed`. The last batch may be smaller."""
        samples = filter_split(self.samples().accepted, split).drop("file_path")
        if (
            "n_channels" not in samples.columns
        ):  # Folders written by earlier releases store every image as RGB.
            samples = samples.withColumn("n_channels", lit(3))
        sorted_samples = sort_array(
            collect_list(
                struct("slot", "annotation_id", "bbox", "label", *_LOCATION_COLUMNS)
            )
        )
        batched = spread_by(
            assign_batches(samples, batch_size, shuffle, seed), "batch_no"
        )
        plan = batched.groupBy("split", "batch_no").agg(sorted_samples.alias("samples"))
        return BatchLoader(
            plan, self.locations()[0], tuple(self.note("shape")), transform
        )


def _write_shards(
    pictures: Iterator[Picture], address: str, shape: tuple[int, int, int]
) -> Iterator[tuple]:
    """Write one shard per split. Names are unique per task attempt, so shards from failed attempts are never read."""
    folder, shards = Folder(address), {}
    with ExitStack() as stack:
        for file, pixels in pictures:
            split, path = (file[name] for name in _IMAGE_KEY)
            if pixels is None:
                yield split, path, False, None, None, None, None
                continue
            if split not in shards:
                name = f"pixels/{split}/{uuid.uuid4().hex}.zst"
                shards[split] = name, stack.enter_context(folder.create(name))
            (name, stream), compressed = shards[split], pa.compress(
                _as_tensor(pixels, shape).ravel(), _CODEC
            )
            yield split, path, True, name, stream.tell(), len(compressed), pixels.shape[
                2
            ]
            stream.write(compressed)


def _as_tensor(pixels: Pixels, shape: tuple[int, int, int]) -> np.ndarray:
    for axis, size in enumerate(shape[1:]):
        if pixels.shape[axis] != size:
            pixels = pixels.take(np.arange(size) * pixels.shape[axis] // size, axis)
    return np.broadcast_to(
        pixels.transpose(2, 0, 1), (1, *shape[1:]) if pixels.shape[2] == 1 else shape
    )


@dataclass(frozen=True)
class Batch:
    split: str
    batch_no: int
    annotation_ids: np.ndarray
    tensors: list[np.ndarray]
    """Each sample's uint8 image, shaped (3, height, width). Samples from the same image may share an array."""
    boxes: np.ndarray
    """Box corner coordinates as float32, shaped (samples, 4)."""
    labels: np.ndarray

    @property
    def pixels(self) -> np.ndarray:
        """The pictures from 0 to 1 in single precision, stacked to (samples, 3, height, width)."""
        return np.divide(np.stack(self.tensors), 255, dtype=np.float32)


@dataclass(frozen=True)
class BatchLoader:
    """One epoch over a split. Use `map_batches` to process batches on the cluster, or iterate to feed one trainer."""

    plan: DataFrame
    """One row per batch with its `samples`, excluding pixel data."""
    address: str
    shape: tuple[int, int, int]
    transform: Transform | None

    def map_batches(
        self, func: Callable[[Iterator[Batch]], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Apply `func` to the batches in each partition and return the rows it yields."""
        load = self._load
        return map_rows(self.plan, lambda rows: func(load(rows)), schema)

    def share(self, rank: int, world_size: int) -> Iterator[Batch]:
        """Iterate in order over the batches assigned to trainer `rank`, reading pixels directly from the shards."""
        return self._load(
            self.plan.where(col("batch_no") % world_size == rank)
            .sort("batch_no")
            .toLocalIterator()
        )

    def __iter__(self) -> Iterator[Batch]:
        return self.share(0, 1)

    @property
    def _load(self) -> Callable[[Iterable[tuple]], Iterator[Batch]]:
        return partial(
            _load_batches,
            address=self.address,
            shape=self.shape,
            transform=self.transform,
        )


def _load_batches(
    rows: Iterable[tuple],
    address: str,
    shape: tuple[int, int, int],
    transform: Transform | None,
) -> Iterator[Batch]:
    folder = Folder(address)

    @lru_cache(_IMAGE_CACHE_SIZE)
    def read_tensor(
        shard: str, offset: int, n_bytes: int, n_channels: int
    ) -> np.ndarray:
        stored_shape = (n_channels, *shape[1:])
        decompressed = pa.decompress(
            folder.read(shard, offset, n_bytes), math.prod(stored_shape), _CODEC
        )
        return np.broadcast_to(
            np.frombuffer(decompressed, np.uint8).reshape(stored_shape), shape
        )

    for split, batch_no, samples in rows:
        tensors = [
            read_tensor(*(sample[name] for name in _LOCATION_COLUMNS))
            for sample in samples
        ]
        if transform:
            tensors = [
                transform(tensor.transpose(1, 2, 0).copy()).transpose(2, 0, 1)
                for tensor in tensors
            ]
        ids, boxes, labels = (
            [sample[name] for sample in samples]
            for name in ("annotation_id", "bbox", "label")
        )
        yield Batch(
            split,
            batch_no,
            np.array(ids),
            tensors,
            np.array(boxes, np.float32),
            np.array(labels, np.int64),
        )


def describe_samples(loader: BatchLoader) -> DataFrame:
    """Return each loaded sample with its mean pixel value, overall and inside its box (null if it covers no pixels)."""

    def describe_batches(batches: Iterator[Batch]) -> Iterator[tuple]:
        prev_tensor = pixel_mean = None
        for batch in batches:
            pixel_boxes = (
                np.ceil(batch.boxes)
                .clip(0, max(max(tensor.shape) for tensor in batch.tensors))
                .astype(int)
            )
            columns = (
                column.tolist()
                for column in (
                    batch.annotation_ids,
                    batch.labels,
                    batch.boxes,
                    pixel_boxes,
                )
            )
            for slot, (
                tensor,
                annotation_id,
                label,
                box,
                (x1, y1, x2, y2),
            ) in enumerate(zip(batch.tensors, *columns)):
                if tensor is not prev_tensor:
                    prev_tensor, pixel_mean = tensor, _mean(tensor)
                box_mean = _mean(tensor[:, y1:y2, x1:x2])
                yield annotation_id, batch.split, batch.batch_no, slot, label, box, pixel_mean, box_mean

    schema = """annotation_id BIGINT, split STRING, batch_no BIGINT, slot INT, label BIGINT, bbox ARRAY<FLOAT>,
        pixel_mean DOUBLE, box_mean DOUBLE"""
    return loader.map_batches(describe_batches, schema)


def _mean(tensor: np.ndarray) -> float | None:
    """Return the mean / 255. Sum broadcast channels once, and 256 rows at a time in uint16 (faster than uint64)."""
    if not tensor.size:
        return None
    channels = tensor if tensor.strides[0] else tensor[:1]
    chunks = (
        channels[:, start : start + 256] for start in range(0, channels.shape[1], 256)
    )
    acc_dtype = np.uint16 if tensor.dtype == np.uint8 else np.uint32
    return (
        sum(
            int(chunk.sum(axis=1, dtype=acc_dtype).sum(dtype=np.uint64))
            for chunk in chunks
        )
        / channels.size
        / 255
    )
