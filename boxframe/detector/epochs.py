"""Run one epoch of data-parallel training for any number of models at once.

Images are hash-partitioned into a fixed number of shards. Each shard runs mini-batch Adam from the same initial
weights, and Spark averages the results (McDonald et al., 2010). The same pass evaluates the initial weights on the
val split. Results are independent of cluster size and input partitioning.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from boxframe.detector.examples import BACKGROUND_ID
from boxframe.detector.regions import (
    N_DESCRIPTORS,
    class_probabilities,
    region_features,
)
from boxframe.frames import materialize
from boxframe.operators.sampling import random_order
from boxframe.operators.suppression import DEFAULT_CONFIDENCE
from boxframe.schemas import SPLITS

_SHUFFLE_BUFFER_SIZE = 4096

# Gradients are computed for groups of models totalling about this many regions, so the features fit in the CPU cache.
_REGIONS_PER_GROUP = 4096


class Hyperparameters(NamedTuple):
    learning_rate: float = 0.05
    mosaic: float = 0.0
    """Probability of downscaling an image into one tile of a 2x2 mosaic."""
    mixup: float = 0.0
    """Probability of blending an image's examples with others in the batch."""


class ValidationMetrics(NamedTuple):
    """Mean log loss per region on the val split, and metrics for detections that meet the confidence threshold."""

    val_loss: float
    precision: float
    recall: float
    f1: float


def shard_examples(examples: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Partition the examples into randomly ordered shards once, to avoid shuffling them in every epoch."""
    n_train, n_val = examples.agg(
        expr("count_if(split = 'train')"), expr("count_if(split = 'val')")
    ).first()
    if not n_train or not n_val:
        raise ValueError(
            f"Training needs labelled pictures in both splits; found {n_train} in train, {n_val} in val"
        )
    random_key = random_order("file_path", seed)
    sharded = examples.withColumn("shard", pmod(random_key, lit(n_shards)).cast("int"))
    partitioned = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", random_key, "size"
    )
    return materialize(
        partitioned.select("shard", "split", "regions", "class_ids", "n_truth")
    )


def run_epoch(
    dealt: DataFrame,
    class_ids: Sequence[int],
    weights: np.ndarray,
    recipes: Sequence[Hyperparameters],
    batch_size: int,
    seed: Sequence[int],
    splits: Sequence[str] = SPLITS,
) -> tuple[list[ValidationMetrics], np.ndarray]:
    """Return validation metrics for the input `weights`, and the updated weights after one epoch.

    `dealt` is the output of `shard_examples`. `weights` stacks one model per hyperparameter set in `recipes`.
    If `splits` omits 'val', no metrics are returned. If it omits 'train', the weights are unchanged.
    """
    output_ids = np.array([*class_ids, BACKGROUND_ID])
    id_order = np.argsort(output_ids)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, images in groupby(_iter_image_rows(batches), itemgetter(0)):
            sums = process_shard(images, np.random.default_rng([*seed, shard]))
            yield pa.record_batch([np.arange(len(sums)), sums], ["i", "value"])

    def process_shard(
        images: Iterator[tuple], random: np.random.Generator
    ) -> np.ndarray:
        trainer = _AdamTrainer(weights, recipes, random)
        n_trained = 0
        val_stats = np.zeros((len(recipes), 5))
        for split, batch in _iter_shuffled_batches(images, batch_size, random):
            if split not in splits:
                continue
            _, _, regions, labels, n_truth = zip(*batch)
            image_indices = np.repeat(
                np.arange(len(batch)), [len(image_labels) for image_labels in labels]
            )
            regions = np.concatenate(regions).reshape(-1, N_DESCRIPTORS)
            targets = id_order[
                np.searchsorted(output_ids, np.concatenate(labels), sorter=id_order)
            ]
            if split == "train":
                trainer.step(regions, targets, image_indices)
                n_trained += len(batch)
            else:
                val_stats += _compute_batch_stats(
                    class_probabilities(region_features(regions), weights),
                    targets,
                    sum(n_truth),
                )
        return np.concatenate(
            [[n_trained], val_stats.ravel(), n_trained * trainer.weights.ravel()]
        )

    # Sum as decimals so the result doesn't depend on aggregation order.
    total = expr("double(sum(CAST(value AS DECIMAL(28, 10)))) AS total")
    summed = (
        dealt.mapInArrow(process_partition, "i BIGINT, value DOUBLE")
        .groupBy("i")
        .agg(total)
    )
    totals = summed.toArrow().sort_by("i")["total"].to_numpy()
    (n_trained,), val_stats, weighted_sum = np.split(totals, [1, 1 + 5 * len(recipes)])
    metrics = (
        [_compute_metrics(*stats) for stats in val_stats.reshape(-1, 5).tolist()]
        if "val" in splits
        else []
    )
    return metrics, (
        (weighted_sum / n_trained).astype(np.float32).reshape(weights.shape)
        if "train" in splits
        else weights
    )


def _iter_image_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the sharded example rows, with list columns as zero-copy views of the Arrow buffers."""

    def to_numpy_views(lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]

    for shard, split, regions, class_ids, n_truth in (
        batch.columns for batch in batches
    ):
        yield from zip(
            shard.to_numpy(),
            split.to_numpy(False),
            to_numpy_views(regions),
            to_numpy_views(class_ids),
            n_truth.to_numpy(),
        )


def _iter_shuffled_batches(
    images: Iterator[tuple], size: int, random: np.random.Generator
) -> Iterator[tuple[str, list[tuple]]]:
    while buffer := list(islice(images, _SHUFFLE_BUFFER_SIZE)):
        random.shuffle(buffer)
        for split in ("train", "val"):
            split_images = [image for image in buffer if image[1] == split]
            yield from (
                (split, split_images[start : start + size])
                for start in range(0, len(split_images), size)
            )


def _compute_batch_stats(
    probs: np.ndarray, targets: np.ndarray, n_truth: int
) -> np.ndarray:
    """Return each model's total loss and its counts of regions, true positives, detections and ground-truth boxes."""
    loss = -np.log(probs[:, np.arange(len(targets)), targets].clip(1e-12)).sum(axis=1)
    detected = probs[..., :-1].max(axis=2) >= DEFAULT_CONFIDENCE
    true_positives = detected & (probs[..., :-1].argmax(axis=2) == targets)
    return np.column_stack(
        np.broadcast_arrays(
            loss,
            len(targets),
            true_positives.sum(axis=1),
            detected.sum(axis=1),
            n_truth,
        )
    )


def _compute_metrics(
    loss: float,
    n_regions: float,
    true_positives: float,
    n_detected: float,
    n_truth: float,
) -> ValidationMetrics:
    f1 = 2 * true_positives / max(n_detected + n_truth, 1)
    return ValidationMetrics(
        loss / n_regions,
        true_positives / max(n_detected, 1),
        true_positives / max(n_truth, 1),
        f1,
    )


def _compute_gradient(
    weights: np.ndarray, features: np.ndarray, target_probs: np.ndarray
) -> np.ndarray:
    """Return each model's mean log loss gradient. Regions go on the last axis, as NumPy is slow along a short one."""
    features = features.swapaxes(1, 2)
    scores = weights.swapaxes(1, 2) @ features
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= _sum_over_classes(scores)
    scores -= target_probs.swapaxes(1, 2)
    return features @ scores.swapaxes(1, 2) / scores.shape[2]


def _sum_over_classes(scores: np.ndarray) -> np.ndarray:
    """Sum the class axis pairwise with eight accumulators, to match the rounding in `class_probabilities`."""
    n_models, n_classes, n_regions = scores.shape
    n_paired = n_classes - n_classes % 8
    total = (
        scores[:, :n_paired].reshape(n_models, n_paired // 8, 8, n_regions).sum(axis=1)
    )
    while total.shape[1] > 1:
        total = total[:, ::2] + total[:, 1::2]
    for class_index in range(n_paired, n_classes):
        total += scores[:, class_index, None]
    return total


class _AdamTrainer:
    """Train stacked models with Adam (Kingma and Ba, 2015), using shared batches and per-model augmentation rates."""

    def __init__(
        self,
        weights: np.ndarray,
        recipes: Sequence[Hyperparameters],
        random: np.random.Generator,
    ):
        self.weights = weights.copy()
        self._rate, self._mosaic, self._mixup = np.array(recipes, np.float32).T[
            ..., None
        ]
        self._random = random
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._n_steps = 0

    def step(
        self, regions: np.ndarray, targets: np.ndarray, image_indices: np.ndarray
    ) -> None:
        n_models, n_features, n_outputs = self.weights.shape
        variants, row_indices = self._augment(
            regions, np.eye(n_outputs, dtype=np.float32)[targets], image_indices
        )
        # Skip features that are zero across the batch, as many contrast bins are: they affect no score or gradient.
        active_columns = np.flatnonzero(variants[:, :n_features].any(axis=0))
        features = variants.take(active_columns, axis=1)
        target_probs = variants[:, n_features:].copy()
        weights = self.weights.take(active_columns, axis=1)
        gradient = np.zeros_like(self.weights)
        group_size = max(_REGIONS_PER_GROUP // len(targets), 1)
        for group in (
            slice(start, start + group_size) for start in range(0, n_models, group_size)
        ):
            group_batch = features.take(row_indices[group], axis=0), target_probs.take(
                row_indices[group], axis=0
            )
            gradient[group, active_columns] = _compute_gradient(
                weights[group], *group_batch
            )
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.999**self._n_steps)) + 1e-4
        self.weights -= (
            self._rate[..., None] * self._mean / (1 - 0.9**self._n_steps) / denominator
        )

    def _augment(
        self, regions: np.ndarray, target_probs: np.ndarray, image_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return four variants of each region (original, mosaic, mixup, both) and each model's row indices."""
        mosaic_draw, mixup_draw, column, row = self._random.random(
            (4, image_indices[-1] + 1)
        )[:, image_indices]
        tiled = regions.copy()
        tiled[:, :4] = (
            regions[:, :4] + np.column_stack([column, row, column, row]).round()
        ) / 2
        unmixed = np.stack(
            [
                np.hstack([region_features(variant), target_probs])
                for variant in (regions, tiled)
            ]
        )
        mix_ratio = self._random.beta(32, 32)
        variants = np.concatenate(
            [
                unmixed,
                mix_ratio * unmixed
                + (1 - mix_ratio) * unmixed[:, self._random.permutation(len(regions))],
            ]
        )
        variant_indices = (mosaic_draw < self._mosaic) + 2 * (mixup_draw < self._mixup)
        return variants.reshape(4 * len(regions), -1), variant_indices * len(
            regions
        ) + np.arange(len(regions))
