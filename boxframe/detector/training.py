"""Training and hyperparameter tuning for the built-in detector. Both write the best model to `<output>/best.json`.

Images are decoded once into `<output>/examples`, whose quarantine lists every rejected image and label line with the
reason. The table is reused as long as the data and settings are unchanged.
"""

import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from boxframe.detector.epochs import (
    Hyperparameters,
    ValidationMetrics,
    shard_examples,
    run_epoch,
)
from boxframe.detector.examples import TrainingData, build_examples
from boxframe.detector.regions import (
    DEFAULT_IMAGE_SIZE,
    DEFAULT_MIN_PIXELS,
    RegionDetector,
)
from boxframe.frames import create_local_dataframe
from boxframe.operators.batching import DEFAULT_BATCH_SIZE
from boxframe.operators.sampling import DEFAULT_SEED
from boxframe.sinks.tables import ValidatedTable, store
from boxframe.storage import Folder, qualify_path

BEST_MODEL = "best.json"
CHECKPOINT = "checkpoint.json"

# Learning rate search range for tuning. The augmentation rates range from 0 to 1.
LEARNING_RATES = (1e-5, 1e-1)

_SCORES_SCHEMA = ", ".join(f"{name} DOUBLE" for name in ValidationMetrics._fields)


@dataclass(frozen=True)
class TrainingSettings:
    epochs: int = 50
    image_size: int = DEFAULT_IMAGE_SIZE
    batch_size: int = DEFAULT_BATCH_SIZE
    patience: int = 10
    """Stop early after this many epochs without an improvement in validation F1."""
    save_period: int = 5
    seed: int = DEFAULT_SEED
    shards: int = 8
    """Number of model replicas averaged after each epoch, and therefore the maximum number of concurrent tasks."""
    min_pixels: int = DEFAULT_MIN_PIXELS
    unlabelled_is_background: bool = False
    """Whether images with no label file count as background. If not, they are skipped, which suits partial exports."""
    multi_scale: bool = False
    """Whether to also train on each training image at 0.5x and 1.5x `image_size`."""


TRIAL_SETTINGS = TrainingSettings(epochs=5)


def train(
    data: TrainingData,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    hyperparams: Hyperparameters = Hyperparameters(),
    force: bool = False,
) -> DataFrame:
    """Train a detector and return the table `<output>/history`, in which epoch 0 is the untrained model.

    An interrupted run resumes from its last checkpoint and gives the same result as an uninterrupted run. Training
    restarts from scratch if the data, settings or hyperparameters change, or if `force` is set.
    """
    spark = data.pictures.sparkSession
    folder = Folder(qualify_path(spark, output))
    sharded_df, model, provenance = _prepare_training(data, output, settings, force)
    provenance |= vars(settings) | hyperparams._asdict()
    history: list[ValidationMetrics] = []
    checkpoint = (
        json.loads(folder.read(CHECKPOINT)) if folder.exists(CHECKPOINT) else {}
    )
    if checkpoint.get("origin") == provenance and not force:
        model, history = RegionDetector.from_json(checkpoint["next_model"]), [
            ValidationMetrics(*row) for row in checkpoint["history"]
        ]

    while not _should_stop(history, settings):
        epoch = len(history)
        (metrics,), (weights,) = _run_epoch(
            sharded_df, model, model.weights[None], [hyperparams], epoch, settings
        )
        history.append(metrics)
        if _find_best_epoch(history) == epoch:
            folder.write(BEST_MODEL, model.to_json().encode())
        next_model = replace(model, weights=weights)
        if epoch % settings.save_period == 0 or _should_stop(history, settings):
            folder.write(f"epochs/{epoch}.json", model.to_json().encode())
            new_checkpoint = {
                "origin": provenance,
                "history": history,
                "next_model": next_model.to_json(),
            }
            folder.write(CHECKPOINT, json.dumps(new_checkpoint).encode())
        model = next_model

    rows = [
        (epoch, *metrics, epoch == _find_best_epoch(history))
        for epoch, metrics in enumerate(history)
    ]
    return store(
        create_local_dataframe(
            spark, rows, f"epoch INT, {_SCORES_SCHEMA}, is_best BOOLEAN"
        ),
        f"{output}/history",
    )


def tune(
    data: TrainingData,
    output: str,
    n_trials: int = 300,
    settings: TrainingSettings = TRIAL_SETTINGS,
    force: bool = False,
) -> DataFrame:
    """Run a random hyperparameter search and return `<output>/trials`. All trials share each pass over the data.

    The best trial has the highest validation F1, with ties broken by the lowest validation loss.
    """
    spark = data.pictures.sparkSession
    sharded_df, model, _ = _prepare_training(data, output, settings, force)
    min_lr, max_lr = LEARNING_RATES
    samples = np.random.default_rng(settings.seed).random((n_trials, 3)).tolist()
    param_sets = [
        Hyperparameters(min_lr * (max_lr / min_lr) ** exponent, mosaic, mixup)
        for exponent, mosaic, mixup in samples
    ]

    weights = np.stack([model.weights] * n_trials)
    for epoch in range(settings.epochs):
        _, weights = _run_epoch(
            sharded_df, model, weights, param_sets, epoch, settings, splits=["train"]
        )
    metrics, _ = _run_epoch(
        sharded_df,
        model,
        weights,
        param_sets,
        settings.epochs,
        settings,
        splits=["val"],
    )

    best = max(
        range(n_trials), key=lambda trial: (metrics[trial].f1, -metrics[trial].val_loss)
    )
    Folder(qualify_path(spark, output)).write(
        BEST_MODEL, replace(model, weights=weights[best]).to_json().encode()
    )
    rows = [
        (trial, *param_sets[trial], *metrics[trial], trial == best)
        for trial in range(n_trials)
    ]
    schema = f"trial INT, learning_rate DOUBLE, mosaic DOUBLE, mixup DOUBLE, {_SCORES_SCHEMA}, is_best BOOLEAN"
    return store(create_local_dataframe(spark, rows, schema), f"{output}/trials")


def load_best_model(spark: SparkSession, output: str) -> RegionDetector:
    """Load the best model of a training or tuning run."""
    return RegionDetector.from_json(
        Folder(qualify_path(spark, output)).read(BEST_MODEL)
    )


def _prepare_training(
    data: TrainingData, output: str, settings: TrainingSettings, force: bool
) -> tuple[DataFrame, RegionDetector, dict]:
    """Return the sharded examples, an untrained model, and the examples' provenance."""
    option_names = "image_size", "min_pixels", "unlabelled_is_background", "multi_scale"
    options = {name: getattr(settings, name) for name in option_names}
    provenance = {
        "checksum": data.checksum(),
        "image_folders": dict(data.image_folders),
        **options,
    }
    table = ValidatedTable(data.pictures.sparkSession, f"{output}/examples")
    if force or not table.was_made_from(provenance):
        table.replace(build_examples(data, **options), origin=provenance)
    class_ids = sorted(
        row.category_id for row in data.class_names.select("category_id").collect()
    )
    initial_model = RegionDetector.untrained(
        class_ids, settings.image_size, settings.min_pixels
    )
    return (
        shard_examples(table.read().accepted, settings.shards, settings.seed),
        initial_model,
        provenance,
    )


def _run_epoch(
    sharded_df: DataFrame,
    model: RegionDetector,
    weights: np.ndarray,
    param_sets: list[Hyperparameters],
    completed_epochs: int,
    settings: TrainingSettings,
    **options: object,
) -> tuple[list[ValidationMetrics], np.ndarray]:
    """Run one epoch with linear learning rate decay.

    Averaging n shards multiplies the effective batch size by n, so Adam's learning rate is scaled by sqrt(n).
    """
    lr_scale = (1 - completed_epochs / (settings.epochs + 1)) * settings.shards**0.5
    scaled_params = [
        params._replace(learning_rate=params.learning_rate * lr_scale)
        for params in param_sets
    ]
    seed = [settings.seed, completed_epochs]
    return run_epoch(
        sharded_df,
        model.class_ids,
        weights,
        scaled_params,
        settings.batch_size,
        seed,
        **options,
    )


def _find_best_epoch(history: list[ValidationMetrics]) -> int:
    """Return the first epoch with the highest F1."""
    return max(range(len(history)), key=lambda epoch: history[epoch].f1)


def _should_stop(history: list[ValidationMetrics], settings: TrainingSettings) -> bool:
    last_epoch = len(history) - 1
    return bool(history) and (
        last_epoch >= settings.epochs
        or last_epoch - _find_best_epoch(history) >= settings.patience
    )
