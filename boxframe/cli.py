"""The command line: `python -m boxframe --help`."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from boxframe.detector.examples import TrainingData
from boxframe.detector.export import export_onnx
from boxframe.detector.incremental import DetectionStore
from boxframe.detector.inference import (
    detect_objects,
    draw_detections,
    validate_on_folder,
)
from boxframe.detector.networks import (
    DEFAULT_BATCH_SIZE,
    Detector,
    load_detector,
    with_flip_augmentation,
)
from boxframe.detector.regions import DEFAULT_IMAGE_SIZE
from boxframe.detector.training import (
    TRIAL_SETTINGS,
    TrainingSettings,
    load_best_model,
    train,
    tune,
)
from boxframe.frames import materialize
from boxframe.functions.paths import label_folder
from boxframe.jobs.analysis import analyse_dataset
from boxframe.jobs.coco_merge import merge_coco
from boxframe.jobs.evaluation import score_prediction_folder
from boxframe.jobs.ingest import ingest_labels, assign_annotation_ids
from boxframe.jobs.label_review import draw_label_files
from boxframe.jobs.packing import pack_folder, unpack_archives
from boxframe.jobs.pictures import refresh_catalog
from boxframe.jobs.tensors import TrainingTensors
from boxframe.jobs.training_set import resolve_label_root, prepare_training_folder
from boxframe.operators.joins import union_all
from boxframe.operators.matching import DEFAULT_IOU
from boxframe.operators.suppression import DEFAULT_CONFIDENCE
from boxframe.plans.catalog import all_queries
from boxframe.schemas import SPLITS
from boxframe.session import build_session
from boxframe.settings import DatasetSettings
from boxframe.sinks.manifest import Manifest
from boxframe.sinks.packed_files import PackedFolder
from boxframe.sinks.tables import VersionedFolder, store
from boxframe.sources.coco import read_coco_files
from boxframe.sources.folders import is_packed, read_binary_files, read_text_files
from boxframe.sources.tables import read_parquet
from boxframe.storage import Folder, qualify_path


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    result = all_queries()[args.name](spark, args.data)
    return store(result, args.output) if args.output else result


def _unpack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Unpack ZIP archives into a packed file table, and show what is damaged."""
    return unpack_archives(spark, dict(args.bundle), args.output).problems()


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack the files of a folder into a table from which they can be fetched by name."""
    return pack_folder(spark, args.folder, args.output).listing()


def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the format and size of every picture in a folder, reading only the headers of new and changed files."""
    return refresh_catalog(spark, args.folder, args.output)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten the raw label files into the annotation table."""
    return ingest_labels(spark, args.config, args.output, args.force).accepted


def _analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report that compares train and val."""
    return analyse_dataset(spark, args.config, args.output, args.force)["distributions"]


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the manifest and one label file per picture."""
    lines = prepare_training_folder(spark, args.config, args.output, args.force)
    return lines.selectExpr(
        "count(DISTINCT file_path) AS n_files", "count(line_no) AS n_lines"
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge COCO documents into one per split, with the classes of a prepared dataset."""
    files = read_coco_files(spark, {split: getattr(args, split) for split in SPLITS})
    return merge_coco(files, _load_class_names(spark, args), f"{args.output}/coco")


def _review(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save every annotated picture of a prepared dataset with the boxes of its label file."""
    pictures, labels, class_names, *_ = _load_training_data(spark, args)
    output = f"{args.output}/review"
    return draw_label_files(
        pictures,
        _load_annotations(spark, args),
        labels,
        class_names,
        output,
        args.config.frame,
    )


def _tensors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode the annotated pictures into the tensors that a loader reads."""
    tensors = TrainingTensors(spark, f"{args.output}/tensors")
    tensors.replace(
        _load_annotations(spark, args),
        _read_split_images(spark, args),
        args.config.frame,
    )
    return tensors.samples().accepted.groupBy("split").count()


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the built-in detector on a prepared dataset, or resume its training."""
    return train(
        _load_training_data(spark, args),
        f"{args.output}/training",
        _build_training_settings(args),
        force=args.force,
    )


def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search learning and augmentation rates on a prepared dataset."""
    data = _load_training_data(spark, args)
    settings = _build_training_settings(args)
    return tune(data, f"{args.output}/tuning", args.trials, settings, args.force).sort(
        "f1", ascending=False
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the trained detector as an ONNX file, once it agrees with the library on all val pictures."""
    detector = load_best_model(spark, f"{args.output}/training")
    pictures = _read_split_images(spark, args, ["val"])
    return export_onnx(
        detector, _load_class_names(spark, args), pictures, f"{args.output}/export"
    )


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a trained model (.json) or a network (.onnx) over a folder of pictures."""
    inputs = (
        read_binary_files(spark, args.pictures),
        _detector(spark, args),
        _load_class_names(spark, args),
    )
    return detect_objects(
        *inputs,
        f"{args.output}/predictions",
        args.confidence,
        batch_size=args.batch_size,
    )


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Like predict, but run the model only on the pictures that are new or have changed since the last update."""
    if (
        PackedFolder.at(spark, args.pictures)
        or VersionedFolder(spark, args.pictures).exists()
    ):
        raise ValueError(
            "Files that the library has stored keep no time of change; use predict for them"
        )
    model_id = f"{sha256(_model(spark, args)).hexdigest()} size={args.image_size} mirror={args.mirror}"
    inputs = _detector(spark, args), model_id, _load_class_names(spark, args)
    found = DetectionStore(
        f"{args.output}/found", *inputs, args.confidence, batch_size=args.batch_size
    )
    if is_packed(args.pictures):
        found.refresh_from_table(read_parquet(spark, args.pictures))
    else:
        found.refresh_from_folder(args.pictures)
    return found.publish(f"{args.output}/predictions")


def _render(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the pictures of a folder with a model's detections drawn on them."""
    inputs = (
        read_binary_files(spark, args.pictures),
        _detector(spark, args),
        _load_class_names(spark, args),
    )
    output = f"{args.output}/rendered"
    return draw_detections(
        *inputs, args.subfolder, output, args.confidence, batch_size=args.batch_size
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure a model's average precision on the val split of a prepared dataset."""
    pictures, labels, class_names, folders, _ = _load_training_data(
        spark, args, ["val"]
    )
    inputs = pictures, labels, _detector(spark, args), class_names
    return validate_on_folder(
        *inputs, folders["val"], f"{args.output}/validation", batch_size=args.batch_size
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a folder of prediction files against the val labels of a prepared dataset."""
    val = ingest_labels(spark, args.config, args.output).accepted.where("split = 'val'")
    return score_prediction_folder(
        read_text_files(spark, args.predictions),
        materialize(assign_annotation_ids(val)),
        _load_class_names(spark, args),
        f"{args.output}/evaluation",
        args.config.frame,
        args.iou,
    )


def _load_class_names(spark: SparkSession, args: Namespace) -> DataFrame:
    return Manifest.read(spark, args.output).class_names(spark)


def _model(spark: SparkSession, args: Namespace) -> bytes:
    return Folder(qualify_path(spark, args.model)).read()


def _detector(spark: SparkSession, args: Namespace) -> Detector:
    detector = load_detector(_model(spark, args), args.image_size)
    return with_flip_augmentation(detector) if args.mirror else detector


def _load_annotations(spark: SparkSession, args: Namespace) -> DataFrame:
    return materialize(
        assign_annotation_ids(ingest_labels(spark, args.config, args.output).accepted)
    )


def _read_split_images(
    spark: SparkSession, args: Namespace, splits: Sequence[str] = SPLITS
) -> DataFrame:
    root = args.config.root
    folders = args.config.image_folders
    if not root:
        raise ValueError("Missing required settings: root")
    return union_all(
        *(read_binary_files(spark, root, folders[split]) for split in splits)
    )


def _load_training_data(
    spark: SparkSession, args: Namespace, splits: Sequence[str] = SPLITS
) -> TrainingData:
    folders = {split: args.config.image_folders[split] for split in splits}
    pictures = _read_split_images(spark, args, splits)
    root = resolve_label_root(spark, args.config, args.output)
    labels = union_all(
        *(
            read_text_files(spark, root, label_folder(folder))
            for folder in folders.values()
        )
    )
    return TrainingData(
        pictures, materialize(labels), _load_class_names(spark, args), folders
    )


def _build_training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{field.name: getattr(args, field.name) for field in fields(TrainingSettings)}
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "boxframe", description="Object-detection datasets on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], DataFrame],
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    def add_job(
        run: Callable[[SparkSession, Namespace], DataFrame],
    ) -> argparse.ArgumentParser:
        command = add(run)
        command.add_argument(
            "--config",
            required=True,
            type=_read_settings,
            help="the dataset's YAML settings",
        )
        command.add_argument(
            "--output",
            required=True,
            help="the folder that all jobs on the dataset share",
        )
        return command

    query = add(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder with the tables")
    query.add_argument("--output", help="a folder to store the result in")

    unpack, *on_folders = add(_unpack), add(_pack), add(_catalog)
    bundle = {
        "metavar": ("NAME", "ARCHIVES"),
        "help": "a name, and an archive or a folder of them; may be repeated",
    }
    unpack.add_argument("--bundle", required=True, nargs=2, action="append", **bundle)
    for command in on_folders:
        command.add_argument("--folder", required=True)
    for command in (unpack, *on_folders):
        command.add_argument(
            "--output", required=True, help="the folder to store the table in"
        )

    merge, *_ = [add_job(run) for run in (_merge, _review, _tensors, _export)]
    for split in SPLITS:
        merge.add_argument(
            f"--{split}",
            required=True,
            help=f"the {split} document, or a folder of them",
        )

    *_, training, tuning = resumable = [
        add_job(run) for run in (_ingest, _analyse, _prepare, _train, _tune)
    ]
    for command in resumable:
        command.add_argument(
            "--force", action="store_true", help="don't reuse what earlier runs stored"
        )

    tuning.add_argument("--trials", type=int, default=300)
    for command, defaults in ((training, TrainingSettings()), (tuning, TRIAL_SETTINGS)):
        for name, default in vars(defaults).items():
            kind = (
                {"action": "store_true"}
                if default is False
                else {"type": int, "default": default}
            )
            command.add_argument(f"--{name.replace('_', '-')}", **kind)

    predict, update, render, validate = map(
        add_job, (_predict, _update, _render, _validate)
    )
    for command in (predict, update, render, validate):
        command.add_argument("--model", required=True)
        command.add_argument(
            "--image-size",
            type=int,
            default=DEFAULT_IMAGE_SIZE,
            help="a network's input size",
        )
        command.add_argument(
            "--batch-size",
            type=int,
            default=DEFAULT_BATCH_SIZE,
            help="pictures per model call",
        )
        command.add_argument(
            "--mirror", action="store_true", help="look at the mirrored pictures too"
        )
    for command in (predict, update, render):
        command.add_argument(
            "--pictures",
            required=True,
            help="a folder of pictures, or a packed file table",
        )
        command.add_argument("--confidence", type=float, default=DEFAULT_CONFIDENCE)
    render.add_argument(
        "--subfolder",
        default="",
        help="the folder within --pictures whose files are drawn",
    )

    evaluate = add_job(_evaluate)
    evaluate.add_argument(
        "--predictions", required=True, help="a folder of prediction files"
    )
    evaluate.add_argument("--iou", type=float, default=DEFAULT_IOU)
    return parser


def _read_settings(path: str) -> DatasetSettings:
    try:
        return DatasetSettings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(args.master), args).show(truncate=False)
