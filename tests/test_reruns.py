"""Rerunning a job with changed input or settings leaves no stale output and preserves unrelated data."""

import json
from dataclasses import replace

import pytest

from boxframe.evaluation.base import Evaluation
from boxframe.functions.geometry import ImageSize
from boxframe.jobs.box_files import export_prediction_records, export_prediction_text
from boxframe.jobs.evaluation import calibrate, validate
from boxframe.jobs.ingest import ingest_labels
from boxframe.jobs.training_set import prepare_training_folder
from boxframe.settings import DatasetSettings
from boxframe.sinks.tables import StoredTable
from tests.support import read_published_files, collect_sorted_rows, write_files
from tests.tiny_dataset import (
    make_annotation,
    make_exported_document,
    exported_object,
    prediction,
    table,
)

TENTH_SCALE_BOX = (0, 0, 128, 72)


def write_export(folder, **categories_by_name) -> DatasetSettings:
    documents = [
        make_exported_document(f"{name}.jpg", list(map(exported_object, categories)))
        for name, categories in categories_by_name.items()
    ]
    write_files(
        folder,
        {
            "train.json": json.dumps(documents),
            "val.json": "[]",
            "images/train/x": "",
            "images/val/x": "",
        },
    )
    return DatasetSettings(
        f"{folder}/train.json", f"{folder}/val.json", "images/train", "images/val"
    )


def test_changed_settings_invalidate_ingested_table(spark, tmp_path):
    settings = write_export(tmp_path, a=["car"])
    output_dir = f"{tmp_path}/out"
    resized_settings = replace(settings, frame=ImageSize(1920, 1080))
    swapped_settings = replace(
        resized_settings, train_label=settings.val_label, val_label=settings.train_label
    )
    actual = [
        collect_sorted_rows(
            ingest_labels(spark, run_settings, output_dir).accepted,
            "split",
            "img_width",
        )
        for run_settings in (settings, resized_settings, swapped_settings)
    ]
    assert actual == [[("train", 1280)], [("train", 1920)], [("val", 1920)]]


def test_label_file_is_removed_when_image_no_longer_has_boxes(spark, tmp_path):
    output_dir = tmp_path / "out"
    prepare_training_folder(
        spark, write_export(tmp_path, a=["bus"], b=["car"]), str(output_dir)
    )
    settings = write_export(tmp_path, a=[], b=["car"])
    ingest_labels(spark, settings, str(output_dir), force=True)
    with pytest.raises(ValueError, match="other classes"):
        prepare_training_folder(spark, settings, str(output_dir))
    label_lines_df = prepare_training_folder(
        spark, settings, str(output_dir), force=True
    )
    assert collect_sorted_rows(label_lines_df, "file_path") == [("labels/train/b.txt",)]
    assert read_published_files(spark, output_dir / "files") == {
        "labels/train/b.txt": b"0 0.05 0.05 0.1 0.1"
    }


def test_stale_label_files_in_dataset_root_fail_the_job(spark, tmp_path):
    settings = replace(write_export(tmp_path, b=["car"]), root=str(tmp_path))
    write_files(
        tmp_path,
        {
            "labels/train/a.txt": "0 .5 .5 .1 .1",
            "labels/train/b.txt": "old",
            "labels/val/notes.md": "",
        },
    )
    with pytest.raises(FileExistsError, match="1 outdated"):
        prepare_training_folder(spark, settings, f"{tmp_path}/out")
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/out/leftovers").read(), "file_path"
    ) == [("labels/train/a.txt",)]


def test_prediction_files_match_latest_export_per_run(spark, tmp_path):
    rows = [
        prediction(2, TENTH_SCALE_BOX, 0.25),
        prediction(1, TENTH_SCALE_BOX, 0.5, "a.JPG", "bus"),
        prediction(3, TENTH_SCALE_BOX, 0.2, "b.jpg"),
    ]
    predictions_df = table(
        spark, "predictions", [*rows, prediction(4, TENTH_SCALE_BOX, 0.3, run="second")]
    )
    export_prediction_text(predictions_df, str(tmp_path), min_confidence=0.1)
    export_prediction_text(predictions_df.where("run_name = 'first'"), str(tmp_path))
    assert read_published_files(spark, tmp_path, "first") == {
        "labels/a.txt": b"0 0.05 0.05 0.1 0.1 0.5\n1 0.05 0.05 0.1 0.1 0.25\n"
    }
    assert list(read_published_files(spark, tmp_path, "second")) == ["labels/a.txt"]
    export_prediction_text(predictions_df, str(tmp_path), min_confidence=0.4)
    assert read_published_files(spark, tmp_path, "second") == {}


@pytest.mark.parametrize(
    "job, folder, file_format",
    [
        (
            lambda predictions_df, _, output_dir: export_prediction_records(
                predictions_df, output_dir
            ),
            "",
            "json",
        ),
        (validate, "/metrics", "parquet"),
        (
            lambda predictions_df, ground_truth_df, output_dir: calibrate(
                Evaluation(predictions_df, ground_truth_df), output_dir
            ),
            "",
            "parquet",
        ),
    ],
    ids=["records", "validation", "calibration"],
)
def test_overwriting_one_run_preserves_other_runs(
    spark, tmp_path, job, folder, file_format
):
    def run_and_collect(output_dir, *batches):
        for rows in batches:
            job(
                table(spark, "predictions", rows),
                table(spark, "annotations", [make_annotation(1, TENTH_SCALE_BOX)]),
                output_dir,
            )
        return collect_sorted_rows(
            StoredTable(spark, output_dir + folder, file_format).read()
        )

    true_positive = prediction(1, TENTH_SCALE_BOX)
    false_positive = prediction(1, (500, 0, 600, 9), 0.5)
    other_run_row = prediction(2, TENTH_SCALE_BOX, run="second")
    assert run_and_collect(
        f"{tmp_path}/twice", [true_positive, other_run_row], [false_positive]
    ) == run_and_collect(f"{tmp_path}/once", [false_positive, other_run_row])
