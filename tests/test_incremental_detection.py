"""Tests for incremental detection on a growing image collection. All images are synthetic."""

import uuid
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boxframe.detector import incremental
from boxframe.detector.incremental import DetectionStore
from boxframe.detector.inference import detect_objects, read_detections_by_file
from boxframe.plans.pictures import predict_images, predict_newest_pictures
from tests.support import (
    read_published_files,
    collect_sorted_rows,
    count_scanned_rows,
    write_files,
)
from tests.tiny_dataset import NOON, class_names, make_solid_png, table


@pytest.fixture
def log(tmp_path) -> Path:
    (tmp_path / "log").mkdir()
    return tmp_path / "log"


@pytest.fixture
def found(spark, tmp_path, log) -> DetectionStore:
    """Create a store whose detector logs each image's grey level and returns a box of that width, or none if black."""

    def detector(pixels):
        grey_level = int(pixels.flat[0])
        (log / f"{grey_level} {uuid.uuid4()}").touch()
        return [(1, 0, 0, grey_level, 5, 0.5)] if grey_level else []

    return DetectionStore(f"{tmp_path}/found", detector, "first", class_names(spark))


def read_logged_grey_levels(log: Path) -> list[int]:
    return sorted(int(path.name.split()[0]) for path in log.iterdir())


def make_uploads_df(spark, **files: tuple):
    """Build an image DataFrame from name=(hour offset, grey level) pairs. A grey level of None gives an empty file."""
    rows = [
        (
            name,
            None if hour_offset is None else NOON + timedelta(hours=hour_offset),
            b"" if grey_level is None else make_solid_png(8, 6, grey_level),
        )
        for name, (hour_offset, grey_level) in files.items()
    ]
    return table(spark, "image_files", rows)


def test_refresh_processes_only_new_modified_and_null_timestamp_files(
    spark, found, log, either_plan
):
    unchanged_files = {
        "same": (0, 1),
        "black": (0, 0),
        "empty": (1, None),
        "undated": (None, 2),
    }
    assert (
        found.refresh_from_table(
            make_uploads_df(
                spark, **unchanged_files, gone=(1, 3), newer=(1, 4), older=(1, 5)
            )
        )
        == 7
    )
    assert (
        found.refresh_from_table(
            make_uploads_df(
                spark, **unchanged_files, newer=(9, 6), older=(0, 7), late=(-500, 8)
            )
        )
        == 4
    )
    assert read_logged_grey_levels(log) == [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert collect_sorted_rows(
        found.by_file().where("status = 'ok'"), "file_path", "bbox_x2"
    ) == sorted({"same": 1, "undated": 2, "newer": 6, "older": 7, "late": 8}.items())
    files_without_detections = collect_sorted_rows(
        found.by_file().where("status != 'ok'"), "file_path", "status"
    )
    assert files_without_detections == [
        ("black", "no_detections"),
        ("empty", "unreadable"),
    ]


def test_model_change_triggers_full_refresh_and_failed_refresh_leaves_store_unchanged(
    spark, found, log
):
    images_df = make_uploads_df(spark, a=(0, 1))
    assert [
        found.refresh_from_table(df)
        for df in (make_uploads_df(spark), images_df, images_df)
    ] == [0, 1, 0]
    with pytest.raises(Exception, match="ZeroDivisionError"):
        replace(
            found, detector=lambda pixels: 1 / 0, model_id="broken"
        ).refresh_from_table(images_df)
    assert collect_sorted_rows(found.by_file(), "status") == [
        ("ok",)
    ] and read_logged_grey_levels(log) == [1]
    assert replace(found, min_confidence=0.9).refresh_from_table(images_df) == 1
    assert collect_sorted_rows(found.by_file(), "status") == [("no_detections",)]


def test_content_of_earlier_uploads_is_not_scanned(spark, tmp_path):
    for day in range(3):
        uploads_df = make_uploads_df(
            spark, **{f"{day}/{i}": (24 * day + i, i) for i in range(10)}
        )
        pq.write_table(uploads_df.toArrow(), tmp_path / f"{day}.parquet")
    images_df = spark.read.parquet(str(tmp_path))
    pending_df = spark.createDataFrame(
        images_df.where("file_path LIKE '2/%'").drop("content").toArrow()
    )
    assert (
        count_scanned_rows(incremental._read_pending_files(images_df, pending_df)) == 10
    )


def test_incremental_folder_refresh_publishes_same_output_as_full_run(
    spark, found, log, tmp_path
):
    folder = write_files(
        tmp_path / "tree",
        {
            "a.png": make_solid_png(8, 6, 1),
            "x/b.png": make_solid_png(8, 6, 2),
            "x/c": b"",
        },
    )
    assert found.refresh_from_folder(str(folder)) == 3
    write_files(
        folder,
        {"x/b.png": make_solid_png(80, 60, 3), "x/y/d.png": make_solid_png(8, 6, 4)},
    )
    assert found.refresh_from_folder(f"{folder}/") == 2 and read_logged_grey_levels(
        log
    ) == [1, 2, 3, 4]
    with pytest.raises(FileNotFoundError):
        found.refresh_from_folder(f"{folder}/absent")

    found.publish(f"{tmp_path}/steps")
    files = [
        (str(path.relative_to(folder)), NOON, path.read_bytes())
        for path in folder.rglob("*")
        if path.is_file()
    ]
    detect_objects(
        table(spark, "image_files", files),
        found.detector,
        found.class_names,
        f"{tmp_path}/whole",
    )
    incremental_rows, full_run_rows = (
        collect_sorted_rows(read_detections_by_file(spark, f"{tmp_path}/{name}"))
        for name in ("steps", "whole")
    )
    assert incremental_rows == full_run_rows and len(full_run_rows) == 4
    assert read_published_files(
        spark, tmp_path / "steps/labels"
    ) == read_published_files(spark, tmp_path / "whole/labels")


def test_incremental_prediction_query_matches_full_run(spark, data_root):
    pytest.importorskip("onnxruntime")
    incremental_rows = collect_sorted_rows(
        predict_newest_pictures(spark, str(data_root / "sf0.001"))
    )
    assert (
        incremental_rows
        == collect_sorted_rows(predict_images(spark, str(data_root / "sf0.001")))
        and len(incremental_rows) > 100
    )
