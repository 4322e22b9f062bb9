"""End-to-end CLI tests, from raw labels and synthetic images on disk to evaluation metrics."""

import json
import shutil

import pytest

from boxframe.cli import main
from boxframe.functions.picture_bytes import encode_png
from boxframe.jobs.coco_merge import load_merged_coco
from boxframe.jobs.tensors import TrainingTensors
from boxframe.sinks.packed_files import PackedFiles
from boxframe.sinks.tables import StoredTable
from tests.support import read_published_files, collect_sorted_rows, write_files
from tests.tiny_dataset import (
    CLASSES,
    make_exported_document,
    exported_object,
    make_solid_png,
    scene,
)


def test_end_to_end_from_raw_labels_to_metrics(spark, tmp_path):
    for split, seeds in (("train", range(30)), ("val", range(30, 36))):
        documents = []
        for seed in seeds:
            pixels, objects = scene(seed)
            write_files(tmp_path, {f"images/{split}/_{seed}.jpg": encode_png(pixels)})
            labels = [
                exported_object(CLASSES[class_id], box) for class_id, *box in objects
            ]
            documents.append(make_exported_document(f"_{seed}.jpg", labels))
        write_files(tmp_path, {f"{split}.json": json.dumps(documents)})
    config = {
        "root": str(tmp_path),
        "train_label": f"{tmp_path}/train.json",
        "val_label": f"{tmp_path}/val.json",
        "train_images": "images/train",
        "val_images": "images/val",
        "img_width": 96,
        "img_height": 54,
    }
    write_files(
        tmp_path,
        {
            "data.yaml": "".join(
                f"{key}: {json.dumps(value)}\n" for key, value in config.items()
            )
        },
    )
    output = tmp_path / "out"
    common_args = ["--config", f"{tmp_path}/data.yaml", "--output", str(output)]

    main(["analyse", *common_args])
    main(["prepare", *common_args])
    main(
        [
            "train",
            *common_args,
            "--epochs",
            "6",
            "--image-size",
            "96",
            "--batch-size",
            "4",
            "--shards",
            "2",
        ]
    )
    model_args = ["--model", f"{output}/training/best.json"]
    for command in ("review", "tensors", "export"):
        main([command, *common_args])
    main(
        [
            "validate",
            *common_args,
            "--model",
            f"{output}/export/detector.onnx",
            "--batch-size",
            "4",
        ]
    )
    coco_dir = write_files(
        tmp_path / "coco", {"a.json": '{"images": [{"id": 7, "file_name": "a.jpg"}]}'}
    )
    main(
        ["merge", *common_args, "--train", str(coco_dir), "--val", f"{coco_dir}/a.json"]
    )
    for command in ("predict", "update", "render"):
        main(
            [command, *common_args, *model_args, "--pictures", f"{tmp_path}/images/val"]
        )
    main(["evaluate", *common_args, "--predictions", f"{output}/predictions/labels"])

    summary = StoredTable(spark, f"{output}/report/category_summary").read()
    assert collect_sorted_rows(summary, "category") == [(c,) for c in CLASSES]
    assert len(list((tmp_path / "labels" / "train").iterdir())) == 30
    metrics = StoredTable(spark, f"{output}/evaluation/metrics").read()
    assert collect_sorted_rows(metrics.where("f1 > 0.9"), "category") == [
        (c,) for c in CLASSES
    ]
    assert (
        StoredTable(spark, f"{output}/validation/metrics")
        .read()
        .where("kind = 'all'")
        .first()
        .ap50
        > 0.9
    )
    assert len(read_published_files(spark, output / "rendered/pictures")) == 6
    assert len(read_published_files(spark, output / "review/pictures")) == 36
    shapes = [
        batch.pixels.shape
        for batch in TrainingTensors(spark, f"{output}/tensors").loader("val")
    ]
    assert shapes == [(16, 3, 54, 96), (2, 3, 54, 96)]
    assert collect_sorted_rows(
        load_merged_coco(spark, f"{output}/coco"), "split", "coco_image_id"
    ) == [("train", 1), ("val", 1)]


def test_folders_and_archives_are_packed_and_catalogued(spark, tmp_path):
    folder = str(write_files(tmp_path / "tree", {"x/a.png": make_solid_png(3, 2)}))
    archive = shutil.make_archive(folder, "zip", folder)
    main(["unpack", "--bundle", "pictures", archive, "--output", f"{tmp_path}/unpack"])
    for command in ("pack", "catalog"):
        main([command, "--folder", folder, "--output", f"{tmp_path}/{command}"])
    for name in ("unpack", "pack"):
        assert PackedFiles(spark, f"{tmp_path}/{name}").find(
            ["a.png"]
        ).first().content == make_solid_png(3, 2)
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/catalog").read(), "file_path", "width"
    ) == [("x/a.png", 3)]


def test_query_result_is_written_to_output_table(spark, data_root, tmp_path, capsys):
    main(
        [
            "query",
            "split_sizes",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert "n_batches" in capsys.readouterr().out
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read(), "split") == [
        ("train",),
        ("val",),
    ]


def test_missing_config_keys_are_reported_before_spark_starts(tmp_path, capsys):
    write_files(tmp_path, {"data.yaml": 'train_label: "t.json"\n'})
    with pytest.raises(SystemExit):
        main(["ingest", "--config", f"{tmp_path}/data.yaml", "--output", str(tmp_path)])
    assert "val_label, train_images, val_images" in capsys.readouterr().err
