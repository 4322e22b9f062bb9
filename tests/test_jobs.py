"""Tests for batch job outputs and rerun behaviour."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from boxframe.jobs.analysis import analyse_dataset
from boxframe.jobs.box_files import ingest_prediction_folder
from boxframe.jobs.coco import export_coco, profile_coco
from boxframe.jobs.evaluation import score_against_label_folder, validate
from boxframe.jobs.ingest import (
    ingest_labels,
    upsert_annotations,
    assign_annotation_ids,
)
from boxframe.jobs.pictures import audit_training_folder, add_image_sizes
from boxframe.jobs.training_set import (
    export_labels,
    store_training_samples,
    write_manifest,
)
from boxframe.plans.road_dataset import IMAGE_FOLDERS
from boxframe.settings import DatasetSettings
from boxframe.sinks.tables import ValidatedTable, StoredTable, VersionedFolder
from boxframe.sources.folders import list_files, read_text_files
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    collect_sorted_rows,
    write_files,
)
from tests.tiny_dataset import (
    NOON,
    make_annotation,
    class_names,
    document,
    make_exported_document,
    exported_object,
    make_solid_png,
    prediction,
    table,
)

TENTH_SCALE_BOX = (0, 0, 128, 72)
LABELS_PATH = "data/roadset/labels/key_labels"


def test_ingest_partitions_by_split_and_reuses_complete_table(spark, tmp_path):
    def make_export_json(*categories):
        return json.dumps(
            [
                make_exported_document(
                    "a.jpg", [exported_object(category) for category in categories]
                )
            ]
        )

    # The second train file is deliberately malformed.
    write_files(
        tmp_path,
        {
            "train/1.json": make_export_json("car", "bus"),
            "train/2.json": "[{",
            "val.json": make_export_json("rider"),
        },
    )
    settings = DatasetSettings(
        f"{tmp_path}/train", f"{tmp_path}/val.json", "images/train", "images/val"
    )
    output_path = str(tmp_path / "out")
    accepted, quarantined = ingest_labels(spark, settings, output_path)
    assert collect_sorted_rows(
        assign_annotation_ids(accepted), "annotation_id", "category", "image_path"
    ) == [
        (1, "car", "images/train"),
        (2, "bus", "images/train"),
        (3, "rider", "images/val"),
    ]
    assert collect_sorted_rows(quarantined, "file_path", "reason") == [
        ("train/2.json", "file_not_a_json_array")
    ]
    assert list(tmp_path.glob("out/annotations/*/status=accepted/split=val/*.parquet"))

    write_files(tmp_path, {"val.json": "[]"})
    assert ingest_labels(spark, settings, output_path).accepted.count() == 3
    assert ingest_labels(spark, settings, output_path, force=True).accepted.count() == 2
    for invalid_settings in (
        replace(settings, val_label=f"{tmp_path}/absent.json"),
        replace(settings, root=str(tmp_path)),
    ):
        with pytest.raises(FileNotFoundError):
            ingest_labels(spark, invalid_settings, output_path, force=True)


def test_upsert_updates_inserts_and_deletes_images_idempotently(spark, tmp_path):
    image_ids = ["kept", "replaced", "replaced", "deleted"]
    annotations = table(
        spark,
        "annotations",
        [
            make_annotation(n, TENTH_SCALE_BOX, image_id)
            for n, image_id in enumerate(image_ids)
        ],
    )
    changes = [
        document(1, "replaced", ["bus"], hours=5),
        document(2, "replaced", ["car"]),
        document(3, "deleted", []),
    ]
    documents = table(spark, "label_docs", [*changes, document(4, "new", None)])
    for _ in range(2):
        merged = upsert_annotations(annotations, documents, str(tmp_path))
        assert collect_sorted_rows(
            merged, "image_id", "annotation_id", "doc_id", "category"
        ) == [
            ("kept", 0, None, "car"),
            ("new", None, 4, None),
            ("replaced", None, 1, "bus"),
        ]


def test_label_export_skips_existing_files_unless_forced(spark, tmp_path):
    rows = [
        make_annotation(9_000, TENTH_SCALE_BOX, "a.jpg", "bus", "train"),
        make_annotation(1, (0, 0, 256, 144), "a.jpg", "car", "val"),
        make_annotation(2, TENTH_SCALE_BOX, "old.jpg", "car", "train"),
        make_annotation(3, TENTH_SCALE_BOX, "unmapped.jpg", "rider", "val"),
    ]
    annotations = table(spark, "annotations", rows)
    existing_files = {f"{LABELS_PATH}/train/old.txt": b"stale"}
    expected_files = {
        **existing_files,
        f"{LABELS_PATH}/val/a.txt": b"1 0.1 0.1 0.2 0.2\n0 0.05 0.05 0.1 0.1",
    }
    root = str(write_files(tmp_path, existing_files))

    def run_export(**options):
        return [
            row[2:]
            for row in collect_sorted_rows(
                export_labels(annotations, root, **options).report
            )
        ]

    assert (
        run_export() == [("written", 2), ("kept", 0), ("no_lines", 0)]
        and read_files_recursively(tmp_path) == expected_files
    )
    assert (
        run_export() == [("kept", 0), ("kept", 0), ("no_lines", 0)]
        and read_files_recursively(tmp_path) == expected_files
    )
    assert run_export(force=True) == [("written", 2), ("written", 1), ("no_lines", 0)]
    assert read_files_recursively(tmp_path) == {
        **expected_files,
        f"{LABELS_PATH}/train/old.txt": b"1 0.05 0.05 0.1 0.1",
    }


def test_existing_manifest_is_preserved_unless_forced(spark, tmp_path):
    def write_and_get_class_names(category, **options):
        rows = [
            make_annotation(1, TENTH_SCALE_BOX, category=category, split="train"),
            make_annotation(2, TENTH_SCALE_BOX),
        ]
        return write_manifest(
            table(spark, "annotations", rows), str(tmp_path), **options
        ).names

    assert [
        write_and_get_class_names("truck "),
        write_and_get_class_names("no"),
        write_and_get_class_names("no", force=True),
    ] == [["truck "], ["truck "], ["no"]]


def test_invalid_training_samples_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        make_annotation(1, TENTH_SCALE_BOX, split="train"),
        make_annotation(2, TENTH_SCALE_BOX),
        make_annotation(3, TENTH_SCALE_BOX, category="bus"),
    ]
    annotations = table(
        spark, "annotations", [*rows, make_annotation(4, (0, 0, None, 1))]
    )
    samples, quarantined = store_training_samples(annotations, str(tmp_path), "val")
    assert collect_sorted_rows(samples, "annotation_id", "bbox", "label") == [
        (2, TENTH_SCALE_BOX, 0)
    ]
    assert collect_sorted_rows(quarantined, "annotation_id", "reason") == [
        (3, "no_class_id"),
        (4, "no_box"),
    ]


def test_coco_documents_are_valid_self_contained_and_replaced_on_rerun(spark, tmp_path):
    rows = [
        make_annotation(5_000 * n, TENTH_SCALE_BOX, f'"{n % 7}"\n.jpg')
        for n in range(20)
    ]
    annotations = table(
        spark,
        "annotations",
        [*rows, make_annotation(1, TENTH_SCALE_BOX, "bare.jpg", "tram", "train")],
    )

    def export_and_read(rows_per_document):
        export_coco(annotations, class_names(spark), str(tmp_path), rows_per_document)
        (folder,) = VersionedFolder(spark, f"{tmp_path}/documents").locations()
        return [
            json.loads(text)
            for text in read_files_recursively(
                Path(folder.removeprefix("file:"))
            ).values()
        ]

    documents = export_and_read(rows_per_document=5)
    assert len(documents) > 2
    assert (
        sum(len(d["images"]) for d in documents) == 8
        and sum(len(d["annotations"]) for d in documents) == 20
    )
    for coco in documents:
        assert coco["categories"][1] == {"id": 1, "name": "car"}
        assert {annotation["image_id"] for annotation in coco["annotations"]} <= {
            image["id"] for image in coco["images"]
        }
    assert len(export_and_read(rows_per_document=100)) == 2
    excluded = StoredTable(spark, f"{tmp_path}/left_out").read()
    assert collect_sorted_rows(excluded, "annotation_id", "reason") == [
        (1, "class_not_listed")
    ]


def test_malformed_prediction_line_is_quarantined_or_raises_in_strict_mode(
    spark, tmp_path
):
    # The second line is deliberately malformed.
    files = read_text_files(
        spark, str(write_files(tmp_path / "in", {"a.txt": "1 .5 .5 .1 .2 .9\n1 0,5\n"}))
    )
    accepted, quarantined = ingest_prediction_folder(
        files, class_names(spark), f"{tmp_path}/lenient"
    )
    assert collect_sorted_rows(
        accepted, "image_id", "category", "bbox_x1", "bbox_y2"
    ) == [("a.jpg", "car", 576, 432)]
    assert collect_sorted_rows(quarantined, "file_name", "line_no", "line") == [
        ("a.txt", 1, "1 0,5")
    ]
    with pytest.raises(PySparkException, match="Bad line 1 in a.txt: 1 0,5"):
        ingest_prediction_folder(
            files, class_names(spark), f"{tmp_path}/strict", strict=True
        )
    assert not ValidatedTable(spark, f"{tmp_path}/strict").exists()


def test_folder_evaluation_writes_all_outcomes(spark, tmp_path):
    dataset_files = {
        "images/val/a.png": "",
        "images/val/bare.jpg": "",
        "labels/val/a.txt": "1 .5 .5 .2 .2\n0 .1 .1 .1 .1",
    }
    prediction_files = {
        "a.txt": "1 .5 .5 .2 .2 .3\n1 .5 .5 .2 .2 .9\n8 .5 .5 .2 .2 .9",
        "orphan.txt": "1 .5 .5 .2 .2 .9",
    }
    root = str(write_files(tmp_path / "set", dataset_files))
    output_path = f"{tmp_path}/out"
    predictions = read_text_files(
        spark, str(write_files(tmp_path / "run", prediction_files))
    )
    labels = read_text_files(spark, root, "labels/val")
    results = score_against_label_folder(
        list_files(spark, root, "images/val"),
        labels,
        predictions,
        class_names(spark),
        "images/val",
        output_path,
    )
    assert collect_sorted_rows(
        results["outcomes"], "source", "line_no", "outcome", "matched_line"
    ) == [
        ("prediction", 0, "fp", None),
        ("prediction", 1, "tp", 0),
        ("truth", 0, "tp", 1),
        ("truth", 1, "fn", None),
    ]
    assert collect_sorted_rows(results["image_counts"]) == [
        ("a", 1, 1, 1),
        ("bare", 0, 0, 0),
    ]
    quarantined = ValidatedTable(spark, f"{output_path}/lines").read().quarantined
    assert collect_sorted_rows(quarantined, "line_no", "reason") == [
        (2, "unknown_class")
    ]


def test_validation_writes_results_per_run_and_threshold(spark, tmp_path):
    ground_truth = table(
        spark,
        "annotations",
        [make_annotation(1, (0, 0, 10, 10)), make_annotation(2, (50, 0, 60, 10))],
    )
    rows = [
        prediction(1, (20, 0, 30, 10), 0.9),
        prediction(2, (0, 0, 10, 7), 0.8),
        prediction(3, TENTH_SCALE_BOX, run="blind"),
    ]
    metrics = validate(
        table(spark, "predictions", rows), ground_truth, str(tmp_path)
    ).where("kind = 'all'")
    # One true positive at rank 2: precision is 1/2 at the 51 recall levels up to 1/2, for five of ten IoU thresholds.
    ap = 0.5 * 51 / 101
    assert_same_rows(
        metrics.drop("kind", "category"),
        [("blind", 2, 0.0, 0.0, 0.0), ("first", 2, ap, 0.0, ap / 2)],
    )
    assert StoredTable(spark, f"{tmp_path}/average_precision").read().count() == 20
    assert {path.name for path in tmp_path.glob("metrics/*/run_name=*")} == {
        "run_name=blind",
        "run_name=first",
    }


def test_audit_reports_missing_and_invalid_files(spark, tmp_path):
    annotations = table(
        spark,
        "annotations",
        [
            make_annotation(n, TENTH_SCALE_BOX, f"{name}.jpg")
            for n, name in enumerate("abc")
        ],
    )
    # The third image and the label line are deliberately malformed.
    contents = {
        "a.jpg": make_solid_png(4, 2),
        "b.jpg": make_solid_png(4, 2),
        "c.jpg": b"<html>",
    }
    images = table(
        spark,
        "image_files",
        [(f"{IMAGE_FOLDERS['val']}/{n}", NOON, c) for n, c in contents.items()],
    )
    labels = table(spark, "label_files", [(f"{LABELS_PATH}/val/a.txt", NOON, "car")])
    audit_training_folder(
        annotations, images, labels, class_names(spark), str(tmp_path)
    )
    add_image_sizes(annotations, images, str(tmp_path))
    problems = collect_sorted_rows(StoredTable(spark, f"{tmp_path}/problems").read())
    assert problems == [
        ("a.jpg", 0, "bad_line"),
        ("b.jpg", None, "label_missing"),
        ("c.jpg", None, "image_missing"),
    ]
    assert collect_sorted_rows(StoredTable(spark, f"{tmp_path}/unreadable").read()) == [
        (f"{IMAGE_FOLDERS['val']}/c.jpg", 6)
    ]


def test_analysis_writes_cooccurrence_occlusion_and_unlabelled_images(spark, tmp_path):
    def make_object(category, occluded):
        return exported_object(category) | {
            "attributes": {"occluded": occluded, "truncated": False}
        }

    rainy_document = make_exported_document("b.jpg", [make_object("car", False)]) | {
        "attributes": {"weather": "rainy"}
    }
    train_documents = [
        make_exported_document(
            "a.jpg", [make_object("car", True)] * 3 + [make_object("bus", True)]
        ),
        rainy_document,
        make_exported_document("z.jpg", None),
    ]
    write_files(
        tmp_path,
        {
            "train.json": json.dumps(train_documents),
            "val.json": json.dumps([make_exported_document("c.jpg", None)]),
        },
    )
    analyse_dataset(
        spark,
        DatasetSettings(f"{tmp_path}/train.json", f"{tmp_path}/val.json", "t", "v"),
        str(tmp_path),
    )

    def read_report(name):
        return StoredTable(spark, f"{tmp_path}/report/{name}").read()

    by_weather = read_report("cooccurrence").where("col2 = 'weather'")
    assert collect_sorted_rows(
        by_weather, "value1", "value2", "n", "row_percentage", "overall_percentage"
    ) == [
        ("bus", "clear", 1, 100, 20),
        ("bus", "rainy", 0, 0, 0),
        ("car", "clear", 3, 75, 60),
        ("car", "rainy", 1, 25, 20),
    ]
    occlusion = collect_sorted_rows(
        read_report("occlusion"), "category", "occluded", "n", "percentage"
    )
    assert occlusion == [
        ("bus", True, 1, 100),
        ("car", False, 1, 25),
        ("car", True, 3, 75),
    ]
    assert collect_sorted_rows(
        read_report("unlabelled_images"), "position", "image_id", "n_unlabelled"
    ) == [(1, "z.jpg", 2), (2, "c.jpg", 2)]


def test_coco_profile_writes_four_summary_tables(spark, tmp_path):
    boxes = [
        (1, [0, 0, 10, 10]),
        (1, [0, 0, 20, 10]),
        (1, [100, 50, 30, 20]),
        (2, [600, 300, 4, 4]),
    ]
    coco = {
        "images": [
            {"id": n, "file_name": f"{n}.jpg", "width": 1280, "height": 720}
            for n in (1, 2)
        ],
        "annotations": [
            {"id": n, "image_id": 1, "category_id": category_id, "bbox": box}
            for n, (category_id, box) in enumerate(boxes)
        ],
        "categories": [{"id": 1, "name": "car"}, {"id": 2, "name": "bus"}],
    }
    profile_coco(
        table(spark, "coco_files", [("a.json", "val", json.dumps(coco))]), str(tmp_path)
    )

    def read_rows(name, *columns):
        return collect_sorted_rows(
            StoredTable(spark, f"{tmp_path}/{name}").read(), *columns
        )

    assert read_rows("class_frequency", "category", "n", "percentage") == [
        ("bus", 1, 25),
        ("car", 3, 75),
    ]
    assert read_rows("boxes_per_image") == [("val", 0, 1, 0.5), ("val", 4, 1, 1)]
    assert read_rows("box_area", "category", "mean_area", "p50", "max_area") == [
        ("bus", 16, 16, 16),
        ("car", 300, 200, 600),
    ]
    assert read_rows("center_heatmap", "category", "cell_x", "cell_y", "n") == [
        ("bus", 15, 7, 1),
        ("car", 0, 0, 2),
        ("car", 2, 1, 1),
    ]
