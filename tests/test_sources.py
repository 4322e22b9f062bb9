"""Tests for file readers and parser rejection rules. All malformed input is synthetic."""

import json

import pytest

from boxframe.frames import create_local_dataframe
from boxframe.functions.geometry import ImageSize
from boxframe.limits import JSON_PART_BYTES
from boxframe.operators.documents import flatten_documents
from boxframe.settings import DatasetSettings
from boxframe.sources.box_files import LABEL_LINE, PREDICTION_LINE, parse_lines
from boxframe.sources.coco import parse_coco_documents
from boxframe.sources.folders import read_text_files
from boxframe.sources.json_arrays import read_json_arrays
from boxframe.sources.label_json import parse_label_exports
from boxframe.sources.tables import read_table
from tests.support import collect_sorted_rows, settings, write_files
from tests.tiny_dataset import (
    SCHEMAS,
    document,
    make_exported_document,
    exported_object,
    table,
)


def make_file_bodies_df(spark, *bodies):
    rows = [(str(i), 0, "val", body) for i, body in enumerate(bodies)]
    return create_local_dataframe(
        spark, rows, "file_path STRING, first_item INT, split STRING, body STRING"
    )


def test_reads_all_files_regardless_of_name(spark, tmp_path):
    files = {
        "_DSC1.txt": "a",
        ".hidden": "b",
        "x/y/é: [1], *.txt": "c\r\n",
        "x/empty.txt": "",
        "z.gz": "d",
    }
    write_files(tmp_path, files)
    assert dict(read_text_files(spark, str(tmp_path)).collect()) == files
    assert set(dict(read_text_files(spark, str(tmp_path), "x").collect())) == {
        "x/y/é: [1], *.txt",
        "x/empty.txt",
    }
    assert read_text_files(spark, str(tmp_path / "z.gz")).collect() == [("z.gz", "d")]
    with pytest.raises(FileNotFoundError):
        read_text_files(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("name", SCHEMAS)
def test_parquet_footer_schema_matches_inferred_schema(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    assert (
        read_table(spark, str(data_dir), name).schema
        == spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    )


def test_flatten_keeps_null_labels_and_drops_empty_arrays(spark):
    rows = [
        document(1, "a", ["car", "bus"]),
        document(2, "b", None),
        document(3, "c", []),
    ]
    flat_df = flatten_documents(table(spark, "label_docs", rows))
    assert collect_sorted_rows(flat_df, "image_id", "object_no", "category") == [
        ("a", 0, "car"),
        ("a", 1, "bus"),
        ("b", None, None),
    ]


def test_label_export_parser_reports_rejection_reasons(spark):
    objects = [
        exported_object(None),
        {**exported_object(), "attributes": None},
        exported_object(box=(1, 2, 3)),
    ]
    documents = [
        make_exported_document("a.jpg", [*objects, exported_object()]),
        make_exported_document(None, [exported_object()] * 2),
        {"name": "b.jpg", "attributes": {}, "labels": []},
        {"name": "c.jpg", "timestamp": 1},
        {**make_exported_document("d.jpg", None), "timestamp": "noon"},
        7,
    ]
    parsed_df = parse_label_exports(
        make_file_bodies_df(
            spark, json.dumps(documents), json.dumps(documents[0]), "[]"
        )
    )
    assert collect_sorted_rows(
        parsed_df, "file_path", "doc_no", "object_no", "reason"
    ) == [
        ("0", 0, 0, "object_without_category"),
        ("0", 0, 1, "object_without_attributes"),
        ("0", 0, 2, "object_without_box"),
        ("0", 0, 3, None),
        ("0", 1, None, "document_without_name"),
        ("0", 2, None, "document_without_timestamp"),
        ("0", 3, None, "document_without_attributes"),
        ("0", 4, None, "document_malformed"),
        ("0", 5, None, "document_malformed"),
        ("1", None, None, "file_not_a_json_array"),
    ]


@pytest.mark.parametrize("part_bytes", [7, 100])
def test_splits_json_arrays_at_item_boundaries_and_rejects_malformed_files(
    spark, tmp_path, part_bytes
):
    items = [
        {"n": n, "text": text, "inner": [[n], {}]}
        for n in range(8)
        for text in ('"},{"', "\\" * n, "é],[")
    ]
    text = json.dumps(items, ensure_ascii=False)
    valid_files = {
        "compact": text,
        "indented": json.dumps(items, indent=1),
        "single": json.dumps([items]),
        "short": "[1]",
    }
    malformed_bodies = [
        text[:-1],
        text[:-1] + ",]",
        text + "[]",
        text.replace("7", "7x", 1),
        json.dumps({"a": 1, "b": items}),
    ]
    write_files(
        tmp_path,
        {
            **valid_files,
            **{f"broken{i}": body for i, body in enumerate(malformed_bodies)},
        },
    )
    with settings(spark, {JSON_PART_BYTES.setting: part_bytes}):
        chunks = read_json_arrays(spark, str(tmp_path)).collect()

    assert sum(chunk.file_path == "compact" for chunk in chunks) > 8
    assert [chunk.body for chunk in chunks if chunk.file_path not in valid_files] == [
        ""
    ] * len(malformed_bodies)
    for name, body in valid_files.items():
        file_chunks = [chunk for chunk in chunks if chunk.file_path == name]
        indexed_items = [
            entry
            for chunk in file_chunks
            for entry in enumerate(json.loads(chunk.body), chunk.first_item)
        ]
        assert sorted(indexed_items, key=lambda entry: entry[0]) == list(
            enumerate(json.loads(body))
        )


def test_duplicate_coco_ids_keep_first_occurrence_and_null_ids_never_match(spark):
    box = [1, 2, 3, 4]
    coco = {
        "images": [
            {"id": 1, "file_name": "z"},
            {"id": 1, "file_name": "a", "width": 5},
            {"file_name": "n"},
        ],
        "categories": [
            {"name": "no id"},
            {"id": 0, "name": "first"},
            {"id": 0, "name": "again"},
        ],
        "annotations": [
            {"image_id": 1, "category_id": 0, "bbox": box},
            {"image_id": 1, "bbox": box},
            {"bbox": box},
            {"image_id": 1, "bbox": [*box, 5]},
            {"image_id": "one", "bbox": box},
        ],
    }
    entries_df = parse_coco_documents(
        make_file_bodies_df(spark, json.dumps(coco))
    ).where("kind = 'entry'")
    assert collect_sorted_rows(
        entries_df.where("reason IS NULL"),
        "entry_no",
        "image_id",
        "img_width",
        "listed_name",
    ) == [
        (0, "z", None, "first"),
        (1, "z", None, None),
    ]
    assert collect_sorted_rows(
        entries_df.dropna(subset="reason"), "entry_no", "reason"
    ) == [
        (2, "entry_of_unlisted_image"),
        (3, "entry_without_four_numbers"),
        (4, "entry_of_unlisted_image"),
    ]


def test_parses_valid_label_lines_and_flags_invalid_lines(spark):
    valid = ["2 .5 5. 1e-05 +1E2", " \t-1\t0  0 0 0 "]
    invalid = [
        "2.0 0 0 0 0",
        "2 0 0 0",
        "2 0 0 0 0 0",
        "",
        "2 nan 0 0 0",
        "2 0,5 0 0 0",
        "2 1e999 0 0 0",
        "2 1d 0 0 0",
    ]
    rows = (
        parse_lines(
            make_file_bodies_df(spark, "\r\n".join(valid + invalid) + "\n"), LABEL_LINE
        )
        .sort("line_no")
        .collect()
    )
    assert [(row.line, row.reason) for row in rows] == [
        (line, None) for line in valid
    ] + [(line, "bad_line") for line in invalid]
    assert (rows[0].cx, rows[0].cy, rows[0].w, rows[0].h, rows[1].category_id) == (
        0.5,
        5,
        1e-05,
        100,
        -1,
    )


def test_predicted_class_id_is_truncated_toward_zero(spark):
    lines_df = parse_lines(
        make_file_bodies_df(spark, "2.9 0 0 0 0 1\n-0.9 0 0 0 0 1\n1e1 0 0 0 0 1"),
        PREDICTION_LINE,
    )
    assert collect_sorted_rows(lines_df, "line_no", "category_id") == [
        (0, 2),
        (1, 0),
        (2, 10),
    ]


def test_final_newline_adds_no_row_and_blank_lines_are_kept(spark):
    counts_df = (
        parse_lines(
            make_file_bodies_df(spark, "", "\n", "x", "x\n", "x\n\n"), LABEL_LINE
        )
        .groupBy("file_path")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [("1", 1), ("2", 1), ("3", 1), ("4", 2)]


def test_settings_interpolate_env_vars_and_report_missing_keys(tmp_path, monkeypatch):
    monkeypatch.setenv("LABELS_FOR_TEST", "/labels")
    yaml_text = 'train_label: "${LABELS_FOR_TEST:x}/t.json"\nval_label: "${UNSET_FOR_TEST:/v.json}"\nimg_width: 640\n'
    with pytest.raises(ValueError, match="train_images, val_images"):
        DatasetSettings.from_file(
            str(write_files(tmp_path, {"a.yaml": yaml_text}) / "a.yaml")
        )
    write_files(
        tmp_path, {"a.yaml": yaml_text + 'train_images: "t"\nval_images: "v"\n'}
    )
    expected = DatasetSettings(
        "/labels/t.json", "/v.json", "t", "v", frame=ImageSize(640, 720)
    )
    assert DatasetSettings.from_file(str(tmp_path / "a.yaml")) == expected
