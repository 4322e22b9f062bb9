"""Tests for ingesting label exports in JSON Lines format."""

import gzip
import json

from boxframe.jobs.ingest import ingest_labels
from boxframe.settings import DatasetSettings
from boxframe.sources.json_lines import read_json_lines
from tests.support import collect_sorted_rows, settings, write_files
from tests.tiny_dataset import make_exported_document, exported_object

DOCUMENTS = [
    *(
        make_exported_document(
            f"{n} é.jpg", [exported_object(box=(n, 0, 9, k)) for k in range(n % 4)]
        )
        for n in range(60)
    ),
    make_exported_document("unlabelled.jpg", None),
    make_exported_document("lane.jpg", [{"category": "lane", "attributes": {}}]),
    make_exported_document(None, []),
]
JSON_LINES = "".join(json.dumps(document) + "\n" for document in DOCUMENTS)


def ingest(spark, folder, train: str, val: str):
    dataset_settings = DatasetSettings(
        f"{folder}/{train}", f"{folder}/{val}", "images/train", "images/val"
    )
    return ingest_labels(spark, dataset_settings, f"{folder}/out")


def test_json_lines_matches_json_array_regardless_of_partitioning(spark, tmp_path):
    files = {
        "a.json": json.dumps(DOCUMENTS),
        "a+b 1%.jsonl": JSON_LINES,
        "a.jsonl.gz": gzip.compress(JSON_LINES.encode()),
    }
    write_files(tmp_path, files)
    expected = [
        collect_sorted_rows(df.drop("file_path"))
        for df in ingest(spark, tmp_path, "a.json", "a.json")
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        assert spark.read.text(f"{tmp_path}/a+b 1%.jsonl").rdd.getNumPartitions() > 8
        actual = ingest(spark, tmp_path, "a+b 1%.jsonl", "a.jsonl.gz")
    assert [
        collect_sorted_rows(df.drop("file_path", "corrupt_record")) for df in actual
    ] == expected and all(expected)
    assert collect_sorted_rows(actual.accepted.select("file_path").distinct()) == [
        ("train/a+b 1%.jsonl",),
        ("val/a.jsonl.gz",),
    ]


def test_only_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    valid_line = json.dumps(DOCUMENTS[1])
    # These lines are deliberately malformed.
    malformed_lines = [
        valid_line[:-5],
        valid_line + valid_line,
        f"[{valid_line}]",
        "null",
        valid_line.replace('"timestamp": 10', '"timestamp": "ten"'),
    ]
    write_files(
        tmp_path,
        {
            "t.jsonl/x/0": "\r\n".join(
                [valid_line, *malformed_lines, "", " ", valid_line]
            ),
            "v.json": f"[{valid_line}]",
        },
    )
    accepted, quarantined = ingest(spark, tmp_path, "t.jsonl", "v.json")
    assert collect_sorted_rows(accepted, "file_path", "doc_no") == [
        ("train/x/0", 0),
        ("train/x/0", 8),
        ("val/v.json", 0),
    ]
    expected = [
        (n, "document_malformed", line)
        for n, line in enumerate(malformed_lines, start=1)
    ]
    assert (
        collect_sorted_rows(quarantined, "doc_no", "reason", "corrupt_record")
        == expected
    )


def test_empty_file_returns_no_rows(spark, tmp_path):
    assert read_json_lines(
        spark, f"{write_files(tmp_path, {'a.jsonl': ''})}/a.jsonl", "STRUCT<a: INT>"
    ).isEmpty()
