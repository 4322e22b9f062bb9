"""Tests for reading a large COCO document in parallel and merging small documents into one."""

import json
import random

import pytest

from boxframe.jobs import coco_merge
from boxframe.jobs.coco_merge import load_merged_coco, merge_coco, read_merged_documents
from boxframe.limits import JSON_PART_BYTES, LARGE_FILE_BYTES
from boxframe.plans.ingestion import merge_coco_files
from boxframe.plans.ingestion_sql import MERGE_COCO_FILES
from boxframe.sinks.tables import ValidatedTable
from boxframe.sources.coco import parse_coco_documents, read_coco_files
from boxframe.sources.json_objects import split_large_objects
from tests.support import (
    assert_same_rows,
    read_published_files,
    collect_sorted_rows,
    run_sql,
    settings,
    write_files,
)
from tests.tiny_dataset import CLASSES, class_names, table

# Synthetic file names that deliberately resemble the surrounding JSON syntax.
EDGE_CASE_FILE_NAMES = [
    "plain.jpg",
    'a"}],"annotations":[{.jpg',
    "back\\\\slash\\",
    "é, 🙂 [1].jpg",
    None,
]


def make_coco_document(seed: int, n_images: int) -> dict:
    rng = random.Random(seed)
    file_names = rng.choices(EDGE_CASE_FILE_NAMES, k=n_images)
    images = [
        {"id": rng.randrange(n_images), "file_name": name, "width": 9}
        for name in file_names
    ]
    annotations = [
        {
            "id": n,
            "image_id": rng.choice([1, rng.randrange(n_images)]),
            "category_id": n % 5,
            "bbox": [n, 1, 2, 3.5],
        }
        for n in range(3 * n_images)
    ]
    return {
        "info": {"note": "a, b", "versions": [[1, 2], [3]]},
        "annotations": [
            *annotations,
            None,
            {"image_id": 1, "bbox": [1, 2]},
            {"image_id": "one"},
        ],
        "year": 2024,
        "images": images,
        "categories": [
            {"id": n % 4, "name": name}
            for n, name in enumerate([*CLASSES, "tram", "late"])
        ],
    }


def test_chunked_read_matches_whole_document_read(spark, tmp_path):
    text = json.dumps(make_coco_document(1, 40))
    valid_files = {
        "compact.json": text,
        "indented.json": json.dumps(
            make_coco_document(2, 12), indent=2, ensure_ascii=False
        ),
        "listed twice.json": text[:-1]
        + ', "images": [{"id": 1, "file_name": "last.jpg"}]}',
        "no lists.json": json.dumps({"info": "x" * 900}),
        "short.json": '{"images": [{"id": 1}]}',
    }
    # These documents are deliberately malformed.
    malformed_files = {
        "cut.json": text[:-40],
        "two commas.json": text.replace("}, {", "},, {", 30).replace(
            "},, {", "}, {", 29
        ),
        "last comma.json": text[:-2] + ",]}",
        "two objects.json": text + text,
        "array.json": f"[{text}, {text}]",
    }
    locations = {"val": str(write_files(tmp_path, valid_files | malformed_files))}
    expected = collect_sorted_rows(
        parse_coco_documents(read_coco_files(spark, locations))
    )
    with settings(spark, {JSON_PART_BYTES.setting: 257}):
        chunks = read_coco_files(spark, locations)
        chunk_stats = chunks.where("file_path = 'val/compact.json'").selectExpr(
            "length(body)", "spark_partition_id()"
        )
        lengths, partition_ids = zip(*chunk_stats.collect())
        assert collect_sorted_rows(parse_coco_documents(chunks)) == expected
    assert max(lengths) < 600 and len(lengths) > 30 and len(set(partition_ids)) > 4
    assert {row[0] for row in expected if row[-1] == "file_not_a_json_object"} == {
        f"val/{name}" for name in malformed_files
    }


def test_large_parquet_row_is_parsed_across_partitions(spark, tmp_path):
    texts = [
        json.dumps(make_coco_document(seed, 20), ensure_ascii=False) for seed in (1, 2)
    ]
    # One document is deliberately truncated.
    bodies = {
        "a.json": texts[0],
        "../b.json": texts[1],
        "cut.json": texts[0][:-9],
        "short.json": "{}",
        "null": None,
    }
    files = table(
        spark, "coco_files", [(path, "val", body) for path, body in bodies.items()]
    )
    files.write.parquet(f"{tmp_path}/files.parquet")
    with settings(
        spark, {JSON_PART_BYTES.setting: 257, LARGE_FILE_BYTES.setting: 1000}
    ):
        chunks = read_coco_files(spark, {"val": f"{tmp_path}/files.parquet"})
        chunk_stats = chunks.where("file_path = 'a.json'").selectExpr(
            "length(body)", "spark_partition_id()"
        )
        lengths, partition_ids = zip(*chunk_stats.collect())
        assert collect_sorted_rows(parse_coco_documents(chunks)) == collect_sorted_rows(
            parse_coco_documents(files)
        )
    assert max(lengths) < 600 and len(set(partition_ids)) > 4


def test_table_without_large_rows_is_unchanged(spark):
    files = table(
        spark, "coco_files", [("a.json", "val", "{}"), ("b.json", "val", None)]
    )
    binary_files = files.selectExpr(
        "file_path AS file_name", "split", "binary(body) AS content"
    )
    assert split_large_objects(
        binary_files
    ).columns == files.columns and collect_sorted_rows(
        split_large_objects(binary_files)
    ) == collect_sorted_rows(
        files
    )
    assert split_large_objects(files.limit(0)).isEmpty()


def test_merged_sample_read_in_chunks_matches_reference_sql(spark, data_root):
    with settings(
        spark, {JSON_PART_BYTES.setting: 4096, LARGE_FILE_BYTES.setting: 8192}
    ):
        merged = merge_coco_files(spark, str(data_root / "sf0.01"))
        assert_same_rows(merged, run_sql(MERGE_COCO_FILES, data_root / "sf0.01")[1])


def test_merge_atomically_writes_one_valid_document_per_split(
    spark, tmp_path, monkeypatch
):
    def make_coco_files(*bodies: str):
        return table(
            spark,
            "coco_files",
            [(f"{n}.json", "val", body) for n, body in enumerate(bodies)],
        )

    annotations = [
        {"image_id": 5, "category_id": n, "bbox": [1, 2, 3, -4]} for n in (8, 9)
    ]
    categories = [{"id": 9, "name": "car"}, {"id": 8, "name": "Car"}]
    images = [{"id": 6}, {"id": 5, "file_name": "a"}]
    body = json.dumps(
        {"images": images, "annotations": annotations, "categories": categories}
    )
    merged = collect_sorted_rows(
        merge_coco(make_coco_files(body, "{", body), class_names(spark), str(tmp_path))
    )
    assert [row[1:4] for row in merged] == [
        (1, None, None),
        (2, 1, "a"),
        (3, None, None),
        (4, 2, "a"),
    ]
    documents = {
        name: json.loads(text)
        for name, text in read_published_files(spark, tmp_path / "documents").items()
    }
    expected_categories = [{"id": n, "name": name} for n, name in enumerate(CLASSES)]
    assert documents["train.json"] == {
        "categories": expected_categories,
        "images": [],
        "annotations": [],
    }
    foreign_keys = [
        (annotation["image_id"], annotation["category_id"])
        for annotation in documents["val.json"]["annotations"]
    ]
    assert foreign_keys == [(2, 1), (4, 1)]
    reasons = dict(
        collect_sorted_rows(
            ValidatedTable(spark, f"{tmp_path}/records").read().quarantined,
            "file_path",
            "reason",
        )
    )
    assert reasons == {
        "0.json": "class_not_listed",
        "1.json": "file_not_a_json_object",
        "2.json": "class_not_listed",
    }

    original_write_pieces = coco_merge.write_pieces
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            coco_merge,
            "write_pieces",
            lambda *args: (original_write_pieces(*args), 1 / 0),
        )
        merge_coco(make_coco_files(body), class_names(spark), str(tmp_path))
    assert collect_sorted_rows(load_merged_coco(spark, str(tmp_path))) == merged
    assert merge_coco(make_coco_files(), class_names(spark), str(tmp_path)).isEmpty()
    assert read_merged_documents(spark, str(tmp_path)).count() == 2
