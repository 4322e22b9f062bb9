"""Paths inside an unpacked archive's table behave like paths in a regular directory."""

import json

import pytest

from boxframe.cli import main
from boxframe.frames import create_local_dataframe
from boxframe.jobs.packing import pack_table, unpack_archives
from boxframe.limits import JSON_PART_BYTES, LARGE_FILE_BYTES
from boxframe.schemas import SPLITS
from boxframe.sinks.packed_files import PackedFolder
from boxframe.sinks.tables import StoredTable
from boxframe.sources.coco import parse_coco_documents, read_coco_files
from boxframe.sources.folders import read_binary_files, read_text_files
from boxframe.sources.json_arrays import read_json_arrays
from tests.support import (
    read_files_recursively,
    read_published_files,
    collect_sorted_rows,
    settings,
    write_files,
)
from tests.test_large_coco_documents import make_coco_document
from tests.test_packed_files import make_zip_archive
from tests.tiny_dataset import (
    make_exported_document,
    exported_object,
    make_solid_png,
    table,
)

ITEMS = [{"name": f'{n}"], é[.jpg', "values": [n, [n]]} for n in range(120)]
_DOCUMENT = json.dumps(make_coco_document(1, 40))
_CAR = exported_object("car", (2, 2, 9, 9))

# 'cut.json' is deliberately corrupted for the test.
DOCUMENTS = {
    "long.json": _DOCUMENT,
    "deep/cut.json": _DOCUMENT[:-40],
    "short.json": '{"images": [{"id": 1}]}',
}
ARCHIVE_MEMBERS = {
    **{f"coco/{name}": body.encode() for name, body in DOCUMENTS.items()},
    "coco-old/long.json": _DOCUMENT.encode(),
    "🙂/items.json": json.dumps(ITEMS).encode(),
    **{f"set/images/{split}/{split}.jpg": make_solid_png(32, 18) for split in SPLITS},
    **{
        f"{split}.json": json.dumps(
            [make_exported_document(f"{split}.jpg", [_CAR])]
        ).encode()
        for split in SPLITS
    },
}


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    folder = write_files(
        tmp_path_factory.mktemp("dataset"),
        {"all.zip": make_zip_archive(ARCHIVE_MEMBERS)},
    )
    with settings(spark, {LARGE_FILE_BYTES.setting: 1000}):
        unpack_archives(spark, {"all": f"{folder}/all.zip"}, f"{folder}/packed")
    return folder / "packed"


def test_location_is_split_into_table_and_relative_path(spark, packed):
    expected_paths = {
        f"{packed}": "",
        f"file://{packed}/": "",
        f"{packed}/coco/": "coco",
        f"{packed}/a/b.json": "a/b.json",
    }
    assert {
        location: PackedFolder.at(spark, location).path for location in expected_paths
    } == expected_paths
    external_locations = [
        "/",
        "/nowhere/at/all",
        str(packed.parent),
        f"{packed}-not",
        f"{packed.parent}/all.zip/coco",
    ]
    assert [PackedFolder.at(spark, location) for location in external_locations] == [
        None
    ] * len(external_locations)


def test_paths_are_relative_to_location_and_missing_location_raises(spark, packed):
    assert collect_sorted_rows(read_text_files(spark, f"{packed}/coco")) == sorted(
        DOCUMENTS.items()
    )
    assert collect_sorted_rows(
        read_binary_files(spark, f"{packed}/set", "images/val"), "file_path"
    ) == [("images/val/val.jpg",)]
    assert collect_sorted_rows(
        read_binary_files(spark, f"{packed}/🙂"), "file_path"
    ) == [("items.json",)]
    for read in (read_binary_files, read_json_arrays):
        with pytest.raises(FileNotFoundError):
            read(spark, f"{packed}/coc")


def test_large_coco_document_is_parsed_in_chunks_from_packed_table(spark, packed):
    whole_files_df = table(
        spark,
        "coco_files",
        [(f"val/{name}", "val", body) for name, body in DOCUMENTS.items()],
    )
    with settings(spark, {JSON_PART_BYTES.setting: 257}):
        chunks_df = read_coco_files(spark, {"val": f"{packed}/coco"})
        chunk_stats_df = chunks_df.where("file_path = 'val/long.json'").selectExpr(
            "length(body)", "spark_partition_id()"
        )
        lengths, partition_ids = zip(*chunk_stats_df.collect())
        assert collect_sorted_rows(
            parse_coco_documents(chunks_df)
        ) == collect_sorted_rows(parse_coco_documents(whole_files_df))
    assert max(lengths) < 600 and len(lengths) > 30 and len(set(partition_ids)) > 4


def test_large_json_array_is_read_in_chunks_from_packed_table(spark, packed):
    with settings(spark, {JSON_PART_BYTES.setting: 300}):
        chunks = collect_sorted_rows(
            read_json_arrays(spark, f"{packed}/🙂/items.json"),
            "file_path",
            "first_item",
            "body",
        )
    items = [
        (path, offset + n, item)
        for path, offset, body in chunks
        for n, item in enumerate(json.loads(body))
    ]
    assert len(chunks) > 15 and items == [
        ("items.json", n, item) for n, item in enumerate(ITEMS)
    ]


def test_prepare_and_review_read_directly_from_packed_table(spark, packed, tmp_path):
    config = {"root": f"{packed}/set", "img_width": 32, "img_height": 18}
    for split in SPLITS:
        config |= {
            f"{split}_label": f"{packed}/{split}.json",
            f"{split}_images": f"images/{split}",
        }
    write_files(
        tmp_path,
        {
            "data.yaml": "".join(
                f"{key}: {json.dumps(value)}\n" for key, value in config.items()
            )
        },
    )
    files_before = read_files_recursively(packed)
    output_dir = tmp_path / "out"
    for command in ("prepare", "review"):
        main(
            [command, "--config", f"{tmp_path}/data.yaml", "--output", str(output_dir)]
        )
    assert set(read_published_files(spark, output_dir / "files")) == {
        "labels/train/train.txt",
        "labels/val/val.txt",
    }
    report_df = StoredTable(spark, f"{output_dir}/review/report").read()
    assert collect_sorted_rows(report_df, "image_id", "status", "n_boxes") == [
        ("train.jpg", "ok", 1),
        ("val.jpg", "ok", 1),
    ]
    assert read_files_recursively(packed) == files_before


def test_pack_table_encodes_text_as_utf8(spark, tmp_path):
    text_df = create_local_dataframe(
        spark, [("a/é.json", "[é]")], "file_path STRING, body STRING"
    )
    assert collect_sorted_rows(
        pack_table(text_df, str(tmp_path)).read(), "n_bytes", "content"
    ) == [(4, "[é]".encode())]
