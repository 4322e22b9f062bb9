"""Tests for the data source that reads image dimensions from the headers of files on disk."""

import os
from collections import Counter

import pytest
from pyspark.sql import datasource

from boxframe.frames import create_local_dataframe
from boxframe.jobs.pictures import add_image_sizes_from_folder, refresh_catalog
from boxframe.plans.pictures_sql import ADD_IMAGE_DIMENSIONS
from boxframe.plans.road_dataset import read_tables
from boxframe.sources import picture_headers
from boxframe.sources.picture_headers import (
    READ_BYTES,
    HeaderReader,
    scan_picture_headers,
)
from boxframe.sources.pictures import catalog_pictures
from boxframe.storage import Folder
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_files
from tests.tiny_dataset import NOON, make_solid_png, make_grey_jpeg, table

_JPEG_COMMENT_SEGMENT = b"\xff\xfe\xff\xff" + bytes(0xFFFD)
_JPEG_WITH_THUMBNAIL = make_grey_jpeg(
    8000, 6000, preview=make_grey_jpeg(16, 9) + bytes(30_000)
)

# The last five files are deliberately invalid images.
FILES = {
    "val/photo.jpg": _JPEG_WITH_THUMBNAIL[:2]
    + 2 * _JPEG_COMMENT_SEGMENT
    + _JPEG_WITH_THUMBNAIL[2:],
    "val/_a b,é.JPG": make_solid_png(7, 5),
    "val/deep/er/cut late.jpg": make_grey_jpeg(64, 48)[:-12],
    **{
        f"train/{n % 3}/{n}.jpg": make_grey_jpeg(8 + n, 8, preview=bytes(420 + n))
        for n in range(30)
    },
    "value.txt": b"text",
    "empty.jpg": b"",
    "train/cut early.jpg": _JPEG_WITH_THUMBNAIL[:9000],
    "train/cut.png": make_solid_png(7, 5)[:20],
    "train/no pixels.jpg": make_grey_jpeg(0, 8),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(write_files(tmp_path_factory.mktemp("pictures"), FILES))


def test_header_scan_matches_full_read_and_reads_few_bytes(spark, folder):
    full_read_df = catalog_pictures(
        table(
            spark,
            "image_files",
            [(path, NOON, content) for path, content in FILES.items()],
        )
    )
    headers_df = scan_picture_headers(spark, folder)
    assert (
        collect_sorted_rows(headers_df, *full_read_df.columns)
        == collect_sorted_rows(full_read_df)
        and headers_df.where("width IS NULL").count() == 5
    )
    bytes_read = dict(collect_sorted_rows(headers_df, "file_path", "n_bytes_read"))
    assert (
        len(FILES["val/photo.jpg"]) > 300_000
        and max(bytes_read.values()) <= 4 * READ_BYTES
    )


@pytest.mark.parametrize(
    "condition",
    [
        "file_path LIKE 'val/%' AND width > 7",
        "file_path IN ('empty.jpg', 'val', 'gone.jpg', '../x', 'val/photo.jpg')",
        "image_id LIKE '%1.jpg' AND n_bytes > 560 OR n_bytes = 0",
    ],
)
def test_predicate_pushdown_matches_post_scan_filter(spark, folder, condition):
    full_read_df = catalog_pictures(
        table(
            spark,
            "image_files",
            [(path, NOON, content) for path, content in FILES.items()],
        )
    )
    expected = collect_sorted_rows(full_read_df.where(condition))
    assert (
        collect_sorted_rows(
            scan_picture_headers(spark, folder, condition), *full_read_df.columns
        )
        == expected
        != []
    )


@pytest.mark.parametrize("n_tasks", [1, 2, 50])
def test_pushed_filters_prune_files_and_folders(folder, monkeypatch, n_tasks):
    accessed_paths = set()
    reader = HeaderReader(f"file:{folder}", n_tasks)
    for name, method in (("entries", Folder.entries), ("open", Folder.open)):
        monkeypatch.setattr(
            Folder,
            name,
            lambda self, path, method=method: accessed_paths.add(path)
            or method(self, path),
        )
    width_filter = datasource.GreaterThan(("width",), 1)
    path_filters = [
        datasource.StringStartsWith(("file_path",), "val/"),
        datasource.StringEndsWith(("image_id",), ".jpg"),
    ]
    assert list(reader.pushFilters([*path_filters, width_filter])) == [width_filter]
    paths = sorted(
        row[0] for partition in reader.partitions() for row in reader.read(partition)
    )
    assert paths == ["val/deep/er/cut late.jpg", "val/photo.jpg"]
    assert accessed_paths == {"", "val", "val/deep", "val/deep/er", *paths}


def test_listing_is_split_into_bounded_partitions_without_relisting_folders(
    spark, folder, monkeypatch
):
    file_sizes = [
        *((path, len(content)) for path, content in FILES.items()),
        ("train/gone.jpg", 9),
    ]
    monkeypatch.setattr(picture_headers, "_FILES_PER_TASK", 3)
    listing_uri = picture_headers._write_partitioned_listing(
        create_local_dataframe(spark, file_sizes, "file_path STRING, n_bytes BIGINT")
    )
    list_calls = Counter()
    original_entries = Folder.entries
    reader = HeaderReader(f"file:{folder}", 1, listing_uri)
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda self, path="": list_calls.update([self._root])
        or original_entries(self, path),
    )
    reader.pushFilters([datasource.StringStartsWith(("file_path",), "train/")])
    paths_per_partition = [
        [row[0] for row in reader.read(partition)] for partition in reader.partitions()
    ]
    assert sorted(sum(paths_per_partition, [])) == sorted(
        path for path in FILES if path.startswith("train/")
    )
    assert max(map(len, paths_per_partition)) <= 3 and list_calls == {
        listing_uri.removeprefix("file:"): 1
    }


def test_refresh_reads_only_new_and_modified_files_and_drops_deleted_files(
    spark, tmp_path
):
    initial_files = dict.fromkeys(
        ["same.png", "a/turned.png", "a/longer.png", "gone.png"], make_solid_png(7, 5)
    ) | {"text": b"?"}
    root = write_files(tmp_path / "root", initial_files)
    output_dir = f"{tmp_path}/catalog"
    for path in initial_files:
        os.utime(root / path, (1, 1))
    assert refresh_catalog(spark, str(root), output_dir).where(
        "n_bytes_read > 0"
    ).count() == len(initial_files)

    # Simulate two edits: new dimensions with the same file size, and a new file size with the same mtime.
    png = make_solid_png(7, 5)
    swapped_dims_png = png[:16] + png[20:24] + png[16:20] + png[24:]
    write_files(
        root,
        {
            "a/turned.png": swapped_dims_png,
            "a/longer.png": make_grey_jpeg(16, 8) + png,
            "new.png": make_solid_png(2, 3),
        },
    )
    os.utime(root / "a/longer.png", (1, 1))
    (root / "gone.png").unlink()
    assert collect_sorted_rows(
        refresh_catalog(spark, f"{root}/", output_dir).selectExpr(
            "file_path", "width", "n_bytes_read > 0"
        )
    ) == [
        ("a/longer.png", 16, True),
        ("a/turned.png", 5, True),
        ("new.png", 2, True),
        ("same.png", 7, False),
        ("text", None, False),
    ]
    with pytest.raises(FileNotFoundError):
        refresh_catalog(spark, f"{tmp_path}/elsewhere", output_dir)


def test_image_dimensions_from_folder_match_packed_sample(spark, data_root, tmp_path):
    annotations_df, images_df = read_tables(
        spark, str(data_root / "sf0.01"), "annotations", "image_files"
    )
    root = write_files(
        tmp_path / "root", dict(images_df.select("file_path", "content").collect())
    )
    columns, expected = run_sql(ADD_IMAGE_DIMENSIONS, data_root / "sf0.01")
    assert_same_rows(
        add_image_sizes_from_folder(
            annotations_df, str(root), f"{tmp_path}/out"
        ).select(*columns),
        expected,
    )


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert scan_picture_headers(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        scan_picture_headers(spark, f"{tmp_path}/gone")
