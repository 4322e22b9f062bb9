"""Tests for packing ZIP archives and folders into tables and looking up individual files."""

import io
import random
import zipfile
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from boxframe.jobs import packing
from boxframe.jobs.packing import pack_folder, pack_table, unpack_archives
from boxframe.limits import LARGE_FILE_BYTES
from boxframe.sinks.packed_files import PackedFiles
from boxframe.sources.archives import list_members
from boxframe.sources.folders import read_binary_files
from tests.support import collect_sorted_rows, count_scanned_rows, settings, write_files
from tests.tiny_dataset import NOON, table

FILES = {
    "a/same.jpg": b"twin",
    "b/same.jpg": b"twin",
    "a/Same.JPG ": b"",
    "é/日本 ,.json": "{no json é".encode(),
    "_hidden": b"PK\5\6 looks like the end of an archive",
    "long.bin": random.Random(1).randbytes(5000),
}


def make_zip_archive(
    files: dict[str, bytes],
    compression: int = zipfile.ZIP_DEFLATED,
    comment: bytes = b"",
) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", compression) as archive:
        archive.comment = comment
        for name, data in {"a/": b"", **files}.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def test_unpack_preserves_member_bytes_for_all_zip_variants(
    spark, tmp_path, monkeypatch
):
    archives = {
        "stored": make_zip_archive(FILES, zipfile.ZIP_STORED, comment=b"a comment"),
        "prefixed": b"#!/bin/sh\n" + make_zip_archive(FILES),
        "bzip2": make_zip_archive(FILES, zipfile.ZIP_BZIP2),
        "lzma": make_zip_archive(FILES, zipfile.ZIP_LZMA),
    }
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    archives["zip64"] = make_zip_archive(FILES)
    write_files(tmp_path, archives)
    with settings(spark, {LARGE_FILE_BYTES.setting: 1000}):
        packed = unpack_archives(
            spark, {name: f"{tmp_path}/{name}" for name in archives}, f"{tmp_path}/out"
        )
    expected_metadata = [
        (path, path.split("/")[-1], len(data), sha256(data).hexdigest())
        for path, data in FILES.items()
    ]
    assert collect_sorted_rows(packed.digests()) == sorted(
        (name, *metadata) for name in archives for metadata in expected_metadata
    )
    assert packed.problems().isEmpty() and packed.listing().where(
        "kept_at IS NOT NULL"
    ).count() == len(archives)
    fetched = packed.fetch(["long.bin", "b/same.jpg", "gone"])
    assert dict(collect_sorted_rows(fetched, "file_path", "content")) == {
        path: FILES[path] for path in ("long.bin", "b/same.jpg")
    }


def test_archive_member_count_can_exceed_16_bit_limit(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "many.zip": make_zip_archive(
                {str(n): b"" for n in range(66_000)}, zipfile.ZIP_STORED
            )
        },
    )
    assert (
        list_members(spark, {"many": str(tmp_path)})
        .select("file_path")
        .distinct()
        .count()
        == 66_000
    )


def test_corruption_is_reported_without_dropping_valid_members(spark, tmp_path):
    # These archives are deliberately corrupted.
    corrupt_archive = make_zip_archive(
        {"good": b"sound", "bad": b"original"}, zipfile.ZIP_STORED
    ).replace(b"original", b"oriGinal")
    folder = write_files(
        tmp_path / "in",
        {
            "flipped.zip": corrupt_archive,
            "cut.zip": make_zip_archive(FILES)[:-30],
            "empty.zip": b"",
        },
    )
    packed = unpack_archives(spark, {"all": str(folder)}, f"{tmp_path}/out")
    assert collect_sorted_rows(packed.read(), "file_path", "content") == [
        ("good", b"sound")
    ]
    assert collect_sorted_rows(
        packed.problems().selectExpr(
            "substring_index(origin, '/', -1)", "file_path", "reason"
        )
    ) == [
        ("cut.zip", None, "archive_damaged"),
        ("empty.zip", None, "archive_damaged"),
        ("flipped.zip", "bad", "checksum_mismatch"),
    ]


def test_failed_run_preserves_previous_table_and_rerun_succeeds(
    spark, tmp_path, monkeypatch
):
    output_path = f"{tmp_path}/out"
    archive_paths = {
        "all": str(write_files(tmp_path / "in", {"a.zip": make_zip_archive(FILES)}))
    }
    pack_folder(
        spark, str(write_files(tmp_path / "tree", {"x/first": b"1"})), output_path
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(
            packing,
            "MemberReader",
            lambda: lambda member: [bytes(1 // len(member["file_path"][7:]))],
        )
        unpack_archives(spark, archive_paths, output_path)
    assert collect_sorted_rows(read_binary_files(spark, output_path)) == [
        ("x/first", b"1")
    ]
    unpack_archives(spark, archive_paths, output_path)
    assert dict(collect_sorted_rows(read_binary_files(spark, output_path))) == FILES
    assert collect_sorted_rows(read_binary_files(spark, output_path, "b")) == [
        ("b/same.jpg", b"twin")
    ]


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory) -> tuple[dict[str, bytes], PackedFiles, int]:
    """Return 4,000 files of random bytes, their packed table, and the row count of its largest row group."""
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("packed")
    files = {
        f"all/{n % 500}/{rng.getrandbits(64):x}.jpg": rng.randbytes(1000)
        for n in range(4000)
    }
    rows = [(path, NOON, content) for path, content in files.items()]
    packed = pack_table(
        table(spark, "image_files", rows), str(folder), row_group_bytes=20_000
    )
    footers = [pq.read_metadata(file) for file in folder.rglob("part-*.parquet")]
    return (
        files,
        packed,
        max(
            footer.row_group(n).num_rows
            for footer in footers
            for n in range(footer.num_row_groups)
        ),
    )


def test_point_lookups_scan_about_one_row_group_each(many_files):
    files, packed, max_rows_per_group = many_files
    paths = random.Random(2).sample(list(files), 10)
    for result in (
        packed.fetch(paths),
        packed.find([path.split("/")[-1] for path in paths]),
    ):
        assert dict(collect_sorted_rows(result, "file_path", "content")) == {
            path: files[path] for path in paths
        }
        assert (
            10
            <= count_scanned_rows(result)
            <= 11 * max_rows_per_group
            < len(files) / 10
        )
