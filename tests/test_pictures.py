"""Tests for image decoding in Spark tasks, checked against known pixel values."""

from pathlib import Path

import numpy as np
import pytest

from boxframe.functions.picture_bytes import encode_png, is_complete
from boxframe.jobs.pictures import _mean_brightness, profile_brightness
from boxframe.plans.pictures import profile_image_brightness
from boxframe.sinks.tables import StoredTable
from boxframe.sources.pictures import decode_plainly
from boxframe.sources.tables import read_table
from tests.support import measure_peak_bytes, collect_sorted_rows, write_files
from tests.tiny_dataset import NOON, make_solid_png, make_grey_jpeg, make_png, table

RANDOM_RGB_PIXELS = np.random.default_rng(0).integers(
    256, size=(5, 7, 3), dtype=np.uint8
)


def make_image_files_df(spark, contents: dict[str, bytes]):
    return table(
        spark,
        "image_files",
        [(path, NOON, content) for path, content in contents.items()],
    )


def test_brightness_excludes_corrupt_images(spark, tmp_path):
    jpeg = make_grey_jpeg(32, 16, preview=make_grey_jpeg(8, 8))
    valid_files = {
        "a/1.png": jpeg,
        "a/2.jpg": make_solid_png(32, 16, 28),
        "a/b/3": encode_png(RANDOM_RGB_PIXELS),
    }
    # Deliberately corrupted: a truncated JPEG and a PNG with invalid pixel data.
    corrupt_files = {
        "a/cut.jpg": jpeg[:-2],
        "a/garbled.png": make_solid_png(9, 9).replace(b"IDATx", b"IDAT?"),
    }
    profile_df = profile_brightness(
        make_image_files_df(spark, valid_files | corrupt_files), str(tmp_path)
    )
    assert collect_sorted_rows(profile_df) == [
        ("a", 32, 16, 2, 78, 28, 128),
        ("a/b", 7, 5, 1, *[RANDOM_RGB_PIXELS.mean()] * 3),
    ]
    assert collect_sorted_rows(StoredTable(spark, f"{tmp_path}/left_out").read()) == [
        (path,) for path in corrupt_files
    ]


@pytest.mark.parametrize("shape", [(1, 1, 1), (256, 3, 3), (258, 5, 1), (1000, 333, 3)])
def test_brightness_matches_numpy_mean_exactly(shape):
    noise = np.random.default_rng(1).integers(256, size=shape, dtype=np.uint8)
    for pixels in (
        noise,
        noise[:, ::-2],
        np.full(shape, 255, np.uint8),
        noise / 7,
        noise.astype(np.uint16) * 257,
    ):
        assert _mean_brightness(pixels) == pixels.mean()


def test_brightness_avoids_casting_pixels_to_float64():
    pixels = np.full((600, 100, 3), 200, np.uint8)
    assert (
        measure_peak_bytes(lambda: _mean_brightness(pixels))
        < measure_peak_bytes(pixels.mean) / 2
    )


def test_brightness_keeps_duplicate_and_null_paths(spark, tmp_path):
    rows = [("a/1", make_solid_png(4, 2, 10))] * 2 + [
        (None, make_solid_png(4, 2, 30)),
        ("a/empty", b""),
        (None, b""),
    ]
    files_df = spark.createDataFrame(rows, "file_path STRING, content BINARY")
    profile_df = profile_brightness(files_df, str(tmp_path))
    assert set(map(tuple, profile_df.collect())) == {
        ("a", 4, 2, 2, 10, 10, 10),
        (None, 4, 2, 1, 30, 30, 30),
    }
    assert {
        row.file_path
        for row in StoredTable(spark, f"{tmp_path}/left_out").read().collect()
    } == {"a/empty", None}
    assert profile_brightness(files_df.limit(0), str(tmp_path)).isEmpty()


def test_16_bit_greyscale_is_scaled_to_8_bit(spark, tmp_path):
    png_16_bit = make_png(2, 1, 16, 0, b"\0" + b"\xc8\0" * 2)
    assert (
        profile_brightness(
            make_image_files_df(spark, {"deep.png": png_16_bit}), str(tmp_path)
        )
        .first()
        .mean_brightness
        == 199
    )


def test_sample_images_match_spark_image_source_and_are_profiled(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    complete_files = [
        file
        for file in read_table(spark, data_dir, "image_files").collect()
        if is_complete(file.content)
    ]
    sampled_files = {
        str(n): file.content
        for n, file in enumerate(complete_files)
        if n % 20 == 0 or b"\xff\xc0" not in file.content
    }
    images_df = spark.read.format("image").load(
        str(write_files(tmp_path, sampled_files))
    )
    for image in images_df.select("image.*").toLocalIterator():
        assert (
            decode_plainly(sampled_files[image.origin.rpartition("/")[2]]).tobytes()
            == image.data
        )
    assert sum(
        row.n_files for row in profile_image_brightness(spark, data_dir).collect()
    ) == len(complete_files)
