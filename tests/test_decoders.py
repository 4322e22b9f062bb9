"""Tests for the built-in image decoders against Java's codecs and synthetic image files."""

import random

import numpy as np
import pytest
from boxframe.jobs.pictures import profile_brightness
from boxframe.sources.pictures import (
    DECODER_SETTING,
    _try_decode,
    decode_plainly,
    decode_with_pillow,
)
from tests.support import collect_sorted_rows, settings
from tests.tiny_dataset import NOON, make_solid_png, make_grey_jpeg, make_png, table

_Y, _X = np.indices((45, 70))
# Colour gradients with greyscale noise added, except in the top-left corner.
TEXTURED_PIXELS = np.dstack(
    [40 + 2 * _X, 60 + 2 * _Y, 170 - _X]
) + np.random.default_rng(0).integers(40, size=(45, 70, 1))
TEXTURED_PIXELS[:16, :48] = np.dstack([40 + 2 * _X, 60 + 2 * _Y, 170 - _X])[:16, :48]


def encode_jpeg_with_java(
    spark,
    pixels: np.ndarray,
    progressive: bool,
    quality: float,
    restart_interval: int = 0,
) -> bytes:
    jvm = spark.sparkContext._jvm
    height, width, n_channels = pixels.shape
    scanlines = np.pad(pixels.astype(np.uint8).reshape(height, -1), ((0, 0), (1, 0)))
    source_png = make_png(
        width, height, 8, 0 if n_channels == 1 else 2, scanlines.tobytes()
    )
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(source_png))
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(int(progressive))
    options.setCompressionMode(2)
    options.setCompressionQuality(quality)
    metadata = writer.getDefaultImageMetadata(
        jvm.javax.imageio.ImageTypeSpecifier(image), options
    )
    if restart_interval:
        tree = metadata.getAsTree("javax_imageio_jpeg_image_1.0")
        dri_node = jvm.javax.imageio.metadata.IIOMetadataNode("dri")
        dri_node.setAttribute("interval", str(restart_interval))
        tree.getLastChild().insertBefore(dri_node, tree.getLastChild().getFirstChild())
        metadata.setFromTree("javax_imageio_jpeg_image_1.0", tree)
    buffer = jvm.java.io.ByteArrayOutputStream()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, metadata), options)
    stream.close()
    return bytes(buffer.toByteArray())


def decode_image_with_java(spark, content: bytes) -> np.ndarray:
    jvm = spark.sparkContext._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    data = np.frombuffer(image.getRaster().getDataBuffer().getData(), np.uint8)
    return data.reshape(image.getHeight(), image.getWidth(), -1)[..., ::-1]


@pytest.mark.parametrize("progressive", [False, True], ids=["baseline", "progressive"])
@pytest.mark.parametrize("quality, restart_interval", [(0.05, 0), (0.5, 4), (1.0, 0)])
@pytest.mark.parametrize("n_channels", [1, 3])
def test_jpeg_decoder_matches_java(
    spark, progressive, quality, restart_interval, n_channels
):
    content = encode_jpeg_with_java(
        spark, TEXTURED_PIXELS[..., :n_channels], progressive, quality, restart_interval
    )
    assert (b"\xff\xc2" in content, b"\xff\xd0" in content) == (
        progressive,
        restart_interval > 0,
    )
    pixel_diff = decode_plainly(content).astype(int) - decode_image_with_java(
        spark, content
    )
    # Java interpolates chroma samples, so only luma matches pixel by pixel.
    luma_diff = pixel_diff @ ([1] if n_channels == 1 else [0.299, 0.587, 0.114])
    assert np.abs(luma_diff).max() <= 2 and np.abs(pixel_diff).mean() < 2


def apply_png_filters(rows: np.ndarray, bytes_per_pixel: int) -> bytes:
    """Encode rows as scanlines, cycling through the five PNG filter types."""
    padded = np.pad(rows.astype(int), ((1, 0), (bytes_per_pixel, 0)))
    scanlines = []
    for y, row in enumerate(rows):
        neighbours = np.stack(
            [
                padded[y + 1, :-bytes_per_pixel],
                padded[y, bytes_per_pixel:],
                padded[y, :-bytes_per_pixel],
            ]
        )
        left, above, upper_left = neighbours
        paeth_predictor = np.choose(
            np.abs(left + above - upper_left - neighbours).argmin(axis=0), neighbours
        )
        scanlines += [
            y % 5,
            *(row - [0, left, above, (left + above) // 2, paeth_predictor][y % 5])
            % 256,
        ]
    return bytes(scanlines)


def test_decoding_corrupt_images_does_not_raise(spark):
    # Files that are deliberately corrupted for the test.
    rng = random.Random(1)
    valid_jpegs = [
        encode_jpeg_with_java(spark, TEXTURED_PIXELS[:16, :16], progressive, 0.5)
        for progressive in (False, True)
    ]
    for content in [
        *valid_jpegs,
        make_grey_jpeg(9, 9),
        make_png(2, 1, 8, 0, b"\0ab"),
    ] * 300:
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.choice(
            [0, 1, 255, rng.randrange(256)]
        )
        pixels = _try_decode(bytes(corrupted), decode_plainly)
        assert pixels is None or pixels.dtype == np.uint8 and pixels.shape[2] in (1, 3)
    assert (
        _try_decode(make_grey_jpeg(64, 64)[:-9] + b"\xff\xd9", decode_plainly) is None
    )


def test_decodes_large_image_and_rejects_overstated_dimensions(spark, tmp_path):
    # The last two headers are crafted to declare far more pixels than their files contain.
    malformed_jpeg = make_grey_jpeg(8, 8).replace(
        b"\x08\0\x08\0\x08", b"\x08\xf0\0\xf0\0"
    )
    contents = [
        make_solid_png(11_600, 11_600, 77),
        make_png(2**30, 2**30, 8, 0, b"\0a"),
        malformed_jpeg,
    ]
    files = table(
        spark,
        "image_files",
        [(f"x/{n}", NOON, content) for n, content in enumerate(contents)],
    )
    assert collect_sorted_rows(
        profile_brightness(files, str(tmp_path)), "width", "n_files", "mean_brightness"
    ) == [(11_600, 1, 77)]


def test_decoder_setting_is_validated_before_any_task_runs(spark, tmp_path):
    with settings(spark, {DECODER_SETTING: "fastest"}), pytest.raises(
        ValueError, match="builtin, pillow"
    ):
        profile_brightness(table(spark, "image_files", []), str(tmp_path))


def test_pillow_matches_builtin_decoders(spark):
    pytest.importorskip("PIL")
    for content in (
        make_solid_png(5, 3),
        encode_jpeg_with_java(spark, TEXTURED_PIXELS, progressive=False, quality=0.9),
    ):
        assert (
            np.abs(
                np.atleast_3d(decode_with_pillow(content)).astype(int)
                - decode_plainly(content)
            ).mean()
            < 2
        )
