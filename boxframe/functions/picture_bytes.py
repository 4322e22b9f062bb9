"""Helpers to inspect JPEG and PNG files without decoding them, and a minimal PNG encoder."""

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_BIT_DEPTH_OFFSET = 24
_PNG_FILTER_UP = 2
JPEG_SIGNATURE = b"\xff\xd8\xff"

# JPEG markers: start of frame (SOF, which holds the dimensions), start of scan (SOS) and end of image (EOI).
FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
SCAN_MARKER, END_MARKER = 0xDA, 0xD9
_FIRST_ARITHMETIC_FRAME = 0xC9

# Matches the next segment or EOI marker, skipping stuffed bytes and restart markers.
NEXT_MARKER = re.compile(rb"\xff([^\x00\x01\xd0-\xd8\xff])")

# Once zlib buffers nearly 64 KiB, it keeps sliding its window and hash tables. A full flush before that resets it.
_STRIP_BYTES = 63 << 10


def read_header(content: bytes) -> tuple[str, int, int] | None:
    """Return the main image's format, width and height, or None if no valid dimensions can be read."""
    header = None
    if (
        content.startswith(_PNG_SIGNATURE)
        and content[12:16] == b"IHDR"
        and len(content) >= 24
    ):
        header = ("png", *struct.unpack_from(">ii", content, 16))
    elif content.startswith(JPEG_SIGNATURE):
        for marker, offset in iter_jpeg_segments(content):
            if marker in FRAME_MARKERS and len(content) >= offset + 7:
                height, width = struct.unpack_from(">HH", content, offset + 3)
                header = ("jpeg", width, height)
            if marker in FRAME_MARKERS or marker in (SCAN_MARKER, END_MARKER):
                break
    return header if header and min(header[1:]) > 0 else None


def is_complete(content: bytes) -> bool:
    """Check that an image has a valid header and an end marker, since decoders pad truncated images."""
    if read_header(content) is None:
        return False
    if content.startswith(JPEG_SIGNATURE):
        return any(marker == END_MARKER for marker, _ in iter_jpeg_segments(content))
    return any(chunk_type == b"IEND" for chunk_type, _ in iter_png_chunks(content))


def has_plausible_size(content: bytes) -> bool:
    """Check that a complete file is large enough for its declared dimensions, assuming maximum compression.

    Deflate compresses by at most 1032:1. Huffman coding needs at least one bit per 8x8 block, and a JPEG has at least
    one block per 128 pixels. Arithmetic coding has no such bound.
    """
    image_format, width, height = read_header(content)
    if image_format == "png":
        return width * height * max(
            content[_PNG_BIT_DEPTH_OFFSET], 1
        ) <= 8 * 1032 * len(content)
    frame_marker = next(
        marker for marker, _ in iter_jpeg_segments(content) if marker in FRAME_MARKERS
    )
    return frame_marker >= _FIRST_ARITHMETIC_FRAME or width * height <= 8 * 128 * len(
        content
    )


def iter_png_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the type and data of each PNG chunk."""
    offset = len(_PNG_SIGNATURE)
    while offset + 12 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        yield chunk_type, content[offset + 8 : offset + 8 + length]
        offset += 12 + length


def iter_jpeg_segments(content: bytes) -> Iterator[tuple[int, int]]:
    """Yield each JPEG marker and the offset after it, skipping segment payloads such as embedded thumbnails."""
    offset = 2
    while match := NEXT_MARKER.search(content, offset):
        start = match.end()
        yield match[1][0], start
        offset = start + int.from_bytes(content[start : start + 2], "big")


def encode_png(pixels: np.ndarray) -> bytes:
    """A PNG file of 8-bit pixels shaped (height, width, channels), with one channel or red, green and blue."""
    height, width, n_channels = pixels.shape
    chunks = [
        b"IHDR"
        + struct.pack(
            ">IIBBBBB", width, height, 8, 0 if n_channels == 1 else 2, 0, 0, 0
        ),
        b"IDAT" + b"".join(_compress_scanlines(pixels.reshape(height, -1))),
        b"IEND",
    ]
    encoded = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return _PNG_SIGNATURE + b"".join(encoded)


def _compress_scanlines(rows: np.ndarray) -> Iterator[bytes]:
    """Yield one zlib stream of Up-filtered scanlines. Row deltas compress well with RLE, avoiding a match search."""
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    line_bytes = 1 + rows.shape[1]
    rows_per_strip = max(_STRIP_BYTES // line_bytes, 1)
    for start_row in range(0, len(rows), rows_per_strip):
        strip = rows[start_row : start_row + rows_per_strip]
        scanlines = np.empty((len(strip), line_bytes), np.uint8)
        scanlines[:, 0] = _PNG_FILTER_UP
        scanlines[0, 1:] = strip[0] - rows[start_row - 1] if start_row else strip[0]
        np.subtract(strip[1:], strip[:-1], out=scanlines[1:, 1:])
        yield compressor.compress(scanlines) + compressor.flush(zlib.Z_FULL_FLUSH)
    yield compressor.flush()
