"""Image header parsing and pixel decoding on executors."""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boxframe.frames import materialize
from boxframe.functions.jpeg import decode_jpeg
from boxframe.functions.paths import file_name, parent_folder
from boxframe.functions.picture_bytes import (
    has_plausible_size,
    is_complete,
    read_header,
)
from boxframe.functions.png import decode_png
from boxframe.operators.rowwise import map_rows
from boxframe.schemas import require_columns

Pixels = np.ndarray
"""8-bit array of shape (height, width, channels), either greyscale or RGB."""

Picture = tuple[dict, Pixels | None]
"""A file's columns excluding `content`, and its pixels (None if the file is truncated or fails to decode)."""

Decoder = Callable[[bytes], Pixels]
PictureFunction = Callable[[dict, Pixels | None], Iterable[tuple]]

# Session config key that selects the decoder for all executors: 'builtin', or 'pillow', which is fast on photographs.
DECODER_SETTING = "spark.boxframe.decoder"

# Exceptions that decoders raise on corrupt data.
_DECODE_ERRORS = (
    OSError,
    ValueError,
    LookupError,
    ArithmeticError,
    struct.error,
    zlib.error,
)


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    """Return the files directly in `folder`. The prefix filter lets a scan of packed files skip row groups."""
    return files.where(
        col("file_path").startswith(folder) & (parent_folder("file_path") == folder)
    )


def catalog_pictures(files: DataFrame) -> DataFrame:
    """Return each file's name and size, plus format and dimensions if its header is readable. Supports streaming."""
    require_columns(files, ["file_path", "content"], "picture files")

    def extract_metadata(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (path, len(content), *(read_header(content) or (None, None, None)))
            for path, content in rows
        )

    schema = (
        "file_path STRING, n_bytes BIGINT, image_format STRING, width INT, height INT"
    )
    return map_rows(
        files.select("file_path", "content"), extract_metadata, schema
    ).select(
        "file_path",
        file_name("file_path").alias("image_id"),
        "n_bytes",
        "image_format",
        "width",
        "height",
    )


def map_pictures(
    files: DataFrame,
    function: PictureFunction,
    schema: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Apply `function` to each `Picture` and materialize the rows it yields."""

    def process_partition(pictures: Iterator[Picture]) -> Iterator[tuple]:
        return (row for picture in pictures for row in function(*picture))

    return map_picture_stream(files, process_partition, schema, decoder)


def map_picture_stream(
    files: DataFrame,
    function: Callable[[Iterator[Picture]], Iterable[tuple]],
    schema: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Apply `function` to each partition's `Picture` iterator and materialize the rows it yields.

    Images are decoded lazily in the task that scans them. If `decoder` is omitted, the session's `DECODER_SETTING`
    selects one, so the pixels never depend on which executor runs the task.
    """
    require_columns(files, ["file_path", "content"], "picture files")
    columns = files.columns
    resolved_decoder = decoder or get_decoder(
        files.sparkSession.conf.get(DECODER_SETTING, "builtin")
    )

    def decode(rows: Iterator[tuple]) -> Iterator[Picture]:
        for row in rows:
            record = dict(zip(columns, row))
            yield record, _try_decode(record.pop("content"), resolved_decoder)

    return materialize(map_rows(files, lambda rows: function(decode(rows)), schema))


def get_decoder(name: str) -> Decoder:
    decoders = {"builtin": decode_plainly, "pillow": decode_with_pillow}
    if name not in decoders:
        raise ValueError(
            f"{DECODER_SETTING} must be one of {', '.join(decoders)}, not {name!r}"
        )
    return decoders[name]


def decode_plainly(content: bytes) -> Pixels:
    """Decode a JPEG or PNG file using only NumPy."""
    return decode_png(content) if content.startswith(b"\x89") else decode_jpeg(content)


def decode_with_pillow(content: bytes) -> Pixels:
    from PIL import Image

    Image.MAX_IMAGE_PIXELS = None
    image = Image.open(BytesIO(content))
    if image.mode.startswith("I"):
        return decode_png(
            content
        )  # Pillow would clip 16-bit greyscale instead of scaling it.
    return np.asarray(image if image.mode == "L" else image.convert("RGB"))


def _try_decode(content: bytes, decoder: Decoder) -> Pixels | None:
    if not is_complete(content) or not has_plausible_size(content):
        return None
    try:
        return np.atleast_3d(decoder(content))
    except _DECODE_ERRORS:
        return None
