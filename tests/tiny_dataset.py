"""Builders for synthetic test rows, files and images."""

import random
import struct
import zlib
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from boxframe.frames import create_local_dataframe
from boxframe.functions.picture_bytes import encode_png
from boxframe.plans.road_dataset import IMAGE_FOLDERS
from boxframe.schemas import ANNOTATION_SCHEMA
from boxframe.streaming.feeds import (
    LABEL_DOCUMENT_SCHEMA,
    PICTURE_FILE_SCHEMA,
    PREDICTION_FILE_SCHEMA,
)

SCHEMAS = {
    "annotations": ANNOTATION_SCHEMA,
    "predictions": "pred_id BIGINT, run_name STRING, image_id STRING, category_id BIGINT, category STRING,"
    " bbox_x1 DOUBLE, bbox_y1 DOUBLE, bbox_x2 DOUBLE, bbox_y2 DOUBLE, pred_conf DOUBLE",
    "class_names": "category_id BIGINT, category STRING",
    "label_json": "file_path STRING, split STRING, modified_at TIMESTAMP, body STRING",
    "label_docs": LABEL_DOCUMENT_SCHEMA,
    "coco_files": "file_path STRING, split STRING, body STRING",
    "label_files": "file_path STRING, modified_at TIMESTAMP, body STRING",
    "prediction_files": PREDICTION_FILE_SCHEMA,
    "image_files": PICTURE_FILE_SCHEMA,
}

CLASSES = ["bus", "car", "rider"]
NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def class_names(spark: SparkSession) -> DataFrame:
    return table(spark, "class_names", list(enumerate(CLASSES)))


def make_annotation(
    annotation_id,
    box,
    image="a.jpg",
    category="car",
    split="val",
    text="clear",
    flags=(False, False),
):
    image_metadata = (split, IMAGE_FOLDERS[split], 1280, 720)
    return (
        annotation_id,
        image,
        text,
        text,
        text,
        0,
        category,
        text,
        *flags,
        *box,
        *image_metadata,
    )


def prediction(
    pred_id, box, confidence=0.9, image="a.jpg", category="car", run="first"
):
    return (
        pred_id,
        run,
        image,
        CLASSES.index(category) if category else 99,
        category,
        *box,
        confidence,
    )


def document(doc_id, image_name, categories, hours=0, split="train"):
    labels = categories and [
        (category, ("NA", False, True), (i, 0, i + 10, 10))
        for i, category in enumerate(categories)
    ]
    return (
        doc_id,
        image_name,
        split,
        NOON + timedelta(hours=hours),
        0,
        ("clear", "night", None),
        labels,
    )


def exported_object(category="car", box=(0, 0, 128, 72)) -> dict:
    return {
        "category": category,
        "attributes": {"occluded": True},
        "box2d": dict(zip(("x1", "y1", "x2", "y2"), box)),
    }


def make_exported_document(image_name, labels) -> dict:
    return {
        "name": image_name,
        "timestamp": 10,
        "attributes": {"weather": "clear"},
        "labels": labels,
    }


def make_solid_png(width: int, height: int, intensity: int = 100) -> bytes:
    return encode_png(np.full((height, width, 1), intensity, np.uint8))


def make_png(
    width,
    height,
    bit_depth,
    colour_type,
    scanlines: bytes,
    interlaced=False,
    palette=b"",
) -> bytes:
    """Build a PNG from the given scanlines, splitting the compressed data across two IDAT chunks."""
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
    )
    compressed = zlib.compress(scanlines)
    chunks = [
        b"IHDR" + header,
        *[b"PLTE" + palette] * bool(palette),
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    encoded_chunks = (
        struct.pack(f">I{len(chunk)}sI", len(chunk) - 4, chunk, zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def make_grey_jpeg(width: int, height: int, preview: bytes = b"") -> bytes:
    """Build a baseline JPEG with all pixels 128 by encoding each block as a zero DC difference and end-of-block."""

    def encode_segment(marker: int, payload: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload

    huffman_table = b"\x01" + bytes(16)
    n_blocks = -(-width // 8) * -(-height // 8)
    header = [
        encode_segment(0xE2, preview),
        encode_segment(0xDB, b"\x00" + b"\x01" * 64),
        encode_segment(
            0xC0, struct.pack(">BHH", 8, height, width) + b"\x01\x01\x11\x00"
        ),
        encode_segment(0xC4, b"\x00" + huffman_table + b"\x10" + huffman_table),
        encode_segment(0xDA, b"\x01\x01\x00\x00\x3f\x00"),
    ]
    return b"\xff\xd8" + b"".join(header) + bytes(-(-n_blocks // 4)) + b"\xff\xd9"


def scene(seed: int) -> tuple[np.ndarray, list[tuple]]:
    """Return a 96x54 image of three rectangles whose intensity encodes their class, plus their class IDs and boxes."""
    rng = random.Random(seed)
    background = rng.randrange(60, 120)
    pixels = np.full((54, 96, 1), background, np.uint8)
    objects = []
    for left in (2, 34, 66):
        class_id = rng.randrange(len(CLASSES))
        x = left + rng.randrange(6)
        y = rng.randrange(2, 20)
        x2 = x + rng.randrange(6, 22)
        y2 = y + rng.randrange(6, 22)
        pixels[y:y2, x:x2] = background + (-40, 32, 80)[class_id]
        objects.append((class_id, x, y, x2, y2))
    return pixels, objects


def make_random_box(rng: random.Random) -> tuple:
    """Sample box corners from a coarse grid so that duplicates, ties and an IoU of exactly 0.5 are common."""
    x = rng.choice([-20, 0, 0, 20, 40])
    y = rng.choice([0, 0, 20])
    return (
        x,
        y,
        x + rng.choice([-20, 0, 20, 40, 80, 80, 80, 100, 100, 120]),
        y + rng.choice([40, 80, 80, 100]),
    )


def write_tables(
    spark: SparkSession, data_dir: Path, rows_by_table: dict[str, list[tuple]]
) -> Path:
    """Write every table as Parquet. Omitted tables are empty, except class_names, which defaults to CLASSES."""
    for table_name in SCHEMAS:
        rows = rows_by_table.get(
            table_name, list(enumerate(CLASSES)) if table_name == "class_names" else []
        )
        pq.write_table(
            table(spark, table_name, rows).toArrow(), data_dir / f"{table_name}.parquet"
        )
    return data_dir
