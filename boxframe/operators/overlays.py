"""Build and draw bounding-box overlays, as outlines or as rasterised bitmasks (stencils)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    struct,
)

from boxframe.functions.drawing import COLORS, captions, color_copy, outline
from boxframe.functions.geometry import Box
from boxframe.operators.joins import union_all

_EDGES = """stack(4,
    0, y1, least(x1, x2), greatest(x1, x2),
    0, y2, least(x1, x2), greatest(x1, x2),
    1, x1, least(y1, y2), greatest(y1, y2),
    1, x2, least(y1, y2), greatest(y1, y2)) AS (upright, line, first, last)"""

_EDGE_BITMASK = """shiftleft(-1L, int(greatest(first - 64 * word, 0)))
    & shiftrightunsigned(-1L, int(63 - least(last - 64 * word, 63)))"""


def overlay_rectangles(annotations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return ground-truth boxes in green and predictions in red, with corners truncated to whole pixels."""
    box = Box.of()
    rectangles = union_all(
        annotations.where(box.is_complete).selectExpr(
            "*", "'truth' source", "'green' color", "annotation_id row_id"
        ),
        predictions.selectExpr(
            "*", "'prediction' source", "'red' color", "pred_id row_id"
        ),
    )
    metadata_columns = ["source", "row_id", "run_name", "image_id", "category", "color"]
    return rectangles.select(
        *metadata_columns, *box.whole_pixels().named(""), "pred_conf"
    )


def class_color(category_id: str) -> Column:
    """Map each class id to a colour name."""
    return get(
        lit(list(COLORS)),
        pmod(coalesce(category_id, lit(-1)), lit(len(COLORS))).cast("int"),
    )


def list_outlines(rectangles: DataFrame, key: str = "image_id") -> DataFrame:
    """Collect the distinct rectangles per `key` into `outlines`, in draw order. Intended for small groups."""
    outlines = sort_array(
        collect_set(array(_layer(), *Box.of("")).cast("array<double>"))
    )
    return (
        rectangles.where(Box.of("").is_complete)
        .groupBy(key)
        .agg(outlines.alias("outlines"))
    )


def list_captions(rectangles: DataFrame, key: str = "image_id") -> DataFrame:
    """Collect the distinct captions per `key` with position and colour. Intended for individual label files."""
    caption_structs = sort_array(collect_set(struct("x1", "y1", "caption", "color")))
    return (
        rectangles.where(Box.of("").is_complete)
        .groupBy(key)
        .agg(caption_structs.alias("captions"))
    )


def build_stencils(rectangles: DataFrame, key: str = "image_id") -> DataFrame:
    """Merge the rectangles per `key` into a `stencil` bitmask. Requires the image's `width` and `height` columns.

    Outlines are rasterised into 64-bit words that are OR-ed together before and after the shuffle, so stencil
    size is bounded by image size regardless of the number of rectangles.
    """
    dimension_by_corner = {"x1": "width", "y1": "height", "x2": "width", "y2": "height"}
    clamped = rectangles.dropna(subset=list(dimension_by_corner)).withColumns(
        {
            corner: expr(f"bigint(least(greatest({corner}, -1), {dimension}))")
            for corner, dimension in dimension_by_corner.items()
        }
    )
    return (
        clamped.selectExpr(key, "color", "width", "height", _EDGES)
        .withColumn("first", expr("greatest(first, 0)"))
        .withColumn("last", expr("least(last, if(upright = 1, height, width) - 1)"))
        .where("first <= last AND line >= 0 AND line < if(upright = 1, width, height)")
        .withColumn("word", expr("explode(sequence(first div 64, last div 64))"))
        .groupBy(key, _layer(), "upright", "line", "word")
        .agg(bit_or(expr(_EDGE_BITMASK)).alias("bits"))
        .groupBy(key)
        .agg(
            expr(
                "sort_array(collect_list(array(layer, upright, line, word, bits))) AS stencil"
            )
        )
    )


def _layer() -> Column:
    return array_position(lit(list(COLORS)), col("color")).alias("layer")


def draw_overlays(pixels: np.ndarray, overlays: dict, thickness: int) -> np.ndarray:
    """Draw any `outlines`, `stencil` and `captions` in `overlays` on a colour copy of the image and return it."""
    canvas = color_copy(pixels)
    for layer_id, *corners in overlays.get("outlines") or []:
        outline(canvas, corners, list(COLORS)[int(layer_id) - 1], thickness)
    layer, vertical, line, word, bits = (
        np.array(overlays.get("stencil") or [], np.int64).reshape(-1, 5).T
    )
    entry_idx, bit_idx = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    for layer_id in np.unique(layer):
        for is_vertical, view in enumerate((canvas, canvas.swapaxes(0, 1))):
            mask = (layer[entry_idx] == layer_id) & (vertical[entry_idx] == is_vertical)
            rows = line[entry_idx[mask]]
            cols = 64 * word[entry_idx[mask]] + bit_idx[mask]
            for offset in range(thickness):
                view[np.minimum(rows + offset, len(view) - 1), cols] = list(
                    COLORS.values()
                )[layer_id - 1]
    captions(
        canvas, [tuple(caption.values()) for caption in overlays.get("captions") or []]
    )
    return canvas
