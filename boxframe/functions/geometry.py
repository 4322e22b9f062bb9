"""Bounding box geometry as column expressions. Coordinates are never clipped, rounded or reordered."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

# COCO's exclusive upper bounds on the area of small and medium objects, in square pixels.
SMALL_AREA = 32 * 32
MEDIUM_AREA = 96 * 96


class ImageSize(NamedTuple):
    """Image dimensions in pixels."""

    width: int | Column = 1280
    height: int | Column = 720

    @classmethod
    def of_row(cls) -> ImageSize:
        """Return the image size from an annotation row's `img_width` and `img_height` columns."""
        return cls(col("img_width"), col("img_height"))


DEFAULT_IMAGE_DIMENSIONS = ImageSize()


class Box(NamedTuple):
    """Corner coordinates of a bounding box, in pixels from the top left."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, prefix: str = "bbox_") -> Box:
        """Build a box from the columns `<prefix>x1` to `<prefix>y2`."""
        return cls(*(col(prefix + name) for name in cls._fields))

    @classmethod
    def from_xywh(cls, x: Column, y: Column, w: Column, h: Column) -> Box:
        return cls(x, y, x + w, y + h)

    @property
    def width(self) -> Column:
        return self.x2 - self.x1

    @property
    def height(self) -> Column:
        return self.y2 - self.y1

    @property
    def center_x(self) -> Column:
        return (self.x1 + self.x2) / 2

    @property
    def center_y(self) -> Column:
        return (self.y1 + self.y2) / 2

    @property
    def area(self) -> Column:
        """Signed area: negative for a box that is inverted along one axis."""
        return self.width * self.height

    @property
    def is_complete(self) -> Column:
        """Whether all four coordinates are non-null."""
        return (
            self.x1.isNotNull()
            & self.y1.isNotNull()
            & self.x2.isNotNull()
            & self.y2.isNotNull()
        )

    @property
    def is_proper(self) -> Column:
        """Whether the box has positive width and height."""
        return (self.x2 > self.x1) & (self.y2 > self.y1)

    @property
    def size_class(self) -> Column:
        area = self.area
        return (
            when(area < SMALL_AREA, "small")
            .when(area < MEDIUM_AREA, "medium")
            .otherwise("large")
        )

    def xywh(self) -> Column:
        """Return the box as a COCO-format [x, y, w, h] array."""
        return array(self.x1, self.y1, self.width, self.height)

    def normalised(self, image_size: ImageSize) -> CenterBox:
        """Return the centre and size as fractions of the image size; null where the image dimension is zero."""
        width = lit(image_size.width)
        height = lit(image_size.height)
        return CenterBox(
            try_divide(self.center_x, width),
            try_divide(self.center_y, height),
            try_divide(self.width, width),
            try_divide(self.height, height),
        )

    def whole_pixels(self) -> Box:
        """Truncate the coordinates toward zero; values that overflow a 64-bit integer become null."""
        return Box(*(coord.try_cast("bigint") for coord in self))

    def named(self, prefix: str = "bbox_") -> list[Column]:
        """Return the coordinates aliased as `<prefix>x1` to `<prefix>y2`."""
        return [coord.alias(prefix + name) for name, coord in zip(self._fields, self)]


class CenterBox(NamedTuple):
    """Box centre and size normalised by the image size, the format used in label and prediction files."""

    cx: Column
    cy: Column
    w: Column
    h: Column

    @classmethod
    def of(cls, prefix: str = "") -> CenterBox:
        return cls(*(col(prefix + name) for name in cls._fields))

    def in_pixels(self, image_size: ImageSize) -> Box:
        """Scale the centre and size to pixels, then compute the corners."""
        x = self.cx * image_size.width
        half_width = self.w * image_size.width / 2
        y = self.cy * image_size.height
        half_height = self.h * image_size.height / 2
        return Box(x - half_width, y - half_height, x + half_width, y + half_height)

    def as_drawn(self, image_size: ImageSize) -> Box:
        """Compute the corners, then scale them to pixels, as label viewers do.

        This differs from `in_pixels` only by floating-point rounding, which can change the pixel a corner truncates to.
        """
        half_width, half_height = self.w / 2, self.h / 2
        return Box(
            (self.cx - half_width) * image_size.width,
            (self.cy - half_height) * image_size.height,
            (self.cx + half_width) * image_size.width,
            (self.cy + half_height) * image_size.height,
        )

    def named(self, prefix: str = "") -> list[Column]:
        return [value.alias(prefix + name) for name, value in zip(self._fields, self)]


def may_intersect(a: Box, b: Box) -> Column:
    """Return a cheap prefilter predicate that is true for every pair with an IoU above 0."""
    return (a.x1 < b.x2) & (b.x1 < a.x2) & (a.y1 < b.y2) & (b.y1 < a.y2)


def iou(a: Box, b: Box) -> Column:
    """Compute intersection over union; 0 if the boxes only touch, are empty or inverted, or have a null coordinate."""
    intersection = Box(
        greatest(a.x1, b.x1), greatest(a.y1, b.y1), least(a.x2, b.x2), least(a.y2, b.y2)
    )
    intersection_area = intersection.area
    ratio = try_divide(intersection_area, a.area + b.area - intersection_area)
    return coalesce(when(intersection.is_proper, ratio), lit(0.0))
