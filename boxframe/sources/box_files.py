"""Parse per-image text files with one bounding box per line.

A label line is `class cx cy w h` and a prediction line is `class cx cy w h confidence`, with center and size
normalized to the image dimensions. Fields are separated by spaces or tabs, which may also lead or trail the line.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    split,
    struct,
    transform,
    when,
)

from boxframe.functions.geometry import DEFAULT_IMAGE_DIMENSIONS, CenterBox, ImageSize
from boxframe.functions.paths import (
    file_name,
    image_name_from_box_file,
    is_box_file,
    parent_folder,
)
from boxframe.operators.classes import decode_classes
from boxframe.schemas import UNKNOWN_CLASS, require_columns

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_FIELD_SEPARATOR = r"[ \t]"


class LineFormat(NamedTuple):
    """The format of a valid line: a class ID followed by the named numeric fields."""

    class_pattern: str
    numbers: tuple[str, ...]

    def tokens(self, line: Column) -> Column:
        """Tokenize a line, or return null if it doesn't match this format."""
        pattern = rf"\A{_FIELD_SEPARATOR}*+{self.class_pattern}(?:{_FIELD_SEPARATOR}++{_NUMBER}){{{len(self.numbers)}}}{_FIELD_SEPARATOR}*+\z"
        normalized_line = replace(line, lit("\t"), lit(" "))
        return when(line.rlike(pattern), array_remove(split(normalized_line, " "), ""))

    def values(self, tokens: Column) -> dict[str, Column]:
        """Cast the tokens to a class ID, truncated toward zero, and the numeric fields."""
        category_id = coalesce(
            tokens[0].try_cast("bigint"), tokens[0].cast("double").try_cast("bigint")
        )
        numbers = {
            name: tokens[i].cast("double")
            for i, name in enumerate(self.numbers, start=1)
        }
        return {"category_id": category_id, **numbers}

    def is_good(self, values: dict[str, Column] | Column) -> Column:
        """Return whether the line matched this format and none of its values overflowed."""
        max_abs_value = greatest(*(F.abs(values[name]) for name in self.numbers))
        return values["category_id"].isNotNull() & (max_abs_value < float("inf"))


LABEL_LINE = LineFormat(_INTEGER, ("cx", "cy", "w", "h"))
PREDICTION_LINE = LineFormat(_NUMBER, ("cx", "cy", "w", "h", "pred_conf"))


def split_lines(column: str = "body") -> Column:
    """Split a text column on LF or CRLF. The trailing newline is optional, and empty text gives an empty array."""
    trailing_newline_length = (
        rf"int(endswith({column}, '\n')) + int(endswith({column}, '\r\n'))"
    )
    lines = rf"split(replace(left({column}, length({column}) - ({trailing_newline_length})), '\r\n', '\n'), '\n')"
    return expr(f"if({column} = '', array(), {lines})")


def parse_lines(
    files: DataFrame, line_format: LineFormat, keep_empty_files: bool = False
) -> DataFrame:
    """Explode each `body` into one row per `line`, with its zero-based `line_no` and parsed values.

    Invalid lines get the `reason` 'bad_line'. With `keep_empty_files`, an empty file gives a row with null line columns.
    """
    require_columns(files, ["body"], "box files")
    passthrough_columns = [name for name in files.columns if name != "body"]
    explode = posexplode_outer if keep_empty_files else posexplode
    values = line_format.values(col("tokens"))
    is_invalid = col("line").isNotNull() & ~line_format.is_good(
        {name: col(name) for name in values}
    )
    return (
        files.select(
            *passthrough_columns, explode(split_lines()).alias("line_no", "line")
        )
        .withColumn("tokens", line_format.tokens(col("line")))
        .withColumns(values)
        .withColumn("reason", when(is_invalid, "bad_line"))
        .drop("tokens")
    )


def parse_valid_lines(line_format: LineFormat) -> Column:
    """Parse the valid lines of `body` into an array of structs, in file order."""
    tokens = transform(split_lines(), line_format.tokens)
    parsed = transform(
        tokens,
        lambda line: struct(
            *(value.alias(name) for name, value in line_format.values(line).items())
        ),
    )
    return F.filter(parsed, line_format.is_good)


def parse_box_files(
    files: DataFrame,
    line_format: LineFormat,
    class_names: DataFrame,
    image_size: ImageSize = DEFAULT_IMAGE_DIMENSIONS,
    unlisted: str | None = UNKNOWN_CLASS,
) -> DataFrame:
    """Parse a file table's `.txt` files into pixel boxes with class names. See `parse_lines` for invalid lines.

    `folder` is the name of the file's parent folder, which for label files is the split.
    """
    require_columns(files, ["file_path", "body"], "box files")
    box_files = files.where(is_box_file("file_path")).select(
        "file_path",
        file_name(parent_folder("file_path")).alias("folder"),
        image_name_from_box_file("file_path").alias("image_id"),
        "body",
    )
    lines = decode_classes(parse_lines(box_files, line_format), class_names, unlisted)
    return lines.select("*", *CenterBox.of().in_pixels(image_size).named())
