"""Path conventions that map between images, label files and prediction files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    endswith,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
)

ColumnOrStr = Column | str


def _replace(text: ColumnOrStr, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def file_name(path: ColumnOrStr) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrStr) -> Column:
    """Return the path up to its last '/', or an empty string if it has none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def stem(name: ColumnOrStr) -> Column:
    """Return a file name without its last extension."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def image_file(
    image_path: ColumnOrStr = "image_path", image_id: ColumnOrStr = "image_id"
) -> Column:
    """Build an image's file path from its folder and ID."""
    return concat(image_path, lit("/"), image_id)


def label_folder(image_folder: str) -> str:
    """Return the label folder that corresponds to an image folder."""
    return image_folder.replace("images", "labels")


def label_file_path(
    image_path: ColumnOrStr = "image_path", image_id: ColumnOrStr = "image_id"
) -> Column:
    """Build an image's label path: every 'images' in the folder becomes 'labels', and every '.jpg' in the ID '.txt'."""
    return image_file(
        _replace(image_path, "images", "labels"), _replace(image_id, ".jpg", ".txt")
    )


def text_file_path(folder: ColumnOrStr, image_file_path: ColumnOrStr) -> Column:
    """Build the path `<folder>/<image stem>.txt`."""
    return concat(folder, lit("/"), stem(file_name(image_file_path)), lit(".txt"))


def is_box_file(path: ColumnOrStr) -> Column:
    """Check whether a path has the '.txt' extension of a label or prediction file (case-sensitive)."""
    return endswith(path, lit(".txt"))


def image_name_from_box_file(path: ColumnOrStr) -> Column:
    """Return the image file name that corresponds to a label or prediction file."""
    return _replace(file_name(path), ".txt", ".jpg")
