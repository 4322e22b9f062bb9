"""Column names, schema definitions and input validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SPLITS = ("train", "val")
CORNERS = ("bbox_x1", "bbox_y1", "bbox_x2", "bbox_y2")
CONDITIONS = ("weather", "timeofday", "scene")
OBJECT_ATTRIBUTES = ("traffic_light_color", "occluded", "truncated")

# Composite keys that identify a prediction and a ground-truth box within a run.
PREDICTION_KEY = ["run_name", "image_id", "pred_id"]
TRUTH_KEY = ["run_name", "image_id", "annotation_id"]

# Fallback name for class ids missing from the class list.
UNKNOWN_CLASS = "Unknown"

# Columns produced for each object when a label document is flattened.
FLAT_COLUMNS = (
    "image_id",
    *CONDITIONS,
    "timestamp_ms",
    "category",
    *OBJECT_ATTRIBUTES,
    *CORNERS,
    "split",
)

ANNOTATION_SCHEMA = """
    annotation_id BIGINT, image_id STRING, weather STRING, timeofday STRING, scene STRING,
    timestamp_ms BIGINT, category STRING, traffic_light_color STRING, occluded BOOLEAN, truncated BOOLEAN,
    bbox_x1 DOUBLE, bbox_y1 DOUBLE, bbox_x2 DOUBLE, bbox_y2 DOUBLE,
    split STRING, image_path STRING, img_width INT, img_height INT
"""


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "input"
) -> None:
    """Fail fast with a ValueError listing any of `columns` that are missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"Missing required columns in {table}: {', '.join(missing)}")


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def require_split(split: str) -> str:
    """Return `split`, raising ValueError if it is not a known split name."""
    if split not in SPLITS:
        raise ValueError(
            f"Unknown split {split!r}: expected one of {', '.join(SPLITS)}"
        )
    return split
