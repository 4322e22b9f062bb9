"""Parsers for raw label exports: image documents stored as a JSON array or as JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from boxframe.functions.strict_json import parse_json_elements, parse_json_strict
from boxframe.operators.documents import FLAT_FIELDS, explode_labels
from boxframe.schemas import require_columns

_LABELS_TYPE = """ARRAY<STRUCT<
    category: STRING,
    attributes: STRUCT<{color}: STRING, occluded: BOOLEAN, truncated: BOOLEAN>,
    box2d: STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE>>>"""

DOCUMENT_TYPE = f"""STRUCT<
    name: STRING,
    timestamp: BIGINT,
    attributes: STRUCT<weather: STRING, timeofday: STRING, scene: STRING>,
    labels: {_LABELS_TYPE.format(color="trafficLightColor")}>"""

_DOCUMENT_REJECT_REASON_EXPR = """CASE
    WHEN is_unreadable THEN 'file_not_a_json_array'
    WHEN document IS NULL THEN 'document_malformed'
    WHEN document.name IS NULL THEN 'document_without_name'
    WHEN document.timestamp IS NULL THEN 'document_without_timestamp'
    WHEN document.attributes IS NULL THEN 'document_without_attributes'
END"""

_OBJECT_REJECT_REASON_EXPR = """CASE
    WHEN object_no IS NULL THEN NULL
    WHEN label.category IS NULL THEN 'object_without_category'
    WHEN label.attributes IS NULL THEN 'object_without_attributes'
    WHEN label.box2d.x1 + label.box2d.y1 + label.box2d.x2 + label.box2d.y2 IS NULL THEN 'object_without_box'
END"""


def parse_label_exports(files: DataFrame) -> DataFrame:
    """Parse `read_json_arrays` output with a `split` column into rows keyed by `file_path`, `doc_no` and `object_no`.

    A rejected file, document or object produces one row with a `reason`, which is null for valid rows.
    Each body is parsed once, with no shuffle.
    """
    require_columns(files, ["file_path", "first_item", "split", "body"], "label files")
    body = col("body")
    parsed_array = parse_json_strict(body, f"ARRAY<{DOCUMENT_TYPE}>")
    # Fall back to per-element parsing so that a type mismatch in one document doesn't discard the others.
    parsed_elements = parse_json_elements(
        parse_json_strict(body, "ARRAY<STRING>"), DOCUMENT_TYPE
    )
    return _validate_and_flatten(
        files.select(
            "file_path",
            "first_item",
            "split",
            coalesce(parsed_array, parsed_elements).alias("documents"),
        )
        .selectExpr("*", "documents IS NULL AS is_unreadable")
        .selectExpr(
            "* EXCEPT (documents)", "posexplode_outer(documents) AS (doc_no, document)"
        )
        .where("is_unreadable OR doc_no IS NOT NULL")
        .withColumn("doc_no", expr("int(first_item + doc_no)"))
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Like `parse_label_exports`, but for `read_json_lines` output of `DOCUMENT_TYPE` with a `split` column.

    `doc_no` is the line number. A malformed line doesn't affect other lines: it produces a row with the `reason`
    'document_malformed' and its text in `corrupt_record`.
    """
    require_columns(
        lines,
        ["file_path", "line_no", "split", "value", "corrupt_record"],
        "label lines",
    )
    documents = lines.selectExpr(
        "*", "line_no AS doc_no", "value AS document", "false AS is_unreadable"
    )
    return _validate_and_flatten(documents, "corrupt_record")


def _validate_and_flatten(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    validated = documents.selectExpr(
        "file_path",
        "doc_no",
        "split",
        *passthrough_cols,
        "document.name",
        "document.timestamp AS timestamp_ms",
        "document.attributes",
        f"CAST(document.labels AS {_LABELS_TYPE.format(color='traffic_light_color')}) AS labels",
        f"{_DOCUMENT_REJECT_REASON_EXPR} AS reason",
    )
    return explode_labels(
        validated.withColumn("labels", expr("if(reason IS NULL, labels, NULL)"))
    ).selectExpr(
        "file_path",
        "doc_no",
        "object_no",
        *FLAT_FIELDS,
        f"coalesce(reason, {_OBJECT_REJECT_REASON_EXPR}) AS reason",
        *passthrough_cols,
    )
