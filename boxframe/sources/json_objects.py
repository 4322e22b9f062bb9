"""Parallel reader for a file containing one large JSON object with a few long arrays, such as a COCO document.

The file is split at the commas between its members, and once per byte range at a comma between the items of a member.
Each extent is wrapped in its member's prefix, such as `"images": [`, and any missing closing brackets to form a small
standalone JSON object. The file is valid if and only if all of these objects are.
"""

import json
import re
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from boxframe.frames import materialize, spread_by
from boxframe.operators.joins import union_all
from boxframe.operators.rowwise import map_rows
from boxframe.sources.folders import split_large_rows, is_packed, read_in_parts
from boxframe.sources.json_ranges import locate_ranges, map_ranges
from boxframe.sources.tables import read_parquet, repartition_to_cores
from boxframe.storage import Folder

_DELIMITER_SCHEMA = (
    "file_path STRING, position BIGINT, mark STRING, closer STRING, n_commas BIGINT"
)
_PART_SCHEMA = "file_path STRING, member STRING, member_start BIGINT, first_item BIGINT, content BINARY"
_FIRST_KEY = re.compile(rb'\s*\{\s*("(?:[^"\\]|\\.)*")')


def read_json_objects(spark: SparkSession, location: str) -> DataFrame:
    """Return a file table with large objects split into smaller ones. If any are split, `is_part` flags their rows.

    A part holds a slice of one `member`, starting at `first_item`; `member_start` distinguishes duplicate keys.
    A large file that is not valid JSON produces at least one invalid part.
    """
    if is_packed(location):
        return split_large_objects(read_parquet(spark, location))
    return _union_files_and_parts(*read_in_parts(spark, location, _split_json_objects))


def split_large_objects(df: DataFrame) -> DataFrame:
    """Split large objects like `read_json_objects`, given a file table scan with a `body` or UTF-8 `content` column."""
    files = (
        df
        if "file_path" in df.columns
        else df.withColumnRenamed("file_name", "file_path")
    )
    if "body" not in files.columns:
        files = files.selectExpr("* EXCEPT (content)", "string(content) AS body")
    whole_files, parts = split_large_rows(files, _split_json_objects)
    return _union_files_and_parts(repartition_to_cores(whole_files), parts)


def _union_files_and_parts(
    whole_files: DataFrame, parts: DataFrame | None
) -> DataFrame:
    if parts is None:
        return whole_files
    return union_all(
        whole_files.withColumn("is_part", lit(False)),
        parts.withColumn("is_part", lit(True)),
    )


def _split_json_objects(files: DataFrame, root: str) -> DataFrame:
    ranges = materialize(locate_ranges(files, root))
    balanced_files = files.join(
        ranges.where("is_balanced AND start = 0"), "file_path", "left_semi"
    )
    delimiters = map_ranges(
        ranges.where("is_balanced"), root, _find_delimiters, _DELIMITER_SCHEMA
    )
    extents = _delimiters_to_extents(
        delimiters.union(
            balanced_files.selectExpr("file_path", "n_bytes", "'end'", "NULL", "0")
        )
    )

    def read_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        folder = Folder(root)
        for path, member_start, first_item, *extent in rows:
            content = _read_extent_as_object(folder, path, member_start, *extent)
            yield path, _first_key(content), member_start, first_item, content

    return union_all(
        map_rows(spread_by(extents), read_parts, _PART_SCHEMA).selectExpr(
            "* EXCEPT (content)", "string(content) AS body"
        ),
        ranges.where("NOT is_balanced AND start = 0").selectExpr(
            "file_path", "'' AS body"
        ),
    )


def _find_delimiters(
    path: str, start: int, syntax: np.ndarray, depth: np.ndarray
) -> Iterator[tuple]:
    """Yield a range's commas between members, plus each member's opening bracket and last comma between items."""
    member_commas, item_commas = (
        np.flatnonzero((syntax == ord(",")) & (depth == level)) for level in (1, 2)
    )
    for position in member_commas.tolist():
        yield path, start + position, "member", None, 0
    for opener, closer in ("[]", "{}"):
        for position in np.flatnonzero((syntax == ord(opener)) & (depth == 2)).tolist():
            yield path, start + position, "opening", closer, 0
    for commas in filter(
        len, np.split(item_commas, np.searchsorted(item_commas, member_commas))
    ):
        yield path, start + int(commas[-1]), "item", None, len(commas)


def _delimiters_to_extents(delimiters: DataFrame) -> DataFrame:
    """Return the extent before each split point. A file has about one delimiter per range, so one task can sort them."""
    preceding_rows = (
        "ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    by_file = "PARTITION BY file_path"
    by_member = "PARTITION BY file_path, member_start"

    def offset_after_last(condition: str) -> str:
        return f"coalesce(max(if({condition}, position, NULL)) OVER ({by_file} {preceding_rows}) + 1, 0)"

    start_exprs = {
        "member_start": offset_after_last("mark = 'member'"),
        "offset": offset_after_last("mark != 'opening'"),
    }
    return (
        delimiters.withColumns(
            {name: F.expr(expr) for name, expr in start_exprs.items()}
        )
        .withColumn(
            "first_item",
            F.expr(f"coalesce(sum(n_commas) OVER ({by_member} {preceding_rows}), 0)"),
        )
        .withColumn(
            "opening",
            F.expr(
                f"min(if(mark = 'opening', struct(position, closer), NULL)) OVER ({by_member})"
            ),
        )
        .where("mark != 'opening'")
        .select(
            "file_path",
            "member_start",
            "first_item",
            "opening",
            "offset",
            "position",
            "mark",
        )
    )


def _read_extent_as_object(
    folder: Folder,
    path: str,
    member_start: int,
    opening: dict,
    start: int,
    end: int,
    delimiter_type: str,
) -> bytes:
    """Read an extent as a standalone JSON object. Return empty bytes if a boundary comma has no adjacent value."""
    content = folder.read(path, start, end - start).strip(b" \t\r\n")
    if not content or content[0] in b"]}" or content[-1] in b"[{":
        return b""
    prefix = (
        folder.read(path, member_start, opening["position"] + 1 - member_start)
        if start > member_start
        else b""
    )
    suffix = opening["closer"].encode() if delimiter_type == "item" else b""
    return b"".join(
        [
            b"{" if member_start else b"",
            prefix,
            content,
            suffix,
            b"" if delimiter_type == "end" else b"}",
        ]
    )


def _first_key(content: bytes) -> str | None:
    if match := _FIRST_KEY.match(content):
        with suppress(ValueError):
            return json.loads(match[1]).encode().decode()
    return None
