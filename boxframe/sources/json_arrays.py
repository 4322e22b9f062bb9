"""Parallel reader for a file containing one large JSON array, such as a split exported by a labelling tool.

The array is split at the last top-level comma in each byte range.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, size

from boxframe.frames import inline_or_materialize, materialize
from boxframe.functions.strict_json import parse_json_strict
from boxframe.operators.joins import join_lookup, union_all
from boxframe.sources.folders import read_extents, read_in_parts
from boxframe.sources.json_ranges import locate_ranges, map_ranges


def read_json_arrays(spark: SparkSession, location: str) -> DataFrame:
    """Return a file table with large arrays split into smaller ones, each with its starting index in `first_item`.

    A large file that is not a valid array produces a single row with an empty body.
    """
    whole_files, parts = read_in_parts(spark, location, _split_json_arrays)
    whole_files = whole_files.selectExpr("* EXCEPT (body)", "0 AS first_item", "body")
    return whole_files if parts is None else union_all(whole_files, parts)


def _split_json_arrays(files: DataFrame, root: str) -> DataFrame:
    parts = read_extents(
        materialize(_compute_item_extents(files, root)), root
    ).withColumn(
        "body",
        expr("concat(if(offset = 0, '', '['), string(content), if(is_last, '', ']'))"),
    )
    n_parsed = size(parse_json_strict(col("body"), "ARRAY<STRING>"))
    is_valid = n_parsed.eqNullSafe(col("n_items")) | expr("offset = 0 AND is_last")
    corrupt_files = inline_or_materialize(
        parts.where(~is_valid).select("file_path").distinct()
    )
    valid_parts = join_lookup(parts, corrupt_files, ["file_path"], "left_anti").select(
        "file_path", "first_item", "body"
    )
    return union_all(valid_parts, corrupt_files.withColumn("body", lit("")))


def _compute_item_extents(files: DataFrame, root: str) -> DataFrame:
    """Return the extents between the last top-level commas of consecutive byte ranges, with their `n_items`."""

    def find_commas(
        path: str, start: int, syntax: np.ndarray, depth: np.ndarray
    ) -> Iterator[tuple]:
        if len(commas := np.flatnonzero((syntax == ord(",")) & (depth == 1))):
            yield path, start + int(commas[-1]), len(commas), False

    schema = "file_path STRING, end BIGINT, n_items INT, is_last BOOLEAN"
    extent_ends = map_ranges(locate_ranges(files, root), root, find_commas, schema)
    file_window = Window.partitionBy("file_path").orderBy("end")
    return (
        extent_ends.union(files.selectExpr("file_path", "n_bytes", "1", "true"))
        .withColumn("offset", lag("end", 1, -1).over(file_window) + 1)
        .withColumn("first_item", F.sum("n_items").over(file_window) - col("n_items"))
        .withColumn("n_bytes", col("end") - col("offset"))
    )
