"""JSON Lines reader that relies on Spark's file scan for input splitting and decompression."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from boxframe.frames import inline_or_materialize, materialize_as_parquet
from boxframe.functions.strict_json import parse_json_strict
from boxframe.operators.joins import join_lookup
from boxframe.storage import qualify_path

_JSON_LINES_SUFFIX = re.compile(r"\.(jsonl|ndjson)(\.(gz|bz2))?/*$")
_URI_AUTHORITY = r"^[^/]*(//[^/]*)?"


def is_json_lines(location: str) -> bool:
    """Return whether a file or folder name has a JSON Lines extension."""
    return bool(_JSON_LINES_SUFFIX.search(location))


def read_json_lines(spark: SparkSession, location: str, value_type: str) -> DataFrame:
    """Return one row per non-blank line, with its relative `file_path`, zero-based `line_no` and parsed `value`.

    A line that isn't exactly one value of `value_type` has a null value and keeps its text in `corrupt_record`. Lines
    are read as text because Spark's JSON source drops anything after a line's first value and expands an array into
    multiple rows. As with any Spark scan, files whose names start with '_' or '.' are skipped.
    """
    block_keys = ["address", "block_start"]
    scanned = spark.read.text(location, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("address"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("place"),
        parse_json_strict(col("value"), value_type).alias("parsed"),
        col("value").alias("text"),
    )
    lines = materialize_as_parquet(
        scanned.withColumn("text", when(isnull("parsed"), col("text")))
    )

    # Row IDs are consecutive within a block, so per-block counts give line numbers without shuffling the lines.
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("address").orderBy("block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select(
            *block_keys,
            _relative_file_path(spark, location).alias("file_path"),
            (cumulative_lines - 1 - col("last_place")).alias("shift")
        )
    )
    non_blank_lines = lines.where(isnotnull("parsed") | col("text").rlike(r"\S"))
    return join_lookup(
        non_blank_lines, inline_or_materialize(block_offsets), block_keys, "inner"
    ).selectExpr(
        "file_path",
        "place + shift AS line_no",
        "parsed AS value",
        "text AS corrupt_record",
    )


def _relative_file_path(spark: SparkSession, location: str) -> Column:
    """Return the scanned file's `address` relative to `location`, or its name if `location` is the file itself."""
    root = re.sub(_URI_AUTHORITY, "", qualify_path(spark, location)).rstrip("/")
    path = url_decode(
        replace(regexp_replace("address", _URI_AUTHORITY, ""), lit("+"), lit("%2B"))
    )
    return when(path == root, lit(root.rpartition("/")[2])).otherwise(
        substr(path, lit(len(root) + 2))
    )
