"""Parallel structural scan of a large JSON file, split into byte ranges.

A range read in isolation has an unknown nesting depth and may or may not start inside a string. Each range is
therefore summarised for both cases, and a running sum over the summaries resolves its initial parser state.
"""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from boxframe.frames import spread_by
from boxframe.limits import JSON_PART_BYTES
from boxframe.operators.rowwise import map_rows
from boxframe.storage import Folder

_ESCAPE = re.compile(rb"\\.", re.DOTALL)

RangeFunction = Callable[[str, int, np.ndarray, np.ndarray], Iterable[tuple]]
"""Callback taking a file path, a range's start offset, its bytes with strings masked, and the depth after each byte."""


def locate_ranges(files: DataFrame, root: str) -> DataFrame:
    """Return each range's `start` offset, initial state (`in_string`, `depth`), and whether its file `is_balanced`."""
    size = JSON_PART_BYTES.of(files)

    def summarise_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for path, start in ranges:
            _, quoted, depth_deltas = _scan_json_structure(
                Folder(root), path, start, size
            )
            yield path, start, int(quoted[-1]), int(depth_deltas[~quoted].sum()), int(
                depth_deltas[quoted].sum()
            )

    over_preceding = "OVER (PARTITION BY file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_file = "OVER (PARTITION BY file_path)"
    delta_expr = "if(in_string, if_inside, if_outside)"
    ranges = spread_by(
        files.selectExpr(
            "file_path", f"explode(sequence(0, n_bytes - 1, {size}L)) AS start"
        )
    )
    return (
        map_rows(
            ranges,
            summarise_ranges,
            "file_path STRING, start BIGINT, n_quotes INT, if_outside INT, if_inside INT",
        )
        .withColumn(
            "in_string", expr(f"coalesce(sum(n_quotes) {over_preceding}, 0) % 2 = 1")
        )
        .withColumn("depth", expr(f"coalesce(sum({delta_expr}) {over_preceding}, 0)"))
        .withColumn(
            "is_balanced",
            expr(
                f"sum(n_quotes) {over_file} % 2 = 0 AND sum({delta_expr}) {over_file} = 0"
            ),
        )
        .select(
            "file_path",
            "start",
            lit(size).alias("size"),
            "in_string",
            "depth",
            "is_balanced",
        )
    )


def map_ranges(
    ranges_df: DataFrame, root: str, function: RangeFunction, schema: str
) -> DataFrame:
    """Apply `function` to each range from `locate_ranges` and return the rows it yields."""

    def process_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for path, start, size, in_string, depth in ranges:
            data, quoted, depth_deltas = _scan_json_structure(
                Folder(root), path, start, size
            )
            outside_string = quoted == in_string
            yield from function(
                path,
                start,
                data * outside_string,
                depth + np.cumsum(depth_deltas * outside_string),
            )

    return map_rows(spread_by(ranges_df.drop("is_balanced")), process_ranges, schema)


def _scan_json_structure(
    folder: Folder, path: str, start: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-byte arrays for a range: the value, whether the running quote count is odd, and the depth delta."""
    n_backslashes = 0
    while (
        n_backslashes < start
        and folder.read(path, start - n_backslashes - 1, 1) == b"\\"
    ):
        n_backslashes += 1
    unescaped = _ESCAPE.sub(
        b"__", folder.read(path, start - n_backslashes, size + n_backslashes)
    )
    data = np.frombuffer(unescaped, np.uint8)[n_backslashes:]
    depth_deltas = np.isin(data, list(b"[{")).astype(np.int8) - np.isin(
        data, list(b"]}")
    )
    return data, np.logical_xor.accumulate(data == ord('"')), depth_deltas
