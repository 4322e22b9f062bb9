"""Write text files with explicit names, such as one label file per image.

Each file is written by a single task, regardless of size. So that this task only has to copy bytes, lines are
first formatted, sorted and concatenated into bounded-size chunks (*pieces*) across the cluster, then streamed
into the file. Chunks of large files are sorted in parallel and staged as part files, which the writer concatenates.
No task holds or sorts an entire large file, either when writing it or when reading it back.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from boxframe.frames import inline_or_materialize, materialize, spread_by
from boxframe.limits import EXTENT_BYTES, LARGE_FILE_BYTES
from boxframe.operators.joins import join_lookup
from boxframe.operators.rowwise import map_rows
from boxframe.session import shared_folder
from boxframe.sources.box_files import LineFormat, parse_lines
from boxframe.sources.folders import read_extents
from boxframe.storage import Folder, qualify_path


def chunk_id_for(id_col: str) -> Column:
    """Map an integer id to an order-preserving chunk id, with at most 4096 ids per chunk."""
    return shiftright(id_col, 12)


def concat_ordered_lines(line_col: str, order_by: str, separator: str = "\n") -> Column:
    """Return an aggregate expression that concatenates a chunk's lines in order, skipping nulls."""
    return array_join(
        sort_array(collect_list(struct(order_by, line_col)))[line_col], separator
    )


def concat_with_spaces(*values: Column | str) -> Column:
    """Concatenate values with spaces, keeping doubles at full precision. Return null if any value is null."""
    parts = [part for value in values for part in (lit(" "), value)]
    return concat(*parts[1:])


def write_pieces(
    pieces: DataFrame,
    root: str,
    order_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write each `file_path` under `root` from the `text` of its chunks, overwriting any existing file.

    Consecutive chunks with the same `separator` are joined by it. Chunk boundaries must fall on line boundaries.
    Each file is written atomically, so tasks are safe to retry. `pieces` is scanned more than once; passing
    `sizes`, whose `n_bytes` sum to the text size of each `file_path`, saves one scan.

    Returns the file *extents* for `read_written_extents`: line-aligned byte ranges with their first line numbers.
    """
    spark = pieces.sparkSession
    sort_key = struct(*order_by).alias("place")
    encoded = pieces.select(
        "file_path",
        sort_key,
        *(col(name).cast("binary").alias(name) for name in ("text", "separator")),
    )
    if sizes is None:
        sizes = encoded.select("file_path", length("text").alias("n_bytes"))
    with Folder(shared_folder(spark)).temporary_subfolder() as staging_dir:
        options = {
            "parts": f"{shared_folder(spark)}/{staging_dir}",
            "extent_bytes": EXTENT_BYTES.of(pieces),
        }
        staged = _stage_large_file_parts(encoded, sizes, options)
        ordered = spread_by(staged, "file_path").sortWithinPartitions(
            "file_path", "place"
        )
        write_partition = partial(
            _write_files, root=qualify_path(spark, root), **options
        )
        return materialize(
            map_rows(
                ordered,
                write_partition,
                "file_path STRING, offset BIGINT, n_bytes BIGINT, first_line BIGINT",
            )
        )


def _stage_large_file_parts(
    pieces: DataFrame, sizes: DataFrame, options: dict
) -> DataFrame:
    """Stage consecutive chunks of large files as part files, replacing each group with a row referencing its `part`."""
    totals = sizes.groupBy("file_path").agg(F.sum("n_bytes").alias("n_bytes"))
    large_files = inline_or_materialize(
        totals.where(col("n_bytes") > LARGE_FILE_BYTES.of(pieces)).select("file_path")
    )
    pieces = pieces.withColumn("part", lit(None).cast("string"))
    if large_files.isEmpty():
        return pieces
    small_df, large_df = (
        join_lookup(pieces, large_files, ["file_path"], how)
        for how in ("left_anti", "left_semi")
    )
    ordered = large_df.repartitionByRange("file_path", "place").sortWithinPartitions(
        "file_path", "place"
    )
    return small_df.union(
        materialize(
            map_rows(
                ordered,
                partial(_write_parts, **options),
                pieces.schema.toNullable().toDDL(),
            )
        )
    )


def _write_parts(
    pieces: Iterator[tuple], parts: str, extent_bytes: int
) -> Iterator[tuple]:
    for (path, separator), group in groupby(pieces, itemgetter(0, 3)):
        for _, sort_key, text, *_ in group:
            content = bytearray(text)
            part_name = uuid.uuid4().hex
            while len(content) < extent_bytes and (next_chunk := next(group, None)):
                content += separator + next_chunk[2]
            Folder(parts).write(part_name, content)
            yield path, sort_key, None, separator, part_name


def _write_files(
    pieces: Iterator[tuple], root: str, parts: str, extent_bytes: int
) -> Iterator[tuple]:
    output_folder = Folder(root)
    parts_folder = Folder(parts)
    for path, file_chunks in groupby(pieces, itemgetter(0)):
        start = end = first_line = n_lines = 0
        texts = (
            (parts_folder.read(part) if part else text, separator)
            for *_, text, separator, part in file_chunks
        )
        with output_folder.create(path) as stream:
            for text in _interleave_separators(texts):
                if end - start >= extent_bytes:
                    yield path, start, end - start, first_line
                    start, first_line = end, n_lines
                stream.write(text)
                end, n_lines = end + len(text), n_lines + text.count(b"\n")
        yield path, start, end - start, first_line


def read_written_extents(extents: DataFrame, root: str) -> DataFrame:
    """Read the current file contents as one row per extent, with `file_path`, `first_line` and the text as `body`."""
    return read_extents(extents, root).selectExpr(
        "file_path", "first_line", "string(content) AS body"
    )


def read_written_lines(
    extents: DataFrame, root: str, line_format: LineFormat
) -> DataFrame:
    """Parse newly written box files. Reading a malformed line raises an error."""
    lines = parse_lines(read_written_extents(extents, root), line_format)
    parse_error = expr(
        "raise_error(concat('The file ', file_path, ' reads back with the bad line: ', line))"
    )
    line_no = when(col("reason").isNull(), expr("int(first_line + line_no)")).otherwise(
        parse_error
    )
    return lines.select(
        "file_path", line_no.alias("line_no"), "category_id", *line_format.numbers
    )


def _interleave_separators(pieces: Iterator[tuple]) -> Iterator[bytes]:
    text, separator = next(pieces)
    for next_text, next_separator in pieces:
        yield text + separator if separator == next_separator else text
        text, separator = next_text, next_separator
    yield text
