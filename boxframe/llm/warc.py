"""Write web pages to WARC archives, and read archives of any size in parallel.

A payload can contain arbitrary bytes, even whole records, so magic bytes alone do not identify a record boundary.
Tasks scan byte ranges for *candidate* records and compute each one's successor offset. Pointer jumping, first within
each range and then across ranges, keeps only the candidates reachable from the start of the file.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from io import BufferedReader
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sha1,
    transform,
    translate,
    unhex,
)

from boxframe.frames import materialize, spread_by
from boxframe.limits import Limit
from boxframe.llm import warc_records
from boxframe.llm.warc_records import GZIP_MAGIC, PLAIN_MAGIC, InvalidRecordError
from boxframe.operators.joins import join_lookup, join_salted
from boxframe.operators.rowwise import map_rows
from boxframe.sources.folders import locate_files
from boxframe.storage import Folder, qualify_path

# Size of the byte ranges used to scan and read archives. Does not affect results.
RANGE_BYTES = Limit("spark.boxframe.archiveRangeBytes", 4 << 20)

_RECORD_SCHEMA = (
    "file_path string, offset bigint, headers map<string, string>, payload binary"
)
_CANDIDATES_SCHEMA = "file_path string, start long, end long, offsets array<long>, successors array<long>, exits array<long>"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder, and return file_path and n_records per file.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id is written as a
    response and the rest as revisit records. Null IDs sort lowest, and tied rows are all written as responses.
    Null html is treated as empty, a missing url becomes `about:blank`, and extra columns are ignored. A retried task
    overwrites its own file, and `_SUCCESS` is written last.
    """
    output_path = qualify_path(pages.sparkSession, folder)
    if Folder(output_path).entries():
        raise FileExistsError(
            f"Archives are written to an empty folder, which {folder} is not"
        )
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed = payloads.withColumn("sha1", unhex(sha1("payload")))
    groups = hashed.where(length("payload") >= min_revisit_bytes).groupBy("sha1")
    duplicates = groups.agg(
        F.max("page_id").alias("original_id"), count("*").alias("n_pages")
    ).where("n_pages > 1")
    records = join_lookup(hashed, materialize(duplicates), ["sha1"]).selectExpr(
        f"format_string('part-%05d.warc{'.gz' * compressed}', spark_partition_id()) AS file_path",
        "page_id",
        "url",
        "if(n_pages IS NULL OR page_id <=> original_id, payload, NULL) AS payload",
        "sha1",
        "original_id",
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, file_rows in groupby(rows, itemgetter(0)):
            with Folder(output_path).create(path) as stream:
                for n_records, (_, *page) in enumerate(file_rows, 1):
                    record = warc_records.format_record(*page, warc_date)
                    stream.write(
                        warc_records.compress(record) if compressed else record
                    )
            yield path, n_records

    files = materialize(
        map_rows(records, write_partition, "file_path string, n_records bigint")
    )
    Folder(output_path).write("_SUCCESS", b"")
    return files


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read records from a single archive, or from all `.warc` and `.warc.gz` files under a folder.

    Returns file_path, offset, record_type, record_id, refers_to_id, url, page_id, headers and payload. A break in the
    record chain produces a row with record_type 'damaged', and unreachable records are omitted. A folder written by
    `write_archives` from an empty DataFrame yields no records.
    """
    root, files = locate_files(spark, location)
    range_size = RANGE_BYTES.of(files)
    archives = files.where(
        col("file_path").rlike(r"\.warc(\.gz)?$") & (col("n_bytes") > 0)
    )
    ranges = archives.selectExpr(
        "file_path",
        "n_bytes",
        f"explode(sequence(0L, n_bytes - 1, {range_size}L)) AS start",
    )
    scan = partial(_scan_ranges, root=root, size=range_size)
    candidates = materialize(
        map_rows(spread_by(ranges, "file_path", "start"), scan, _CANDIDATES_SCHEMA)
    )

    (max_file_size,) = archives.agg(coalesce(F.max("n_bytes"), lit(1))).first()
    reachable = _find_entry_offsets(
        archives, candidates, n_hops=(max_file_size - 1) // range_size
    )
    entry_offsets = reachable.groupBy(
        "file_path", expr(f"offset - offset % {range_size} AS start")
    ).agg(F.min("offset").alias("entry"))
    # Repartitioning by the join keys would be optimized away, and the few rows coalesced into a single task.
    splits = spread_by(
        candidates.drop("exits").join(entry_offsets, ["file_path", "start"]),
        "file_path",
        "entry",
    )
    return map_rows(
        splits, partial(_read_ranges, root=root), _RECORD_SCHEMA
    ).selectExpr(
        "file_path",
        "offset",
        "if(headers IS NULL, 'damaged', headers['warc-type']) AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to_id",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['page-id'] AS BIGINT) AS page_id",
        "headers",
        "payload",
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherited_cols` from its original response, and add that response's page_id as `refers_to`.

    These columns are null if the response is missing. `records` is scanned multiple times, so materialize it first
    if it is expensive to compute.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*inherited_cols, "refers_to")
    referenced_ids = revisits.select(col("refers_to_id").alias("record_id")).distinct()
    responses = (
        records.where(~is_revisit)
        .join(referenced_ids, "record_id")
        .dropDuplicates(["record_id"])
    )
    originals = responses.select(
        col("record_id").alias("refers_to_id"),
        col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    return non_revisits.unionByName(join_salted(revisits, originals, ["refers_to_id"]))


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base_32 = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        base_32, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _scan_ranges(ranges: Iterator[tuple], root: str, size: int) -> Iterator[tuple]:
    """Yield each range's candidate offsets, successors and `exits` (where each chain leaves the range or breaks)."""
    for path, n_bytes, start in ranges:
        compressed, links = path.endswith(".gz"), []
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with BufferedReader(Folder(root).open(path)) as file:
            file.seek(start)
            for match in re.finditer(
                re.escape(magic), file.read(size + len(magic) - 1)
            ):
                offset = start + match.start()
                with suppress(InvalidRecordError):
                    links.append(
                        (
                            offset,
                            warc_records.next_record_offset(file, offset, compressed),
                        )
                    )
        offsets, successors = (
            np.array([link for link in links if link[1] <= n_bytes], np.int64)
            .reshape(-1, 2)
            .T
        )
        tails, _ = _follow_chains(offsets, successors, start)
        yield path, start, min(
            start + size, n_bytes
        ), offsets.tolist(), successors.tolist(), successors[tails].tolist()


def _follow_chains(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping within a range to find each candidate's chain tail and reachability from `entry_offset`."""
    pointer = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointer = np.where(offsets[pointer] == successors, pointer, np.arange(len(offsets)))
    reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        reachable[pointer[reachable]] = True
        pointer = pointer[pointer]
    return pointer, reachable


def _find_entry_offsets(
    archives: DataFrame, candidates: DataFrame, n_hops: int
) -> DataFrame:
    """Use pointer jumping across ranges to find where the record chain from each file's start enters each range."""
    join_keys = ["file_path", "offset"]
    reachable = archives.selectExpr("file_path", "0L AS offset")
    hops = candidates.selectExpr(
        "file_path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    hops = hops.join(
        reachable.union(hops.select("file_path", "target")).distinct(), join_keys
    )
    for _ in range(n_hops.bit_length()):
        hops = materialize(hops)
        reachable = materialize(
            reachable.union(
                reachable.join(hops, join_keys).select("file_path", "target")
            )
        )
        next_hops = hops.toDF("file_path", "target", "beyond")
        hops = hops.join(next_hops, ["file_path", "target"]).selectExpr(
            *join_keys, "beyond AS target"
        )
    return reachable


def _read_ranges(ranges: Iterator[tuple], root: str) -> Iterator[tuple]:
    for path, _, end, offsets, successors, next_offset in ranges:
        _, reachable = _follow_chains(
            np.array(offsets, np.int64), np.array(successors, np.int64), next_offset
        )
        with BufferedReader(Folder(root).open(path)) as file:
            for candidate in np.flatnonzero(reachable):
                try:
                    yield path, next_offset, *warc_records.read_record(
                        file, next_offset, path.endswith(".gz")
                    )
                except InvalidRecordError:
                    yield path, next_offset, None, None
                next_offset = successors[candidate]
        if next_offset < end:
            yield path, next_offset, None, None
