"""Pack many small files into Parquet, with a layout that supports selective lookups without a full scan.

Rows are sorted by path, so min/max statistics can prune row groups for path and folder lookups. That order doesn't
help with lookups by file name alone, so each row group also has a Bloom filter on the file name.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    sha2,
    struct,
    substr,
    when,
)

from boxframe.frames import spread_by
from boxframe.functions.paths import file_name
from boxframe.limits import LARGE_FILE_BYTES
from boxframe.operators.joins import union_all
from boxframe.operators.rowwise import map_rows
from boxframe.session import shuffle_partitions
from boxframe.sinks.tables import VersionedFolder
from boxframe.storage import CorruptFileError, Folder, qualify_path

Reader = Callable[[dict], Iterable[bytes]]
"""Yields the bytes of a listed file in chunks, or raises `CorruptFileError`. Must be picklable."""

DEFAULT_ROW_GROUP_BYTES = 8 << 20

_TASK_BYTES = 256 << 20
_LONG_FOLDER = "long"
_METADATA_COLUMNS = ["bundle", "file_path", "file_name", "n_bytes"]
_PACKED_FILE_SCHEMA = "bundle STRING, origin STRING, file_path STRING, n_bytes BIGINT, content BINARY, kept_at STRING, reason STRING"


def lookup_options(column: str, row_group_bytes: int) -> dict[str, str]:
    """Return Parquet write options for small row groups with an adaptively sized Bloom filter on `column`."""
    return {
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "100",
        f"parquet.enable.dictionary#{column}": "false",
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.00001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(max(row_group_bytes // 32, 4096)),
        f"parquet.bloom.filter.candidates.number#{column}": "8",
    }


class PackedFiles(VersionedFolder):
    """A stored file table. Files too large to inline in a row are stored externally, at the row's `kept_at` path."""

    def holds_files(self) -> bool:
        """Return whether the folder contains a packed file table."""
        return bool(self.note("is_packed"))

    def replace(
        self,
        listing: DataFrame,
        reader: Reader,
        row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES,
    ) -> None:
        """Overwrite the table with the files in `listing`.

        The listing needs `bundle`, `origin`, `file_path`, `n_bytes`, `reason` and any columns that `reader` uses.
        It is evaluated more than once, and sorted before the files are read so that their content is never shuffled.
        Rows with a `reason`, and files found to be corrupt, are recorded and available through `problems`.
        """
        columns = listing.columns
        max_inline_bytes = LARGE_FILE_BYTES.of(listing)
        n_partitions = max(
            shuffle_partitions(self._spark),
            listing.agg(_total_bytes()).first()[0] // _TASK_BYTES,
        )
        sorted_listing = listing.repartitionByRange(
            n_partitions, "file_path"
        ).sortWithinPartitions("file_path")
        with self.new_version(is_packed=True) as version_path:

            def read_file(file: dict) -> tuple[bytes | None, str | None]:
                if file["reason"]:
                    raise CorruptFileError(file["reason"])
                if file["n_bytes"] <= max_inline_bytes:
                    return b"".join(reader(file)), None
                with Folder(version_path).create(
                    external_path := f"{_LONG_FOLDER}/{uuid.uuid4().hex}"
                ) as stream:
                    for chunk in reader(file):
                        stream.write(chunk)
                return None, external_path

            def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
                for file in (dict(zip(columns, row)) for row in rows):
                    metadata = [
                        file[name]
                        for name in ("bundle", "origin", "file_path", "n_bytes")
                    ]
                    try:
                        yield *metadata, *read_file(file), None
                    except CorruptFileError as error:
                        yield *metadata, None, None, str(error)

            files = map_rows(
                sorted_listing, read_partition, _PACKED_FILE_SCHEMA
            ).withColumn("file_name", file_name("file_path"))
            files.write.options(**lookup_options("file_name", row_group_bytes)).parquet(
                f"{version_path}/files.parquet"
            )

    def listing(self) -> DataFrame:
        """Return the metadata of every stored file. For large files, `kept_at` is a path that any reader can open."""
        return self._sound().select(*_METADATA_COLUMNS, "origin", "kept_at")

    def problems(self) -> DataFrame:
        """Return the entries that could not be stored, with the failure `reason`."""
        return (
            self._rows()
            .where("reason IS NOT NULL")
            .select("bundle", "origin", "file_path", "reason")
        )

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the file table, including `content`, filtered by a condition on the listing columns."""
        return self._measured(condition, "content BINARY", col("content"), b"".join)

    def fetch(self, paths: Sequence[str]) -> DataFrame:
        """Look up files by path."""
        return self.read(
            col("file_path").isin(list(paths))
            & _file_name_in([path.split("/")[-1] for path in paths])
        )

    def find(self, names: Sequence[str]) -> DataFrame:
        """Look up files by name, in any folder."""
        return self.read(_file_name_in(names))

    def digests(self) -> DataFrame:
        """Compute each file's size and `sha256` from its stored bytes."""
        digest_expr = struct(
            length("content").cast("bigint").alias("n_bytes"),
            sha2("content", 256).alias("sha256"),
        )
        digests = self._measured(
            "true",
            "digest STRUCT<n_bytes: BIGINT, sha256: STRING>",
            digest_expr,
            _compute_size_and_digest,
        )
        return digests.select("bundle", "file_path", "file_name", "digest.*")

    def _measured(
        self,
        condition: Column | str,
        field_ddl: str,
        inline_expr: Column,
        reduce_chunks: Callable,
    ) -> DataFrame:
        """Compute a value per file, using `inline_expr` for inline files and `reduce_chunks` for external ones."""
        files = self._sound().where(condition)
        inline_files = files.where("kept_at IS NULL").select(
            *_METADATA_COLUMNS, inline_expr.alias(field_ddl.split()[0])
        )
        if not Folder(self.locations()[0]).exists(_LONG_FOLDER):
            return inline_files

        def compute_values(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (*metadata, reduce_chunks(Folder(external_path).chunks()))
                for *metadata, external_path in rows
            )

        external_files = spread_by(
            files.where("kept_at IS NOT NULL").select(*_METADATA_COLUMNS, "kept_at")
        )
        return union_all(
            inline_files,
            map_rows(
                external_files,
                compute_values,
                f"{external_files.drop('kept_at').schema.toDDL()}, {field_ddl}",
            ),
        )

    def _sound(self) -> DataFrame:
        external_path = concat(lit(f"{self.locations()[0]}/"), "kept_at")
        return self._rows().where("reason IS NULL").withColumn("kept_at", external_path)

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(
            f"{_PACKED_FILE_SCHEMA}, file_name STRING"
        ).parquet(f"{self.locations()[0]}/files.parquet")


class PackedFolder(NamedTuple):
    """A folder or single file within `PackedFiles`. As in a real folder, its files' paths are relative to it."""

    table: PackedFiles
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> PackedFolder | None:
        """Resolve a location such as `<table>` or `<table>/labels/val.json`. Return None if not in a packed table."""
        qualified_path = qualify_path(spark, location).rstrip("/")
        _, *component_ends = (
            component.end() for component in re.finditer("[^/]+", qualified_path)
        )
        for end in reversed(component_ends):
            if Folder(qualified_path[:end]).exists():
                table = PackedFiles(spark, qualified_path[:end])
                return (
                    cls(table, qualified_path[end:].lstrip("/"))
                    if table.holds_files()
                    else None
                )
        return None

    def exists(self, subfolder: str = "") -> bool:
        """Return whether any file exists at or under the path. The table root exists even when empty."""
        return (
            not (self.path or subfolder)
            or not self.table.listing().where(self._holds(subfolder)).isEmpty()
        )

    def read(self, subfolder: str = "", condition: str = "true") -> DataFrame:
        """Recursively read the `file_path` and `content` of the files in `subfolder` that match `condition`."""
        return self.table.read(self._holds(subfolder) & expr(condition)).select(
            self._relative_path(), "content"
        )

    def long_files(self) -> tuple[str, DataFrame]:
        """Return the folder of externally stored large files, and their `file_path`, `kept_as` and `n_bytes`."""
        external_files = self.table.listing().where(
            self._holds("") & isnotnull("kept_at")
        )
        metadata = external_files.select(
            self._relative_path(), file_name("kept_at").alias("kept_as"), "n_bytes"
        )
        return f"{self.table.locations()[0]}/{_LONG_FOLDER}", metadata

    def _holds(self, subfolder: str) -> Column:
        prefix = posixpath.join(self.path, subfolder).rstrip("/")
        return (col("file_path") == prefix) | col("file_path").startswith(
            posixpath.join(prefix, "")
        )

    def _relative_path(self) -> Column:
        relative_path = substr("file_path", lit(len(posixpath.join(self.path, "")) + 1))
        return (
            when(col("file_path") == self.path, col("file_name"))
            .otherwise(relative_path)
            .alias("file_path")
        )


def _total_bytes() -> Column:
    """Sum the file sizes, capping each at `_TASK_BYTES` so a corrupt size cannot inflate the partition count."""
    return coalesce(F.sum(least(greatest("n_bytes", lit(0)), lit(_TASK_BYTES))), lit(0))


def _file_name_in(names: Sequence[str]) -> Column:
    return col("file_name").isin(list(names))


def _compute_size_and_digest(chunks: Iterable[bytes]) -> tuple[int, str]:
    n_bytes, hasher = 0, hashlib.sha256()
    for chunk in chunks:
        n_bytes += len(chunk)
        hasher.update(chunk)
    return n_bytes, hasher.hexdigest()
