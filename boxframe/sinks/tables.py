"""Stored tables with atomic commits, so readers never see a partial write."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from boxframe.operators.joins import union_all
from boxframe.operators.ranking import latest_per_key
from boxframe.session import run_concurrently
from boxframe.storage import Folder, qualify_path

_POINTER_FILE = "_current.json"

# An append triggers compaction when the table has more parts than this.
MAX_PARTS = 32


class VersionedFolder:
    """A folder in which each write goes to a new subfolder, and a pointer file lists the current ones.

    The pointer file is replaced last, so a failed job leaves the current version intact and a table can be
    overwritten from its own rows. Superseded subfolders are not cleaned up. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._address = qualify_path(spark, folder)
        self._folder = Folder(self._address)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.exists(_POINTER_FILE)

    def locations(self) -> list[str]:
        """Return the paths of the current subfolders, for tools that read the files directly."""
        return [f"{self._address}/{part}" for part in self._state()["parts"]]

    def location_of(self, run_name: str) -> str:
        """Return the path of the subfolder with a run's current data."""
        return f"{self._address}/{self._state()['runs'][run_name]}"

    def note(self, name: str) -> object:
        """Return the metadata value for `name` as of the last commit, or None if it is not set."""
        return self._state().get(name) if self.exists() else None

    @contextmanager
    def new_version(
        self,
        adding: bool = False,
        runs: Sequence[str] | None = None,
        **metadata: object,
    ) -> Iterator[str]:
        """Yield a new subfolder path and commit it if the block succeeds.

        It replaces the current subfolders, or is appended to them if `adding` is set.
        If `runs` is given, the other runs keep their existing subfolders.
        """
        state = self._state() if self.exists() else {"parts": []}
        part = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        yield f"{self._address}/{part}"
        state |= {"parts": [*state["parts"], part] if adding else [part], **metadata}
        if runs is not None:
            state["runs"] = state.get("runs", {}) | dict.fromkeys(runs, part)
            state["parts"] = sorted({part, *state["runs"].values()})
        self._folder.write(_POINTER_FILE, json.dumps(state, indent=1).encode())

    def _state(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been completely written to {self._address}"
            )
        return json.loads(self._folder.read(_POINTER_FILE))


class StoredTable(VersionedFolder):
    """A table in one of Spark's file formats, stored together with its schema."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder)
        self._format = file_format
        self._options = dict(options or {})

    def read(self) -> DataFrame:
        """Read the current rows, resolving each run to its last write and each upserted key to its latest row."""
        state = self._state()
        schema = StructType.fromJson(state["schema"])
        if "runs" in state:
            runs_by_part = {
                part: [
                    run for run, run_part in state["runs"].items() if run_part == part
                ]
                for part in state["parts"]
            }
            tables = (
                self._load_runs(f"{self._address}/{part}", schema, runs)
                for part, runs in runs_by_part.items()
            )
            return union_all(*tables)
        rows = self._load(self.locations(), schema)
        return (
            latest_per_key(rows, state["key"], state["order_by"])
            if "key" in state
            else rows
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metadata: object
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage."""
        self._write(rows, partition_by, **metadata)
        return self.read()

    def replace_runs(
        self,
        rows: DataFrame,
        runs: Sequence[str],
        partition_by: Sequence[str] = ("run_name",),
        **metadata: object,
    ) -> DataFrame:
        """Overwrite only the given `runs` (values of the first partition column) and return their stored rows."""
        folder = self._write(
            rows, partition_by, runs=runs, run_column=partition_by[0], **metadata
        )
        return self._load_runs(folder, rows.schema, runs)

    def append(
        self, rows: DataFrame, max_parts: int = MAX_PARTS, **metadata: object
    ) -> None:
        """Append `rows` to an unpartitioned table, compacting it into one part when it exceeds `max_parts`."""
        self._write(rows, adding=True, **metadata)
        if len(self.locations()) > max_parts:
            self._write(self.read().hint("rebalance"))

    def upsert(
        self, rows: DataFrame, key: str, order_by: Sequence[str], **options: object
    ) -> None:
        """Upsert `rows`, keeping the latest per key. Uses merge-on-read, so the cost doesn't grow with the table."""
        self.append(
            latest_per_key(rows, key, order_by), key=key, order_by=order_by, **options
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming `batch_id`, or a later one, has been committed."""
        return (
            last_batch_id := self.note("batch_id")
        ) is not None and last_batch_id >= batch_id

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> str:
        with self.new_version(schema=rows.schema.jsonValue(), **options) as folder:
            rows.write.save(
                folder, self._format, partitionBy=list(partition_by), **self._options
            )
        return folder

    def _load(self, locations: str | list[str], schema: StructType) -> DataFrame:
        return self._spark.read.load(
            locations, self._format, schema, **self._options
        ).select(*schema.names)

    def _load_runs(
        self, location: str, schema: StructType, runs: Sequence[str]
    ) -> DataFrame:
        # Spark reads an empty partition value as null.
        run_column = self.note("run_column") or "run_name"
        return (
            self._load(location, schema)
            .fillna("", run_column)
            .where(col(run_column).isin(runs))
        )


class ValidationResult(NamedTuple):
    """Parsed input, split into valid rows and quarantined rows with their rejection `reason`."""

    accepted: DataFrame
    quarantined: DataFrame


class ValidatedTable:
    """A stored table with the partitions `status=accepted` and `status=quarantined`.

    Both are written in a single pass over the input and committed atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder)

    def exists(self) -> bool:
        return self._table.exists()

    def was_made_from(self, origin: Mapping[str, object]) -> bool:
        """Return whether the table was committed with this `origin` and can therefore be reused."""
        return self._table.note("origin") == origin

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        origin: Mapping[str, object] | None = None,
    ) -> ValidationResult:
        """Overwrite the table with `rows`, quarantining those that have a `reason`."""
        with_status = rows.withColumn(
            "status", expr("if(reason IS NULL, 'accepted', 'quarantined')")
        )
        return self._divide(
            self._table.replace(with_status, ["status", *partition_by], origin=origin)
        )

    def read(self) -> ValidationResult:
        return self._divide(self._table.read())

    @staticmethod
    def _divide(rows: DataFrame) -> ValidationResult:
        accepted, quarantined = (
            rows.where(col("status") == status).drop("status")
            for status in ValidationResult._fields
        )
        return ValidationResult(accepted.drop("reason", "corrupt_record"), quarantined)


def store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table in `folder` and return the rows as read back from storage."""
    return StoredTable(rows.sparkSession, folder).replace(rows, partition_by)


def store_report(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite a report's tables concurrently, each in a subfolder named after the table."""
    writes = [partial(store, rows, f"{folder}/{name}") for name, rows in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes)))
