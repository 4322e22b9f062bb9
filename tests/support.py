"""Helpers for building small tables and comparing results."""

import math
import tracemalloc
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from boxframe.sinks.tables import VersionedFolder


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as db:
        for table in Path(data_dir).glob("*.parquet"):
            db.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = db.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(
        (_plain(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(_plain, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual.columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by Parquet scans when `df` is executed, excluding skipped row groups and pages."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_tasks_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run `action` and return the number of completed tasks in each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    return [stage.numCompletedTasks for stage in stage_infos if stage.numCompletedTasks]


def measure_peak_bytes(action: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while `action` runs."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def read_published_files(
    spark: SparkSession, folder: Path, run_name: str | None = None
) -> dict[str, bytes]:
    """Read the files of a versioned folder's current version, or of a single run if `run_name` is given."""
    versioned_folder = VersionedFolder(spark, str(folder))
    (location,) = (
        versioned_folder.locations()
        if run_name is None
        else [f"{versioned_folder.location_of(run_name)}/{run_name}"]
    )
    return read_files_recursively(Path(location.removeprefix("file:")))


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> Path:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


def _plain(value: object) -> object:
    if isinstance(value, (tuple, list)):
        return tuple(map(_plain, value))
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float columns first, so that floating-point error cannot reorder the rows."""
    exact_keys = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return [repr(key) if isinstance(key[1], tuple) else key for key in exact_keys], [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
