"""Helpers for the Spark session and the shared folder that stores intermediate job results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("boxframe").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults_for_now(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` to unset session config keys for the duration of the `with` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_session_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a clone of its session, with `defaults` applied to unset config keys.

    Unlike with `defaults_for_now`, the defaults stay in effect for all lazily evaluated results derived from it.
    """
    spark = df.sparkSession
    view = f"boxframe_{uuid.uuid4().hex}"
    cloned_session = _get_or_clone_session(
        spark, frozenset({**defaults, **spark.conf.getAll}.items())
    )
    df.createGlobalTempView(view)
    rebound_df = cloned_session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
    )
    if not df.is_cached:  # Dropping the view would also drop the caller's cache.
        spark.catalog.dropGlobalTempView(view)
    return rebound_df


@lru_cache(maxsize=4)
def _get_or_clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Clone the session with `settings`. Cached because executors keep separate Python workers per session."""
    cloned_session = spark.newSession()
    for key, value in settings - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    for key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    ):
        if n_partitions := spark.conf.get(key, None):
            return int(n_partitions)
    return spark.sparkContext.defaultParallelism


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, accessible to all executors.

    If the setting is missing, fall back to a temporary folder in local mode and raise ValueError otherwise.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="boxframe-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working folder path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
