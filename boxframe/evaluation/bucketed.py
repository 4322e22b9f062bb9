"""Ground truth and prediction tables co-bucketed by `image_id`, so that matching needs no shuffle.

Each table is shuffled once, on write. After that, one task reads and matches the same bucket of both tables, for any
number of runs, thresholds and reports. Hot keys (images with very many rows) are written by many tasks into separate
files, and are matched with the usual grid join.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from boxframe.evaluation.base import Evaluation, list_run_names
from boxframe.frames import inline_or_materialize
from boxframe.limits import HOT_KEY_ROWS, TABLE_PARTITION_ROWS
from boxframe.operators.annotations import filter_split, labelled_boxes
from boxframe.operators.joins import join_lookup, union_all, filter_by_values
from boxframe.operators.matching import DEFAULT_IOU, PREDICTION_COLUMNS, TRUTH_COLUMNS
from boxframe.operators.overlap import JoinStats
from boxframe.schemas import require_columns
from boxframe.session import shuffle_partitions
from boxframe.sinks.tables import VersionedFolder

# Spark's limit on the number of buckets in a table.
_MAX_BUCKETS = 100_000


class EvaluationTables:
    """A folder of bucketed tables holding the validation annotations and the predictions of any number of runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._truth, self._predictions = (
            _BucketedTable(spark, f"{folder}/{name}")
            for name in ("truth", "predictions")
        )

    def replace_truth(
        self, annotations: DataFrame, n_buckets: int | None = None
    ) -> EvaluationTables:
        """Overwrite the ground truth with the validation split.

        The first call fixes the bucket count, which by default is derived from the row count.
        """
        require_columns(annotations, TRUTH_COLUMNS, "annotations")
        val_df = filter_split(annotations, "val")
        existing_buckets = self._truth.note("n_buckets")
        if existing_buckets and n_buckets not in (None, existing_buckets):
            raise ValueError(
                f"These tables have {existing_buckets} buckets; take another folder for {n_buckets}"
            )
        self._truth.write(
            val_df,
            "annotation_id",
            existing_buckets or n_buckets or _choose_bucket_count(val_df),
        )
        return self

    def replace_runs(self, predictions: DataFrame) -> EvaluationTables:
        """Add or overwrite the runs in `predictions`, leaving other runs and the ground truth unchanged.

        The ground truth must be written first.
        """
        require_columns(predictions, PREDICTION_COLUMNS, "predictions")
        if not self._truth.exists():
            raise ValueError("Store the truth first; it settles the number of buckets")
        self._predictions.write(
            predictions,
            "pred_id",
            self._truth.note("n_buckets"),
            list_run_names(predictions),
        )
        return self

    def evaluation(
        self,
        iou_threshold: float = DEFAULT_IOU,
        runs: Sequence[str] | None = None,
        images: Sequence[str] | None = None,
    ) -> Evaluation:
        """Build an `Evaluation` of the stored runs for use with any metric. Join statistics cover only the hot keys.

        With `runs`, only the files written with those runs are read; an unknown run raises ValueError. With
        `images`, both tables are pruned to the buckets containing those images.
        """
        predictions, truth, stored_runs = (
            self._predictions.read(runs),
            self._truth.read(),
            self._predictions.note("runs"),
        )
        if unknown_runs := sorted(set(runs or ()) - set(stored_runs)):
            raise ValueError(f"These runs are not stored: {', '.join(unknown_runs)}")
        hot_keys = union_all(self._predictions.busy_images(), self._truth.busy_images())
        if images is not None:
            image_filter = col("image_id").isin(list(images))
            predictions, truth, hot_keys = (
                df.where(image_filter) for df in (predictions, truth, hot_keys)
            )
        hot_keys, run_names = inline_or_materialize(hot_keys.distinct()), sorted(
            stored_runs if runs is None else set(runs)
        )
        stats = JoinStats("image_id", crowded=[])
        if not hot_keys.isEmpty():
            stats = JoinStats.of(
                *(
                    filter_by_values(df, "image_id", hot_keys)
                    for df in (predictions, labelled_boxes(truth))
                )
            )
        bucketed_stats = replace(stats, n_others=None, runs=run_names, is_bucketed=True)
        return Evaluation(
            predictions, truth, iou_threshold, known_census=bucketed_stats
        )


def _choose_bucket_count(df: DataFrame) -> int:
    return min(
        max(
            shuffle_partitions(df.sparkSession),
            df.count() // TABLE_PARTITION_ROWS.of(df),
        ),
        _MAX_BUCKETS,
    )


class _BucketedTable(VersionedFolder):
    """Parquet files bucketed and sorted by `image_id`. Any session can read them by registering an external table."""

    def write(
        self,
        df: DataFrame,
        id_column: str,
        n_buckets: int,
        runs: Sequence[str] | None = None,
    ) -> None:
        schema_ddl = df.schema.toNullable().toDDL()
        table_name = f"boxframe_{uuid.uuid4().hex}"
        with self.new_version(
            runs=runs, columns=schema_ddl, n_buckets=n_buckets
        ) as folder:
            hot_keys = (
                df.groupBy("image_id")
                .count()
                .where(col("count") > HOT_KEY_ROWS.of(df))
                .select("image_id")
            )
            hot_keys.write.parquet(f"{folder}/busy")
            flagged = join_lookup(
                df,
                self._read_busy([folder]).withColumn("is_busy", lit(True)),
                ["image_id"],
            )
            bucket, salt = (
                pmod(F.hash(column), lit(n_buckets))
                for column in ("image_id", id_column)
            )
            partitioned = flagged.repartitionById(
                2 * n_buckets, when(col("is_busy"), n_buckets + salt).otherwise(bucket)
            )
            writer = (
                partitioned.select(*df.columns)
                .write.bucketBy(n_buckets, "image_id")
                .sortBy("image_id")
            )
            writer.saveAsTable(table_name, "parquet", path=f"{folder}/rows")
            self._spark.sql(
                f"DROP TABLE {table_name}"
            )  # The table is external, so dropping it keeps the files.

    def read(self, only_runs: Sequence[str] | None = None) -> DataFrame:
        """Read the current versions as partitions of one table, so that one task reads a bucket across all versions."""
        state, locations = self._state(), self.locations()
        table_name = (
            f"boxframe_{hashlib.sha256(repr(locations).encode()).hexdigest()[:32]}"
        )
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({state["columns"]}, version_no INT) USING parquet
            PARTITIONED BY (version_no) CLUSTERED BY (image_id) SORTED BY (image_id) INTO {state["n_buckets"]} BUCKETS
            LOCATION {_sql_string_literal(self._address)}""")
        partition_specs = (
            f"PARTITION (version_no = {i}) LOCATION {_sql_string_literal(f'{path}/rows')}"
            for i, path in enumerate(locations)
        )
        self._spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        df = self._spark.table(table_name)
        if "runs" in state:
            part_by_run = {
                run: part
                for run, part in state["runs"].items()
                if only_runs is None or run in only_runs
            }
            runs_per_part = (
                [run for run, run_part in part_by_run.items() if run_part == part]
                for part in state["parts"]
            )
            predicates = (
                (col("version_no") == i) & col("run_name").isin(runs)
                for i, runs in enumerate(runs_per_part)
            )
            df = df.where(reduce(or_, predicates))
        return df.drop("version_no")

    def busy_images(self) -> DataFrame:
        """Return the hot keys: IDs of images with enough rows in this table that they may skew a join."""
        return self._read_busy(self.locations())

    def _read_busy(self, locations: Sequence[str]) -> DataFrame:
        return self._spark.read.schema("image_id STRING").parquet(
            *(f"{location}/busy" for location in locations)
        )


def _sql_string_literal(value: str) -> str:
    """Quote and escape `value` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
