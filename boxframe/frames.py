"""Helpers to repartition DataFrames, materialize them to the shared folder, or inline them in a query plan."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.limits import MAX_INLINE_KEYS
from boxframe.session import new_work_folder, shared_folder, shuffle_partitions

# Target input file bytes per shuffle partition.
_INPUT_BYTES_PER_PARTITION = 64 << 20
# The size Spark reports for a partitioned catalog table with no statistics.
_UNKNOWN_BYTES = 2**63 - 1
# Minimum checkpoint bytes that justify a separate task.
_MIN_BYTES_PER_TASK = 1 << 20


def spread_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns`, or round-robin, without letting AQE coalesce small but compute-heavy partitions.

    The partition count scales with the input size and is at least the session's shuffle partition count.
    """
    return df.repartition(
        max(shuffle_partitions(df.sparkSession), _estimate_input_partitions(df)),
        *columns,
    )


def _estimate_input_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the largest table or checkpoint that `df` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    max_partitions = 0
    for source in map(sources.apply, range(sources.size())):
        if (node_name := source.nodeName()) == "LogicalRDD":
            max_partitions = max(max_partitions, source.rdd().getNumPartitions())
        elif (
            node_name == "LogicalRelation"
            and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            if (n_bytes := source.relation().sizeInBytes()) < _UNKNOWN_BYTES:
                max_partitions = max(
                    max_partitions, n_bytes // _INPUT_BYTES_PER_PARTITION
                )
            elif (bucket_spec := source.relation().bucketSpec()).isDefined():
                max_partitions = max(max_partitions, bucket_spec.get().numBuckets())
    return max_partitions


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so that it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_compact(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, then coalesce it based on the checkpoint's size in bytes.

    A checkpoint keeps all partitions of its last shuffle, even nearly empty ones. Every later scan would run one
    task per partition, and the driver keeps metadata for every task and its map output in the next shuffle.
    """
    checkpointed = materialize(df)
    return checkpointed.coalesce(
        1 + _checkpoint_bytes(checkpointed) // _MIN_BYTES_PER_TASK
    )


def _checkpoint_bytes(stored: DataFrame) -> int:
    spark = stored.sparkSession
    rdd = stored._jdf.queryExecution().analyzed().rdd()
    path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile().get())
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which is smaller than a checkpoint and allows column and row group pruning."""
    folder = new_work_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect the rows in sorted order, or return None if there are too many to inline in a query plan."""
    limit = MAX_INLINE_KEYS.of(df)
    rows = df.sort(*df.columns).take(limit + 1)
    return rows if len(rows) <= limit else None


def inline_or_materialize(summary: DataFrame) -> DataFrame:
    """Inline a result that is expected to be small as a local DataFrame, or checkpoint it if it is too large."""
    rows = collect_if_small(summary)
    return (
        materialize(summary)
        if rows is None
        else create_local_dataframe(summary.sparkSession, rows, summary.schema)
    )


def to_arrow_table(rows: Sequence[Sequence], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.table(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )
