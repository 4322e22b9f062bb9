"""Apply a Python function to the rows of each partition, for file I/O and binary image processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.frames import to_arrow_table

_BATCH_ROWS = 4096
_BATCH_BYTES = 16 << 20

# Number of rows of an input batch to convert to Python objects at a time.
_SLICE_ROWS = 256

# Spark config for processing binary file contents. By default, Spark sends a Python worker up to 64 MB per batch.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(_rows(batches)):
            buffer.append(row)
            n_bytes += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield from to_arrow_table(buffer, arrow_schema).to_batches()
                buffer, n_bytes = [], 0
        if buffer:
            yield from to_arrow_table(buffer, arrow_schema).to_batches()

    mapped = df.mapInArrow(process_partition, schema)
    return mapped if df.isStreaming else _prevent_auto_broadcast(mapped)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield from zip(*map(_as_list, batch.slice(start, _SLICE_ROWS).columns))


def _as_list(column: pa.Array) -> list:
    """Convert to a list like `to_pylist`, but avoid creating an Arrow scalar per value when there are no nulls."""
    dtype = column.type
    if column.null_count or not len(column):
        return column.to_pylist()
    if pa.types.is_list(dtype):
        values = _as_list(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_struct(dtype) and (names := [field.name for field in dtype]):
        return [
            dict(zip(names, values)) for values in zip(*map(_as_list, column.flatten()))
        ]
    is_simple_type = (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_string(dtype)
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_simple_type
        else column.to_pylist()
    )


def _prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting file contents based on a size estimate that only reflects the file paths."""
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))
