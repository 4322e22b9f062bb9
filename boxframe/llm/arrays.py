"""Helpers for converting between Arrow and NumPy inside a task, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the input text, so process it in chunks of this many bytes.
CHUNK_BYTES = 1 << 20


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each smaller than `chunk_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    bounds = run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any additional columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, DataType.fromDDL(return_type))


def text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds one chunk of text."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch[column])
    )


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer column `key` so that no key spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if len(buffer) and (last_group_start := run_bounds(buffer[key].to_numpy())[-2]):
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None and len(buffer):
        yield buffer


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and segment bounds of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and segment bounds of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a binary array with the raw bytes of each segment of `values`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    ).cast(pa.binary())


def to_padded_matrix(values: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one segment per row, zero-padded to `width`."""
    matrix = np.zeros((len(bounds) - 1, width), values.dtype)
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values
    return matrix
