"""Product quantization of integer vectors: each subvector (part) is replaced by the index of a codebook entry.

Codebooks are fitted on all rows with Lloyd's algorithm. Each iteration is one scan in which every task assigns its
subvectors with `walsh_search` and sums them per entry, so nothing larger than the codebooks is shuffled or collected.
All arithmetic uses integers, and the result is independent of partitioning.

A row is valid if its `vector` is not null and contains no nulls; other rows are dropped. Vectors are zero-padded to
the maximum length, rounded up so that all subvectors have equal width. Rows with duplicate IDs are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    every,
    flatten,
    from_json,
    isnotnull,
    lit,
    size,
    struct,
    substring,
    transform,
    try_sum,
    when,
)
from pyspark.sql.types import DataType

from boxframe.frames import create_local_dataframe, materialize_as_parquet
from boxframe.llm.arrays import to_binary_array, flat_lists, to_padded_matrix
from boxframe.llm.walsh_search import nearest_entries
from boxframe.operators.joins import join_lookup
from boxframe.schemas import require_columns, unique_column_name

# Approximate limit on the component comparisons a task makes against codebook entries per batch.
_MAX_COMPARISONS_PER_BATCH = 1 << 23
_SUM_TYPE = pa.decimal128(38, 0)
_HAS_NO_NULLS = "NOT exists(vector, x -> x IS NULL)"


@dataclass(frozen=True)
class Codebooks:
    entries: np.ndarray
    """Integer array of shape (n_parts, n_entries, subvector width)."""

    @property
    def sha256(self) -> str:
        """The SHA-256 digest of all components as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `part` and `entry` with its `components`, for storage alongside the encoded vectors."""
        rows = [
            (*idx, self.entries[idx].tolist())
            for idx in np.ndindex(self.entries.shape[:2])
        ]
        return create_local_dataframe(
            spark, rows, "part INT, entry INT, components ARRAY<BIGINT>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Codebooks:
        """Load codebooks from `as_table` output in any row order. Missing or duplicate entries raise ValueError."""
        rows = (
            table.select("part", "entry", "components").sort("part", "entry").collect()
        )
        if not rows:
            return cls(np.zeros((0, 0, 0), np.int64))
        shape = rows[-1].part + 1, rows[-1].entry + 1
        if [row[:2] for row in rows] != list(np.ndindex(shape)):
            raise ValueError(
                "The table must hold every entry of every part exactly once"
            )
        return cls(
            np.array([row.components for row in rows], np.int64).reshape(*shape, -1)
        )

    def cut(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Split vectors into subvectors, yielding chunks of shape (n_parts, n_vectors, subvector width)."""
        n_parts, _, width = self.entries.shape
        chunk_size = max(_MAX_COMPARISONS_PER_BATCH // max(self.entries.size, 1), 1)
        for start in range(0, len(vectors), chunk_size):
            values, bounds = flat_lists(vectors[start : start + chunk_size])
            if not self.entries.size or np.diff(bounds).max() > n_parts * width:
                raise ValueError(
                    "The codebooks were not fitted on vectors of this length"
                )
            yield to_padded_matrix(values, bounds, n_parts * width).reshape(
                -1, n_parts, width
            ).swapaxes(0, 1)


def fit_codebooks(
    vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, n_rounds: int = 6
) -> Codebooks:
    """Fit one codebook for each of `n_parts` contiguous, equal-width subvectors of the integer `vector` column.

    Centroids are seeded from the rows with the smallest `vec_id` (nulls last, ties broken by vector). With fewer than
    `n_entries` rows there is one centroid per row, so empty input gives none. Each iteration updates every centroid to
    the floored mean of its assigned subvectors; empty clusters are left unchanged. Every iteration scans `vectors`,
    so materialize it first if it is expensive to compute.
    """
    require_columns(vectors, ["vec_id", "vector"], "vectors")
    if not 1 <= n_entries <= 256:
        raise ValueError(
            "A code has one byte per part, so a codebook holds 1 to 256 entries"
        )
    valid_rows = vectors.where(_HAS_NO_NULLS).select(
        "vec_id", _vector_as_bigint().alias("vector")
    )
    max_length = valid_rows.agg(F.max(size("vector"))).first()[0] or 1
    width = -(-max_length // n_parts)
    seed_rows = valid_rows.orderBy(asc_nulls_last("vec_id"), "vector").take(n_entries)
    seeds = np.array(
        [vector + [0] * (n_parts * width - len(vector)) for _, vector in seed_rows],
        np.int64,
    )
    codebooks = Codebooks(seeds.reshape(len(seed_rows), n_parts, width).swapaxes(0, 1))
    for _ in range(n_rounds):
        updated = _update_centroids(valid_rows.select("vector"), codebooks)
        if np.array_equal(updated.entries, codebooks.entries):
            break
        codebooks = updated
    return codebooks


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.entries.shape, object)
        counts = np.zeros(codebooks.entries.shape, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in codebooks.cut(batch["vector"])
        ):
            for part_idx, (subvectors, entries) in enumerate(
                zip(chunk, codebooks.entries)
            ):
                assignments = nearest_entries(subvectors, entries).entries
                counts[part_idx] += np.bincount(assignments, minlength=len(entries))[
                    :, None
                ]
                sums[part_idx] += _sum_by_group(assignments, subvectors, len(entries))
        nonempty_idx = np.flatnonzero(counts)
        totals = pa.array(sums.ravel()[nonempty_idx].tolist(), _SUM_TYPE)
        yield pa.record_batch(
            [nonempty_idx, totals, counts.ravel()[nonempty_idx]],
            ["place", "total", "n"],
        )

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "place BIGINT, total DECIMAL(38, 0), n BIGINT"
    )
    entries = codebooks.entries.copy()
    for flat_idx, total, n in (
        partial_sums.groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
    ):
        entries.flat[flat_idx] = int(total) // n
    return Codebooks(entries)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum rows by group as Python integers. The high and low 32 bits are summed separately to avoid overflow."""
    high, low = np.zeros((2, n_groups, rows.shape[1]), np.int64)
    np.add.at(high, group_ids, rows >> 32)
    np.add.at(low, group_ids, rows & 0xFFFFFFFF)
    return (high.astype(object) << 32) + low.astype(object)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the valid rows with their `code` (one byte per subvector) and squared quantization `error`.

    Ties go to the lower entry index. The error is null if it overflows 64 bits.
    """

    def encode_chunk(chunk: np.ndarray) -> pa.Array:
        results = [
            nearest_entries(subvectors, entries)
            for subvectors, entries in zip(chunk, codebooks.entries)
        ]
        codes = np.stack([nearest.entries for nearest in results], axis=1).astype(
            np.uint8
        )
        errors = sum(nearest.distances.astype(object) for nearest in results).tolist()
        code_array = to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * len(results)
        )
        error_array = pa.array(
            [value if value < 2**63 else None for value in errors], pa.int64()
        )
        return pa.StructArray.from_arrays([code_array, error_array], ["code", "error"])

    def encode(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_chunk(chunk) for chunk in codebooks.cut(column)]
        )

    temp_col = unique_column_name(vectors, "coded")
    encode_udf = arrow_udf(encode, DataType.fromDDL("code BINARY, error BIGINT"))
    encoded = vectors.where(_HAS_NO_NULLS).withColumn(
        temp_col, encode_udf(_vector_as_bigint())
    )
    return encoded.withColumns(
        {name: col(temp_col)[name] for name in ("code", "error")}
    ).drop(temp_col)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `decoded`, the concatenation of the codebook entries referenced by `code`. A null code decodes to null."""
    lookup_table = from_json(
        lit(str(codebooks.entries.tolist())), "ARRAY<ARRAY<ARRAY<BIGINT>>>"
    )

    def lookup_entry(entries: Column, part_idx: Column) -> Column:
        return entries[
            conv(F.hex(substring("code", part_idx + 1, 1)), 16, 10).cast("int")
        ]

    return codes.withColumn("decoded", flatten(transform(lookup_table, lookup_entry)))


def with_group_error(encoded: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the total `error` per `group_col` value, or null on 64-bit overflow. Null keys form a single group.

    The input is scanned twice, so materialize it first.
    """
    key = unique_column_name(encoded, "group_key")
    keyed = encoded.drop(output_col).withColumn(key, struct(group_col))
    total = when(every(isnotnull("error")), try_sum("error"))
    return join_lookup(
        keyed,
        materialize_as_parquet(keyed.groupBy(key).agg(total.alias(output_col))),
        [key],
    ).drop(key)


def _vector_as_bigint() -> Column:
    return col("vector").cast("array<bigint>")
