"""Locality-sensitive hashing: short digests that are similar for similar texts.

A five-byte window slides over the text, and six triplets from each window are hashed into buckets. The digest
stores the log-scaled text length and the quartile of each bucket's count, using two bits per bucket
(based on Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash", 2013; the digests are not TLSH-compatible).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from boxframe.llm.arrays import flatten_bytes, make_text_udf
from boxframe.llm.words import mix64

N_BUCKETS = 512
DIGEST_BYTES = 1 + N_BUCKETS // 4

_WINDOW_BYTES = 5
# Each triplet consists of the last byte of a window and two of the four preceding bytes.
_TRIPLET_MASKS = [
    np.uint64(0xFF << 32 | 0xFF << 8 * i | 0xFF << 8 * j)
    for i in range(4)
    for j in range(i)
]
_MULTIPLIERS = mix64(np.arange(1, len(_TRIPLET_MASKS) + 1)) | np.uint64(1)
_BUCKET_SHIFT = 65 - N_BUCKETS.bit_length()
_WINDOWS_PER_BATCH = 1 << 15

_LENGTH_STEPS_PER_DOUBLING = 4
# Per-bucket cost for a quartile difference of 0, 1, 2 or 3, and its expected value for unrelated digests.
_QUARTILE_COSTS = np.array([0, 1, 2, 6])
_EXPECTED_RANDOM_COST = 1.625
# Weight of the length term in the distance, and the difference in length steps at which it saturates.
_LENGTH_WEIGHT = 0.1
_MAX_LENGTH_STEPS = 12


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the digest of each full text as a fixed-length lowercase hex string. Requires no shuffle.

    Texts of any length are supported. Nulls are treated as empty, and identical texts get identical digests.
    Empty input produces empty output, and an existing `output_col` column is overwritten.
    """
    return docs.withColumn(
        output_col, make_text_udf(_compute_digests, "string")(text_col)
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return 1 minus the normalized digest distance: 1 if equal, about 0 if unrelated, null if either is null."""
    return make_text_udf(_compute_similarity, "double")(first, second)


def _bucket_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count triplets per text and bucket. One window ends at each byte; texts are left-padded with zeros."""
    counts = np.zeros((len(bounds) - 1, N_BUCKETS), np.int64)
    padded = np.pad(data, (_WINDOW_BYTES - 1, 8))
    all_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    for start in range(0, len(data), _WINDOWS_PER_BATCH):
        windows = all_windows[start : start + _WINDOWS_PER_BATCH].copy()
        doc_ids = np.repeat(
            np.arange(len(counts)), np.diff(bounds.clip(start, start + len(windows)))
        )
        offsets = np.arange(start, start + len(windows)) - bounds[doc_ids]
        partial_idx = np.flatnonzero(offsets < _WINDOW_BYTES - 1)
        windows[partial_idx] &= ~np.uint64(0) << (
            8 * (_WINDOW_BYTES - 1 - offsets[partial_idx])
        ).astype(np.uint64)
        counts_view = counts[doc_ids[0] : doc_ids[-1] + 1].reshape(-1)
        row_start = (doc_ids - doc_ids[0]) * N_BUCKETS
        for mask, multiplier in zip(_TRIPLET_MASKS, _MULTIPLIERS):
            buckets = ((windows & mask) + np.uint64(1)) * multiplier >> _BUCKET_SHIFT
            counts_view += np.bincount(
                row_start + buckets.view(np.int64), minlength=len(counts_view)
            )
    return counts


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    counts = _bucket_counts(data, bounds)
    sorted_counts = np.sort(counts, axis=1)
    quartiles = sum(
        (counts > sorted_counts[:, [N_BUCKETS * q // 4 - 1]]).astype(np.uint8)
        for q in (1, 2, 3)
    )
    body = sum(quartiles[:, i::4] << 2 * i for i in range(4))
    length_codes = np.floor(
        _LENGTH_STEPS_PER_DOUBLING * np.log2(np.diff(bounds) + 1)
    ).astype(np.uint8)
    return pa.array(
        [digest.tobytes().hex() for digest in np.column_stack([length_codes, body])],
        pa.string(),
    )


def _parse_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the length code and bucket quartiles of each digest."""
    content = bytes.fromhex("".join(digests.fill_null("00" * DIGEST_BYTES).to_pylist()))
    rows = (
        np.frombuffer(content, np.uint8)
        .reshape(len(digests), DIGEST_BYTES)
        .astype(np.int16)
    )
    return rows[:, 0], np.hstack([rows[:, 1:] >> 2 * i & 3 for i in range(4)])


def _compute_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    (length_codes, quartiles), (other_length_codes, other_quartiles) = _parse_digests(
        first
    ), _parse_digests(second)
    bucket_distance = np.minimum(
        _QUARTILE_COSTS[np.abs(quartiles - other_quartiles)].mean(axis=1)
        / _EXPECTED_RANDOM_COST,
        1,
    )
    length_distance = np.minimum(
        np.abs(length_codes - other_length_codes) / _MAX_LENGTH_STEPS, 1
    )
    distance = (1 - _LENGTH_WEIGHT) * bucket_distance + _LENGTH_WEIGHT * length_distance
    return pa.array(
        1 - distance, mask=np.asarray(first.is_null()) | np.asarray(second.is_null())
    )
