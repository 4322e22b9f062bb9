"""Exact nearest-neighbor codebook search in the Walsh-Hadamard domain, using only integer arithmetic.

A length-n transform needs only additions and subtractions and scales every squared distance by n. It concentrates the
energy of smooth data in the low-sequency coefficients, so a partial distance accumulated in sequency order quickly
exceeds the current best and the entry is pruned (Lu, Pan and Sun, "Efficient codeword search algorithm based on
Hadamard transform", 2000).
"""

from typing import NamedTuple

import numpy as np

from boxframe.llm.arrays import bounds_to_segment_ids, run_bounds


class NearestResult(NamedTuple):
    entries: np.ndarray
    distances: np.ndarray
    n_terms: int
    """Number of squared differences summed during the search."""


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power-of-two length and return its unnormalized transform in sequency order."""
    n_rows, width = rows.shape
    n_bits = (width - 1).bit_length()
    values = np.zeros((n_rows, 1 << n_bits), rows.dtype)
    values[:, :width] = rows
    for bit in range(n_bits):
        low, high = np.moveaxis(
            values.reshape(n_rows, 1 << (n_bits - bit - 1), 2, 1 << bit), 2, 0
        )
        low[...], high[...] = low + high, low - high

    # The index of the basis function with s sign changes is the bit-reversed Gray code of s.
    gray_codes = [s ^ (s >> 1) for s in range(1 << n_bits)]
    return values[:, [int(f"{code:0{n_bits}b}"[::-1], 2) for code in gray_codes]]


def nearest_entries(queries: np.ndarray, entries: np.ndarray) -> NearestResult:
    """Find the nearest row of `entries` for each row of `queries` by squared distance. Ties go to the lower index.

    Falls back to Python integers when components are large enough to risk 64-bit overflow.
    """
    max_abs = max(
        max(-int(matrix.min(initial=0)), int(matrix.max(initial=0)))
        for matrix in (queries, entries)
    )
    upper_bound = (4 * queries.shape[1] * max_abs) ** 2 + 1
    dtype = np.int64 if upper_bound < 2**63 else object
    query_coeffs, entry_coeffs = (
        walsh_hadamard(matrix.astype(dtype)).T.copy() for matrix in (queries, entries)
    )
    best_entry = np.zeros(len(queries), int)
    best_dist = np.full(len(queries), upper_bound, dtype)
    n_terms = 0

    def filter_candidates(
        distances: np.ndarray, query_idx: np.ndarray, entry_idx: np.ndarray
    ) -> np.ndarray:
        return np.flatnonzero(
            distances < best_dist[query_idx] + (entry_idx < best_entry[query_idx])
        )

    query_idx, entry_idx = np.divmod(
        np.arange(len(queries) * len(entries)), len(entries)
    )
    partial_dist = np.zeros(len(query_idx), dtype)
    for n_summed, (query_values, entry_values) in enumerate(
        zip(query_coeffs, entry_coeffs), start=1
    ):
        partial_dist += (query_values[query_idx] - entry_values[entry_idx]) ** 2
        n_terms += len(query_idx)
        if n_summed.bit_count() == 1:
            # After 1, 2, 4, ... coefficients, fully evaluate each query's top candidate to tighten the bound.
            top_candidates = _segment_argmin(partial_dist, run_bounds(query_idx))
            top_query = query_idx[top_candidates]
            top_entry = entry_idx[top_candidates]
            remaining_terms = (
                query_coeffs[n_summed:, top_query] - entry_coeffs[n_summed:, top_entry]
            ) ** 2
            full_dist = partial_dist[top_candidates] + remaining_terms.sum(axis=0)
            n_terms += remaining_terms.size
            improved = filter_candidates(full_dist, top_query, top_entry)
            best_entry[top_query[improved]], best_dist[top_query[improved]] = (
                top_entry[improved],
                full_dist[improved],
            )
        active = filter_candidates(partial_dist, query_idx, entry_idx)
        query_idx, entry_idx, partial_dist = (
            query_idx[active],
            entry_idx[active],
            partial_dist[active],
        )
    return NearestResult(best_entry, best_dist // len(query_coeffs), n_terms)


def _segment_argmin(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index in `values` of each segment's first minimum."""
    segment_ids = bounds_to_segment_ids(bounds)
    minima = np.flatnonzero(
        values == np.minimum.reduceat(values, bounds[:-1])[segment_ids]
    )
    return minima[run_bounds(segment_ids[minima])[:-1]]
