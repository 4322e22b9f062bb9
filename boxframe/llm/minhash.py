"""Per-task routines for near-duplicate detection: shingling, MinHash signatures and the similarity join per tile."""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from boxframe.llm.arrays import (
    lengths_to_bounds,
    flat_lists,
    concat_ranges,
    to_list_array,
    bounds_to_segment_ids,
    run_bounds,
)
from boxframe.llm.words import LOWER_CASE, ngram_hashes, mix64, split_words

N_PERMUTATIONS = 128
SUMMARY_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"

_MULTIPLIERS = mix64(np.arange(1, N_PERMUTATIONS + 1)) | np.uint64(1)
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimilaritySettings:
    """Matching settings: two texts match if the Jaccard similarity of their word shingles is at least `percent`%.

    `miss_rate` bounds the probability that candidate generation misses a pair exactly at that threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-8

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                f"Signatures of {N_PERMUTATIONS} coordinates cannot find {self}"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of signature positions that must agree for a pair to be a candidate."""
        p, n = self.percent / 100, N_PERMUTATIONS
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    @property
    def prefix_length(self) -> int:
        """Prefix filter length: under any global posting order, a candidate pair's prefixes of this length overlap."""
        return N_PERMUTATIONS - self.min_collisions + 1


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes for each text in a batch."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        words = split_words(texts, LOWER_CASE)
        # Zero-pad each text so that one with fewer than `n_words` words still yields a single shingle.
        starts = words.bounds[:-1] + (n_words - 1) * np.arange(len(texts))
        padded = np.zeros(len(words.hashes) + (n_words - 1) * len(texts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes
        n_shingles = np.maximum(words.counts - n_words + 1, words.counts > 0)
        shingles = ngram_hashes(padded, n_words).take(concat_ranges(starts, n_shingles))
        bounds = lengths_to_bounds(n_shingles)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[run_bounds(shingles)] = is_first[bounds] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return cls(
            shingles.take(distinct_indices), np.searchsorted(distinct_indices, bounds)
        )

    def signatures(self) -> np.ndarray:
        """Compute each set's MinHash signature. The low bits encode the position, so each value is a posting key."""
        minima = np.full((N_PERMUTATIONS, len(self.bounds) - 1), ~np.uint64(0))
        for start in range(0, len(self.shingles), _SHINGLES_PER_BATCH):
            chunk = self.shingles[start : start + _SHINGLES_PER_BATCH]
            offsets = self.bounds.clip(start, start + len(chunk)) - start
            non_empty = np.flatnonzero(np.diff(offsets))
            chunk_minima = [
                np.minimum.reduceat(chunk * multiplier, offsets[non_empty])
                for multiplier in _MULTIPLIERS
            ]
            minima[:, non_empty] = np.minimum(minima[:, non_empty], chunk_minima)
        return minima.T.view(np.int64) & -N_PERMUTATIONS | np.arange(N_PERMUTATIONS)


def summarize(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(hashes)
        for hashes in np.split(shingle_sets.shingles, shingle_sets.bounds[1:-1])
    ]
    signatures = to_list_array(
        shingle_sets.signatures().ravel(), N_PERMUTATIONS * np.arange(len(texts) + 1)
    )
    columns = [np.diff(shingle_sets.bounds), pa.array(digests, pa.binary()), signatures]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "signature"])


def build_inverted_index(
    docs: pa.RecordBatch, similarity: SimilaritySettings
) -> pa.RecordBatch:
    """Return one row per distinct `shingle`, with the ids of the documents that contain it in `holders`."""
    shingle_sets = ShingleSets.of(docs["text"], similarity.shingle_words)
    order = np.argsort(shingle_sets.shingles, kind="stable")
    shingles = shingle_sets.shingles[order].view(np.int64)
    doc_ids = docs["doc_id"].take(bounds_to_segment_ids(shingle_sets.bounds)[order])
    runs = run_bounds(shingles)
    return pa.record_batch(
        [shingles[runs[:-1]], to_list_array(doc_ids, runs)], ["shingle", "holders"]
    )


class TileJoin:
    """Inverted-index similarity self-join within each tile of a batch sorted by `tile`.

    Each row has a `text`, its signature `prefix`, its current `component` and a `side`. Rows with the same `side` have
    already been compared with each other.
    """

    def __init__(self, batch: pa.RecordBatch, similarity: SimilaritySettings):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        self._percent = similarity.percent
        self._min_collisions = similarity.min_collisions
        self._signatures = shingle_sets.signatures()
        self._starts = shingle_sets.bounds
        self._sizes = np.diff(shingle_sets.bounds)
        distinct_shingles, self._shingles = np.unique(
            shingle_sets.shingles, return_inverse=True
        )
        self._marked_by = np.full(len(distinct_shingles), -1, np.int32)
        self._prefixes, self._prefix_bounds = flat_lists(batch["prefix"])
        self._tiles = run_bounds(batch["tile"].to_numpy())
        self._sides = batch["side"].to_numpy()
        self._components = batch["component"].to_numpy().copy()

    def merged_components(self) -> np.ndarray:
        """Return, for each row, the minimum component id reachable through matches in its tile."""
        for start, end in zip(self._tiles.tolist(), self._tiles[1:].tolist()):
            self._join(start, end)
        return self._components

    def _join(self, start: int, end: int) -> None:
        bounds = self._prefix_bounds[start : end + 1] - self._prefix_bounds[start]
        keys = self._prefixes[self._prefix_bounds[start] : self._prefix_bounds[end]]
        order = np.argsort(keys, kind="stable")
        posting_rows = bounds_to_segment_ids(bounds)[order]
        list_start = np.searchsorted(keys[order], keys)
        n_earlier = np.argsort(order) - list_start
        for row in range(1, end - start):
            key_slice = slice(bounds[row], bounds[row + 1])
            candidates = np.flatnonzero(
                np.bincount(
                    posting_rows.take(
                        concat_ranges(list_start[key_slice], n_earlier[key_slice])
                    )
                )
            )
            self._link(
                start + row,
                self._matches(start + row, start + candidates),
                self._components[start:end],
            )

    def _matches(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the prefix filter candidates that reach `min_collisions`, by descending collision count.

        Collisions are counted by comparing signatures directly, which avoids merging the long posting lists.
        """
        candidates = candidates[
            (self._components[candidates] != self._components[row])
            & (self._sides[candidates] != self._sides[row])
        ]
        collisions = (self._signatures[candidates] == self._signatures[row]).sum(axis=1)
        order = np.argsort(-collisions, kind="stable")
        return candidates[order[collisions[order] >= self._min_collisions]]

    def _link(self, row: int, matches: np.ndarray, tile_components: np.ndarray) -> None:
        """Verify matches in growing batches and merge their components, skipping rows that are already connected."""
        batch_size = 1
        while len(matches):
            batch = matches[:batch_size]
            matches = matches[batch_size:]
            to_merge = self._components[
                np.append(batch[self._confirmed(row, batch)], row)
            ]
            tile_components[(tile_components[:, None] == to_merge).any(axis=1)] = (
                to_merge.min()
            )
            matches = matches[self._components[matches] != self._components[row]]
            batch_size *= 8

    def _confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._marked_by[self._shingles[self._starts[row] : self._starts[row + 1]]] = row
        sizes = self._sizes[candidates]
        is_shared = (
            self._marked_by.take(
                self._shingles.take(concat_ranges(self._starts[candidates], sizes))
            )
            == row
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_bounds(sizes)[:-1], dtype=np.int64
        )
        return 100 * n_shared >= self._percent * (sizes + self._sizes[row] - n_shared)
