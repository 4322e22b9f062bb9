"""Per-task steps of passage deduplication: selecting suffixes, comparing sorted suffixes and removing duplicate spans.

A *window* is an n-gram of `min_words` words. Its minimiser is the *seed* (a shorter n-gram inside it) with the smallest
hash. Equal windows have the same seed at the same offset, so only suffixes that start at a minimiser need to be sorted.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boxframe.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    flat_lists,
    concat_ranges,
    to_list_array,
    bounds_to_segment_ids,
    to_padded_matrix,
    run_bounds,
)
from boxframe.llm.words import Words, ngram_hashes, mix64, split_words

# Columns that identify a document and define document order.
DOCUMENT_KEY = ["doc", "variant"]
REMOVAL_SCHEMA = "text string, removed_words bigint, removed_spans array<struct<start: bigint, length: bigint>>"

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class _Minimisers(NamedTuple):
    """Selected suffixes, each with the consecutive windows it is the minimiser of. Positions are batch-wide."""

    owner: np.ndarray
    position: np.ndarray
    seed: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray

    def windows(self) -> np.ndarray:
        return concat_ranges(self.first_window, self.n_windows)


def _to_global_positions(words: Words, local_positions: pa.Array) -> np.ndarray:
    """Convert per-text lists of word positions to batch-wide positions."""
    values, bounds = flat_lists(local_positions)
    return values + words.bounds[bounds_to_segment_ids(bounds)]


def _rows(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | columns
    )


def matching_neighbours(batch: pa.RecordBatch, max_run: int) -> pa.RecordBatch:
    """Return the `positions` of sorted suffixes that share a seed with a neighbour, one row per seed and document.

    A run of equal seeds is flagged `crowded` if it is longer than `max_run` or may continue in another batch.
    """
    run_lengths = np.diff(run_bounds(batch["seed"].to_numpy()))
    crowded = run_lengths > max_run
    crowded[:1] = crowded[-1:] = True
    bounds = np.unique(
        np.concatenate(
            [run_bounds(batch[name].to_numpy()) for name in ("seed", *DOCUMENT_KEY)]
        )
    )
    selected = np.flatnonzero(
        np.repeat(crowded | (run_lengths > 1), run_lengths)[bounds[:-1]]
    )
    positions = to_list_array(batch["position"], bounds).take(selected)
    return _rows(
        batch,
        bounds[selected],
        positions=positions,
        crowded=np.repeat(crowded, run_lengths)[bounds[selected]],
    )


@dataclass(frozen=True)
class SparseSuffixes:
    """Deduplication steps for passages of at least `min_words` words."""

    min_words: int

    @property
    def seed_words(self) -> int:
        return max(self.min_words // 3, 1)

    @property
    def reach(self) -> int:
        """Number of words, left and right combined, needed to extend a seed to a full window."""
        return self.min_words - self.seed_words

    def retain(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the `position` and `seed` of each suffix that starts at a minimiser."""
        words = split_words(batch["text"])
        minimisers = self._minimisers(words)
        position = (minimisers.position - words.bounds[minimisers.owner]).astype(
            np.int32
        )
        return _rows(batch, minimisers.owner, position=position, seed=minimisers.seed)

    def surroundings(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the context of each suffix in `positions`: its windows' word hashes, ordered outwards from the seed."""
        words = split_words(batch["text"])
        minimisers = self._listed(words, batch["positions"])
        word_codes = words.hashes.astype(np.uint32) | np.uint32(1)
        n_before = minimisers.position - minimisers.first_window
        n_after = self.reach - n_before + minimisers.n_windows - 1
        before = to_binary_array(
            word_codes.take(-concat_ranges(1 - minimisers.position, n_before)),
            lengths_to_bounds(n_before),
        )
        after = to_binary_array(
            word_codes.take(
                concat_ranges(minimisers.position + self.seed_words, n_after)
            ),
            lengths_to_bounds(n_after),
        )
        position = (minimisers.position - words.bounds[minimisers.owner]).astype(
            np.int32
        )
        return _rows(
            batch,
            minimisers.owner,
            position=position,
            seed=minimisers.seed,
            before=before,
            after=after,
        )

    def extend(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find runs of windows that also occur in an earlier document, given sorted suffixes with their context.

        The longest common prefix (LCP) of adjacent suffixes gives the match length to the right. Matches are then
        extended left one word at a time, with each step requiring one fewer matching word on the right.
        """
        before, after = (self._word_matrix(batch[side]) for side in ("before", "after"))
        seed = batch["seed"].to_numpy()
        match_lengths = np.logical_and.accumulate(
            (after[1:] == after[:-1]) & (after[1:] != 0), axis=1
        ).sum(axis=1)
        lcp = np.append(-1, np.where(seed[1:] == seed[:-1], match_lengths, -1))

        doc_keys = np.column_stack([batch[name].to_numpy() for name in DOCUMENT_KEY])
        doc_order = np.lexsort(doc_keys.T[::-1])
        n_before, n_after = (
            np.count_nonzero(side, axis=1)[doc_order] for side in (before, after)
        )
        left_hashes = np.zeros(len(batch), np.uint64)
        is_duplicate = np.zeros((len(batch), self.reach + 1), np.int8)
        for n_left in range(self.reach + 1):
            if n_left:
                left_hashes = mix64(left_hashes + before[:, n_left - 1])
            right_hashes = mix64(np.cumsum(lcp < self.reach - n_left))
            rows = doc_order[(n_before >= n_left) & (n_after >= self.reach - n_left)]
            _, first_indices, group_ids = np.unique(
                mix64(right_hashes[rows]) + left_hashes[rows], True, True
            )
            is_duplicate[rows, self.reach - n_left] = (
                doc_keys[rows] != doc_keys[rows[first_indices[group_ids]]]
            ).any(axis=1)

        edges = np.diff(is_duplicate, axis=1, prepend=0, append=0)
        (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        first_window = batch["position"].to_numpy()[row] - self.reach + start
        return _rows(
            batch,
            row,
            first_window=first_window.astype(np.int32),
            n_windows=(end - start).astype(np.int32),
        )

    def extensions(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the hash and earliest document of each distinct window around the seeds at `positions`."""
        batch = batch.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        words = split_words(batch["text"])
        minimisers = self._listed(words, batch["positions"])
        hashes, first_indices = np.unique(
            ngram_hashes(words.hashes, self.min_words).take(minimisers.windows()),
            return_index=True,
        )
        return _rows(
            batch,
            np.repeat(minimisers.owner, minimisers.n_windows)[first_indices],
            extension=hashes.view(np.int64),
        )

    def cut(
        self,
        texts: pa.Array,
        first_windows: pa.Array,
        n_windows: pa.Array,
        crowded: pa.Array,
        originals: pa.Array,
    ) -> pa.Array:
        """Remove the given runs of windows, plus windows of `crowded` suffixes whose hash is not in `originals`."""
        words = split_words(texts)
        duplicates = [
            concat_ranges(
                _to_global_positions(words, first_windows), flat_lists(n_windows)[0]
            )
        ]
        windows = self._listed(words, crowded).windows()
        hashes = ngram_hashes(words.hashes, self.min_words).take(windows).view(np.int64)
        bounds, (original_hashes, original_bounds) = np.searchsorted(
            windows, words.bounds
        ), flat_lists(originals)
        for row in np.flatnonzero(np.diff(bounds)):
            window_slice = slice(*bounds[row : row + 2])
            original_slice = slice(*original_bounds[row : row + 2])
            duplicates.append(
                windows[window_slice][
                    ~np.isin(hashes[window_slice], original_hashes[original_slice])
                ]
            )
        n_started = np.bincount(
            np.concatenate(duplicates), minlength=len(words.hashes)
        ).cumsum()
        n_ended = np.pad(n_started, (self.min_words, 0))[: len(n_started)]
        return _remove_words(texts, words, n_started > n_ended)

    def _word_matrix(self, contexts: pa.Array) -> np.ndarray:
        data, bounds = flatten_bytes(contexts)
        return to_padded_matrix(data.view(np.uint32), bounds // 4, self.reach)

    def _minimisers(self, words: Words) -> _Minimisers:
        seeds = ngram_hashes(words.hashes, self.seed_words)
        # Pack the position into the low 32 bits, so the sliding minimum breaks ties by the leftmost seed.
        minima = seeds & ~_LOW_32_MASK | np.arange(len(seeds), dtype=np.uint64)
        covered = 0
        while step := min(covered + 1, self.reach - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        windows = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        seed_positions = (minima.take(windows) & _LOW_32_MASK).view(np.int64)
        runs = run_bounds(seed_positions)
        position = seed_positions[runs[:-1]]
        row_indices = np.searchsorted(words.bounds, position, "right") - 1
        return _Minimisers(
            row_indices,
            position,
            seeds[position].view(np.int64),
            windows[runs[:-1]],
            np.diff(runs),
        )

    def _listed(self, words: Words, positions: pa.Array) -> _Minimisers:
        minimisers = self._minimisers(words)
        selected = np.searchsorted(
            minimisers.position, np.sort(_to_global_positions(words, positions))
        )
        return _Minimisers(*(column[selected] for column in minimisers))


def _remove_words(texts: pa.Array, words: Words, is_removed: np.ndarray) -> pa.Array:
    """Drop flagged words and their trailing whitespace; return text (null if unchanged), removed count and spans."""
    data, text_bounds = flatten_bytes(texts)
    row_indices = bounds_to_segment_ids(words.bounds)
    runs = run_bounds(2 * row_indices + is_removed)
    run_starts, run_ends = (
        bounds[is_removed[runs[:-1]]] for bounds in (runs[:-1], runs[1:])
    )
    end_bytes = np.minimum(
        np.append(words.first_bytes, len(data))[run_ends],
        text_bounds[row_indices[run_starts] + 1],
    )
    byte_spans = np.column_stack([words.first_bytes[run_starts], end_bytes])
    span_bounds = np.searchsorted(run_starts, words.bounds)

    cleaned_texts = [None] * len(texts)
    char_spans = np.zeros_like(byte_spans)
    for row in np.flatnonzero(np.diff(span_bounds)):
        span_slice = slice(*span_bounds[row : row + 2])
        offsets = [
            text_bounds[row],
            *byte_spans[span_slice].ravel(),
            text_bounds[row + 1],
        ]
        parts = [
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in zip(offsets, offsets[1:])
        ]
        cleaned_texts[row] = "".join(parts[::2])
        char_spans[span_slice] = np.cumsum([len(part) for part in parts[:-1]]).reshape(
            -1, 2
        )
    span_rows = pa.StructArray.from_arrays(
        [char_spans[:, 0], char_spans[:, 1] - char_spans[:, 0]], ["start", "length"]
    )
    n_removed = np.bincount(row_indices[is_removed], minlength=len(texts))
    columns = [
        pa.array(cleaned_texts, pa.string()),
        n_removed,
        to_list_array(span_rows, span_bounds),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "removed_words", "removed_spans"]
    )
