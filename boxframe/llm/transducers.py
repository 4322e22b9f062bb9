"""Run a deterministic transducer over all chunks of a long input in parallel.

A chunk's *state map* maps each possible entry state to the resulting exit state and output total. Map composition
is associative, so a parallel prefix scan yields each chunk's actual entry state and the cumulative output
before it.
"""

from typing import NamedTuple, Protocol

import numpy as np

from boxframe.llm.arrays import run_bounds

START = 0
CHUNK = 128
_LOOKBACK = 16
_MAX_LOOKBACK = 64
_STATE_BITS = 32


class Transducer(Protocol):
    padding: int

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the transition outputs."""


class Output(NamedTuple):
    """The output at each position of each chunk, and the cumulative output before each chunk."""

    emitted: np.ndarray
    before_chunk: np.ndarray

    def total_before(self, positions: np.ndarray) -> np.ndarray:
        chunk, offset = np.divmod(positions, CHUNK)
        return self.before_chunk[chunk] + (
            self.emitted[chunk] * (np.arange(CHUNK) < offset[:, None])
        ).sum(axis=1)


def transduce(transducer: Transducer, symbols: np.ndarray) -> Output:
    """Run `transducer` on `symbols` with at least one padding symbol appended, and return its output."""
    padded = np.pad(
        symbols, (0, CHUNK - len(symbols) % CHUNK), constant_values=transducer.padding
    )
    symbols_by_offset = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
    entries, exits, emitted = _state_maps(transducer, symbols_by_offset)

    # Give each chunk's entry states dense indices (lanes), so each state map is a row of one narrow table.
    chunk = entries >> _STATE_BITS
    first_entry = run_bounds(chunk)
    lane = np.arange(len(entries)) - first_entry[chunk]
    next_lane = np.zeros((symbols_by_offset.shape[1], lane.max() + 1), np.int64)
    totals = np.zeros_like(next_lane)
    next_lane[chunk, lane] = (
        np.searchsorted(entries, _pack_chunk_state(chunk + 1, exits))
        - first_entry[chunk + 1]
    )
    totals[chunk, lane] = emitted.sum(axis=1)

    _prefix_scan(next_lane, totals)
    actual_lane = np.append(0, next_lane[:-1, 0])
    return Output(emitted[first_entry[:-1] + actual_lane], np.append(0, totals[:-1, 0]))


def _pack_chunk_state(chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
    return chunks << _STATE_BITS | states


def _run(
    transducer: Transducer, states: np.ndarray, symbols_by_offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    emitted = np.empty(symbols_by_offset.shape, np.int32)
    for offset, symbols in enumerate(symbols_by_offset):
        states, emitted[offset] = transducer.step(states, symbols)
    return states, emitted.T


def _state_maps(
    transducer: Transducer, symbols_by_offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (chunk, entry state) pairs with their exit states and outputs.

    The state space is too large to enumerate, so an entry state is predicted from the tail of the previous chunk.
    Each map is then extended until it covers every exit state of the previous map. New states are also tried
    speculatively on later chunks, since input on which states fail to converge within a chunk is usually periodic.
    """
    n_chunks = symbols_by_offset.shape[1]
    predicted_states, _ = _run(
        transducer, np.full(n_chunks - 1, START), symbols_by_offset[-_LOOKBACK:, :-1]
    )
    frontier = _pack_chunk_state(
        np.arange(n_chunks), np.append(START, predicted_states)
    )
    entries, runs, lookahead = frontier[:0], [], 1
    while len(frontier):
        chunks, states = np.divmod(frontier, 1 << _STATE_BITS)
        exits, emitted = _run(
            transducer, states, symbols_by_offset.take(chunks, axis=1)
        )
        entries = np.append(entries, frontier)
        runs.append((exits, emitted))
        missing = np.setdiff1d(_pack_chunk_state(chunks + 1, exits), entries)
        candidates = (
            missing[:, None] + _pack_chunk_state(np.arange(lookahead), 0)
        ).ravel()
        frontier = np.setdiff1d(
            candidates[candidates >> _STATE_BITS < n_chunks], entries
        )
        lookahead = min(2 * lookahead, _MAX_LOOKBACK)
    order = np.argsort(entries)
    exits, emitted = (np.concatenate(arrays)[order] for arrays in zip(*runs))
    return entries[order], exits, emitted


def _prefix_scan(next_lane: np.ndarray, totals: np.ndarray) -> None:
    """Compose each chunk's state map with all preceding maps, in place (Hillis-Steele inclusive scan)."""
    stride = 1
    while stride < len(next_lane):
        intermediate_lane = next_lane[:-stride].copy()
        totals[stride:] = totals[:-stride] + np.take_along_axis(
            totals[stride:], intermediate_lane, axis=1
        )
        next_lane[stride:] = np.take_along_axis(
            next_lane[stride:], intermediate_lane, axis=1
        )
        stride *= 2
