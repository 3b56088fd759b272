"""Recompression of word sequences, used to select an anchor for each sliding window.

See Jeż, "Recompression: a simple and powerful technique for word equations" (2016). Each phase
replaces runs of a symbol, and then pairs of a left and a right symbol, with new symbols. A symbol's
name is a hash of what it replaces, and one bit of that hash classifies it as left or right. All tasks
therefore produce the same names and pairings without sharing a dictionary.

Identical passages parse identically except near their boundaries. To make this exact, each symbol tracks
its context: the range of words that determined it. Wherever those words recur, so does the symbol.
"""

from typing import NamedTuple

import numpy as np

# Each phase lengthens symbols by about a third, so after ten their contexts exceed typical window sizes.
NUM_PHASES = 10
# An anchor's windows must fit in a 64-bit bitmask.
MAX_REACH = 63

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_INDEX = 2**32 - 1


class Symbols(NamedTuple):
    """Columnar symbols, each covering the words ``[start, end)`` and determined by the context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def parse(word_hashes: np.ndarray) -> Symbols:
    """Recompress 64-bit word hashes and return all generated symbols, ordered by phase and position."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    generated = []
    for phase in range(NUM_PHASES):
        symbols, runs = _compress_runs(symbols, word_hashes)
        symbols, pairs = _compress_pairs(symbols, phase)
        generated += [runs, pairs]
    return Symbols(*map(np.concatenate, zip(*generated)))


def find_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors of the windows beginning at ``starts``, as ``(name, first, bits)``.

    A window's anchor is the longest symbol whose context lies inside it, falling back to its first word.
    It depends only on the window's words, so identical windows have the same anchor at the same offset.
    Bit ``i`` of ``bits`` is set if the window at ``first + i`` selected this occurrence of the anchor.
    """
    reach = min(window, MAX_REACH)
    symbols = parse(word_hashes)
    symbols = symbols.take(
        np.flatnonzero((symbols.high - symbols.low <= reach) & (symbols.low >= 0))
    )
    n_symbols = len(symbols.name)
    priority = (symbols.end - symbols.start).astype(np.int64) << 32 | (
        _MAX_INDEX - np.arange(n_symbols)
    )
    max_priority = _max_covering_value(
        np.maximum(symbols.high - reach, 0), symbols.low, priority, len(word_hashes)
    )[starts]
    anchor_indices = np.where(
        max_priority > 0, _MAX_INDEX - (max_priority & _MAX_INDEX), n_symbols + starts
    )

    run_starts = np.flatnonzero(
        np.append(True, (np.diff(anchor_indices) != 0) | (np.diff(starts) != 1))
    )
    occurrences, first_runs, inverse = np.unique(
        anchor_indices[run_starts], return_index=True, return_inverse=True
    )
    first = starts[run_starts[first_runs]]
    bits = np.zeros(len(occurrences), np.int64)
    run_masks = ~(np.int64(-1) << np.diff(run_starts, append=len(starts)))
    np.bitwise_or.at(bits, inverse, run_masks << (starts[run_starts] - first[inverse]))
    return np.concatenate([symbols.name, word_hashes])[occurrences], first, bits


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    run_starts = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    run_ends = np.append(run_starts[1:], len(symbols.name)) - 1
    start = symbols.start[run_starts]
    end = symbols.end[run_ends]
    low = np.minimum(symbols.low[run_starts], start - 1)
    high = np.maximum(symbols.high[run_ends], end + 1)
    # The adjacent word usually determines a run boundary. Otherwise, include the adjacent symbol's context.
    prev_low, next_high = _neighbour_context_bounds(symbols)
    ambiguous = np.flatnonzero(word_hashes[start - 1] == word_hashes[end - 1])
    low[ambiguous] = prev_low[run_starts[ambiguous]]
    ambiguous = np.flatnonzero(word_hashes.take(end, mode="clip") == word_hashes[start])
    high[ambiguous] = next_high[run_ends[ambiguous]]

    name = symbols.name[run_starts]
    runs = np.flatnonzero(run_ends > run_starts)
    name[runs] = _combine_hashes(
        name[runs], (run_ends[runs] - run_starts[runs]).astype(np.uint64)
    )
    symbols = Symbols(name, start, end, low, high)
    return symbols, symbols.take(runs)


def _compress_pairs(symbols: Symbols, phase: int) -> tuple[Symbols, Symbols]:
    is_right = (symbols.name & np.uint64(1 << phase)) != 0
    is_pair_start = ~is_right[:-1] & is_right[1:]
    pairs = np.flatnonzero(is_pair_start)
    name = symbols.name.copy()
    end = symbols.end.copy()
    name[pairs], end[pairs] = (
        _combine_hashes(name[pairs], name[pairs + 1]),
        end[pairs + 1],
    )
    # Pairing depends on the previous symbol for a right symbol, and on the next symbol for a left one.
    prev_low, next_high = _neighbour_context_bounds(symbols)
    low = np.where(is_right, prev_low, symbols.low)
    high = np.where(is_right, symbols.high, next_high)
    symbols = Symbols(name, symbols.start, end, low, high)
    return symbols.take(np.flatnonzero(np.append(True, ~is_pair_start))), symbols.take(
        pairs
    )


def _neighbour_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's context start and the next symbol's context end for each symbol."""
    return np.append(np.int32(-1), symbols.low[:-1]), np.append(
        symbols.high[1:], symbols.end[-1] + 1
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER + right
    mixed = (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def _max_covering_value(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges ``[first, last]`` covering each position, or 0 if none do."""
    levels = np.frexp(last - first + 1)[1] - 1
    max_values = np.zeros(size, np.int64)
    # Reverse sparse table: cover each range with two overlapping power-of-two blocks, then push values to their halves.
    for level in range(levels.max(initial=0), -1, -1):
        width = 1 << level
        indices = np.flatnonzero(levels == level)
        max_values[width:] = np.maximum(max_values[width:], max_values[:-width])
        np.maximum.at(max_values, first[indices], values[indices])
        np.maximum.at(max_values, last[indices] - width + 1, values[indices])
    return max_values
