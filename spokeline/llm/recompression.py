"""Recompression (Jeż, 2015): a locally consistent parsing that gives equal passages the same symbols at any offset.

Each round has two steps. Block compression replaces every run of a repeated symbol with a new symbol. Pair compression
then classifies each symbol as left or right by one bit of its hash, and merges every adjacent left-right pair. A new
symbol is identified by a hash of its parts, so all tasks in a job agree on symbols without sharing a dictionary.

A step inspects at most one neighbour on each side. Each symbol tracks its context, the range of words that all previous
steps inspected to produce it. Any text containing those words has the same symbol at the same relative position.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from spokeline.llm.arrays import changes, mix64, pair_names

_OUT_OF_BOUNDS = np.int32(1 << 30)


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (`names`), `lengths` in words and context word ranges [`since`, `until`)."""

    names: np.ndarray
    lengths: np.ndarray
    since: np.ndarray
    until: np.ndarray


def _merge_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols, returning the next level and the indices of its new symbols.

    A run's context includes both neighbours, since they determine its boundaries.
    """
    run_offsets = np.append(np.flatnonzero(changes(symbols.names)), len(symbols.names))
    starts = run_offsets[:-1]
    run_lengths = np.diff(run_offsets)
    context_starts = np.append(-_OUT_OF_BOUNDS, symbols.since)[starts]
    context_ends = np.append(symbols.until, _OUT_OF_BOUNDS)[run_offsets[1:]]
    merged = Symbols(
        symbols.names[starts], symbols.lengths[starts], context_starts, context_ends
    )
    new_indices = np.flatnonzero(run_lengths > 1)
    merged.names[new_indices] = pair_names(
        mix64(merged.names[new_indices]), run_lengths[new_indices].view(np.uint64)
    )
    merged.lengths[new_indices] *= run_lengths[new_indices]
    return merged, new_indices


def _merge_pairs(symbols: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, returning the next level and the indices of its new symbols.

    A left symbol depends on its right neighbour, and an unpaired right symbol depends on its left neighbour.
    """
    is_left = (symbols.names & np.uint64(1 << bit)) == 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    right_indices = starts + is_left[starts]
    context_starts = np.append(-_OUT_OF_BOUNDS, symbols.since)[right_indices]
    context_ends = np.append(symbols.until, _OUT_OF_BOUNDS)[right_indices]
    merged = Symbols(
        symbols.names[starts], symbols.lengths[starts], context_starts, context_ends
    )
    new_indices = np.flatnonzero(is_pair_start[starts])
    merged.names[new_indices] = pair_names(
        merged.names[new_indices], symbols.names[right_indices[new_indices]]
    )
    merged.lengths[new_indices] += symbols.lengths[right_indices[new_indices]]
    return merged, new_indices


def _iter_symbols_within_width(
    word_hashes: np.ndarray, width: int
) -> Iterator[Symbols]:
    """Yield each step's new symbols whose context spans at most `width` words."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    for step in count():
        if not (level.until - width <= level.since).any():
            return
        level, new_indices = (
            _merge_pairs(level, step // 2 % 64) if step % 2 else _merge_runs(level)
        )
        indices_within_width = new_indices[
            level.until[new_indices] - width <= level.since[new_indices]
        ]
        yield Symbols(*(column[indices_within_width] for column in level))


def compute_window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of each sliding window of `width` words: a hash of the longest symbol whose context fits in it.

    Equal windows therefore have equal anchors, and adjacent windows usually share one. A window with no such symbol,
    for example in the middle of a long run, has anchor 0.
    """
    length_bits = width.bit_length()
    # An entry in row k applies to 2**k consecutive windows, so two entries cover all windows containing a context.
    sparse_table = np.zeros((length_bits, len(word_hashes)), np.uint64)
    for symbols in _iter_symbols_within_width(word_hashes, width):
        rank = (symbols.lengths.astype(np.uint64) << (64 - length_bits)) | (
            symbols.names >> length_bits
        )
        first_window = np.maximum(symbols.until - width, 0)
        last_window = symbols.since
        row = np.frexp(last_window - first_window + 1)[1].astype(np.int64) - 1
        for start in (first_window, last_window + 1 - (1 << row)):
            np.maximum.at(sparse_table.ravel(), row * len(word_hashes) + start, rank)
    for row in range(length_bits - 1, 0, -1):
        parent_row = sparse_table[row]
        child_row = sparse_table[row - 1]
        half_span = 1 << (row - 1)
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(
            child_row[half_span:], parent_row[:-half_span], out=child_row[half_span:]
        )
    return sparse_table[0].copy()
