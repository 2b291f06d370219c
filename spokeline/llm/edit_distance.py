"""Exact edit distance threshold checks using a banded bit-parallel algorithm (Myers, 1999).

Bit vectors use the conventional notation: `vp`/`vn` and `hp`/`hn` mark positive/negative vertical and horizontal
deltas in the dynamic programming (DP) matrix, and `d0` marks zero diagonal deltas.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from spokeline.llm.arrays import lengths_to_offsets

_COLUMNS_PER_STEP = 64
_ROWS_PER_STRIP = 64
_MAX_LANES = 8192
# Below this many lanes per strip column, NumPy call overhead costs more than checking each pair individually.
_LANES_PER_COLUMN = 0.15
_MAX_WORDS = 1 << 22


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether two texts differ by at most `max_edits` code point insertions, deletions and substitutions.

    Only rows `top` to `bottom` of one DP column are stored: `top_distance` for the top row, and a bit for each row
    where the distance increases (`vp`) or decreases (`vn`). Exits early for texts that differ throughout.
    """
    short, long = sorted((left, right), key=len)
    length_diff = len(long) - len(short)
    if length_diff > max_edits:
        return False
    slack = (max_edits - length_diff) // 2
    top = bottom = top_distance = vp = vn = 0
    match_masks: dict[str, int] = {}

    def get_distance(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(long), _COLUMNS_PER_STEP):
        end = min(start + _COLUMNS_PER_STEP, len(long))
        new_top = max(start - length_diff - slack, 0)
        new_bottom = min(end + slack, len(short))
        top_distance, shift, band_mask = (
            get_distance(new_top),
            new_top - top,
            (1 << (new_bottom - new_top)) - 1,
        )
        match_masks = {
            char: shifted
            for char, mask in match_masks.items()
            if (shifted := mask >> shift)
        }
        for row, char in enumerate(short[bottom:new_bottom], bottom - new_top):
            match_masks[char] = match_masks.get(char, 0) | (1 << row)
        new_rows_mask = band_mask ^ ((1 << (bottom - new_top)) - 1)
        top, bottom, vp, vn = (
            new_top,
            new_bottom,
            (vp >> shift) | new_rows_mask,
            vn >> shift,
        )

        for char in long[start:end]:
            match_or_neg = match_masks.get(char, 0) | vn
            d0 = (((match_or_neg & vp) + vp) ^ vp) | match_or_neg
            hp = ((vn | (band_mask ^ (d0 | vp))) << 1) | 1
            vp, vn = (
                ((vp & d0) << 1) | (band_mask ^ (d0 | hp))
            ) & band_mask, hp & d0 & band_mask
        top_distance += end - start
        if end >= length_diff and get_distance(end - length_diff) > max_edits:
            return False
    return True


def pairs_within_edit_distance(
    texts: Sequence[str],
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Evaluate `is_within_edit_distance` for many pairs of indices into `texts`.

    Pairs with similar edit budgets are batched together, one pair per vector lane.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    short_idx, long_idx = np.where(
        lengths[left_idx] <= lengths[right_idx],
        (left_idx, right_idx),
        (right_idx, left_idx),
    )
    length_diffs = lengths[long_idx] - lengths[short_idx]
    symbols = _encode_symbols(texts)
    offsets = lengths_to_offsets(lengths + _ROWS_PER_STRIP)
    alphabet_size = int(symbols.max(initial=0)) + 1
    is_match = np.zeros(len(left_idx), bool)
    for batch in _batch_pairs(
        np.flatnonzero(length_diffs <= max_edits), max_edits, short_idx, alphabet_size
    ):
        batch_short = short_idx[batch]
        batch_long = long_idx[batch]
        is_match[batch], unresolved = _check_distances_vectorized(
            symbols,
            alphabet_size,
            offsets[batch_short],
            offsets[batch_long],
            lengths[batch_short],
            length_diffs[batch],
            max_edits[batch],
        )
        for pair in batch[unresolved]:
            is_match[pair] = is_within_edit_distance(
                texts[short_idx[pair]], texts[long_idx[pair]], int(max_edits[pair])
            )
    return is_match


def _encode_symbols(texts: Sequence[str]) -> np.ndarray:
    """Concatenate the texts and map code points to dense ids. All get the same padding, so distances are unchanged."""
    padding = "\0" * _ROWS_PER_STRIP
    code_points = np.frombuffer(padding.join([*texts, ""]).encode("utf-32-le"), "<u4")
    used = np.zeros(code_points.max(initial=0) + 1, bool)
    used[code_points] = True
    return (used.cumsum() - 1).astype(np.min_scalar_type(used.sum()))[code_points]


def _batch_pairs(
    pairs: np.ndarray, max_edits: np.ndarray, short_idx: np.ndarray, alphabet_size: int
) -> Iterator[np.ndarray]:
    """Yield memory-bounded batches of pairs with similar strip widths."""
    widths = max_edits[pairs] + _ROWS_PER_STRIP
    width_classes = np.log2(widths.max(initial=1) / widths).astype(int)
    for width_class in np.unique(width_classes):
        group = pairs[width_classes == width_class]
        group = group[np.lexsort((short_idx[group], max_edits[group]))]
        batch_size = np.clip(
            _MAX_WORDS
            // max(alphabet_size, int(max_edits[group[-1]]) + _ROWS_PER_STRIP),
            1,
            _MAX_LANES,
        )
        yield from np.array_split(group, -(-len(group) // batch_size))


def _check_distances_vectorized(
    symbols: np.ndarray,
    alphabet_size: int,
    short_offsets: np.ndarray,
    long_offsets: np.ndarray,
    short_lengths: np.ndarray,
    length_diffs: np.ndarray,
    max_edits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the text pairs found to be within `max_edits`, and the indices of the few unresolved lanes.

    The DP matrices are filled in strips of 64 rows, each 64 columns to the right of the previous one. Only one row is
    stored between strips: its leftmost value (`left_distance`) and the `deltas` between adjacent values.
    """
    is_match = np.zeros(len(short_offsets), bool)
    lanes = np.arange(len(short_offsets))
    width = int(max_edits.max()) + _ROWS_PER_STRIP
    if len(lanes) < _LANES_PER_COLUMN * width:
        return is_match, lanes
    slack = (max_edits - length_diffs) // 2
    columns = np.arange(width)[:, None]
    row_bits = np.uint64(1) << np.arange(_ROWS_PER_STRIP, dtype=np.uint64)
    match_masks = np.zeros(len(lanes) * alphabet_size, np.uint64)
    # Pad with virtual columns left of the first column; the distance grows by one per column moving left.
    top = 0
    left_distance = slack
    deltas = np.where(columns < slack, np.int8(-1), np.int8(1))
    while len(lanes) >= _LANES_PER_COLUMN * width:
        strip_starts, strip_idx = np.unique(
            short_offsets[lanes] + top, return_inverse=True
        )
        mask_idx = symbols[
            strip_starts + columns[:_ROWS_PER_STRIP]
        ] + alphabet_size * np.arange(len(strip_starts))
        np.add.at(match_masks, mask_idx.ravel(), row_bits.repeat(len(strip_starts)))
        band_starts, mask_offsets = (
            long_offsets[lanes] + top - slack[lanes],
            alphabet_size * strip_idx,
        )
        matches = (
            match_masks.take(
                symbols.take(band_starts + column, mode="clip") + mask_offsets,
                mode="clip",
            )
            for column in range(width)
        )
        deltas = _advance_strip(matches, deltas)
        match_masks[mask_idx] = 0

        top = top + _ROWS_PER_STRIP
        left_distance = (
            left_distance + _ROWS_PER_STRIP + deltas[:_ROWS_PER_STRIP].sum(axis=0)
        )
        deltas = deltas[_ROWS_PER_STRIP:]
        before_final_diagonal = columns[: len(deltas)] < (slack + length_diffs)[lanes]
        within_budget = (
            left_distance + (deltas * before_final_diagonal).sum(axis=0)
            <= max_edits[lanes]
        )
        finished = short_lengths[lanes] <= top
        is_match[lanes[within_budget & finished]] = True
        active = within_budget & ~finished
        lanes = lanes[active]
        left_distance = left_distance[active]
        deltas = np.concatenate(
            [
                deltas.compress(active, axis=1),
                np.ones((_ROWS_PER_STRIP, len(lanes)), np.int8),
            ]
        )
    return is_match, lanes


def _advance_strip(matches: Iterator[np.ndarray], deltas: np.ndarray) -> np.ndarray:
    """Compute the horizontal deltas of a strip's last row from those of the row above the strip, by column and lane."""
    positive, negative = deltas > 0, deltas < 0
    vn = np.zeros(deltas.shape[1], np.uint64)
    vp = ~vn
    last_row_bit = np.uint64(1 << (_ROWS_PER_STRIP - 1))
    for match_mask, col_positive, col_negative in zip(matches, positive, negative):
        hp_carry = col_positive.astype(np.uint64)
        hn_carry = col_negative.astype(np.uint64)
        match_or_neg = match_mask | vn | hn_carry
        d0 = (((match_or_neg & vp) + vp) ^ vp) | match_or_neg
        hp, hn = vn | ~(d0 | vp), vp & d0
        np.greater_equal(hp, last_row_bit, out=col_positive)
        np.greater_equal(hn, last_row_bit, out=col_negative)
        hp = (hp + hp) | hp_carry
        hn = (hn + hn) | hn_carry
        vp, vn = hn | ~(d0 | hp), hp & d0
    return positive.view(np.int8) - negative.view(np.int8)
