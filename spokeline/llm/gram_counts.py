"""Lower bound on edit distance based on character q-gram counts (Ukkonen, 1992).

An edit only affects the q-grams that overlap it, so texts whose counts differ too much can't be near-duplicates.
Q-grams are hashed into counters that wrap on overflow. Collisions and overflow can only reduce the measured
difference, so the filter has no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spokeline.llm.arrays import lengths_to_offsets, mix64, packed, unpack_binary_column

_GRAM_SIZE = 3
_CODE_POINT_BITS = 21
# With fewer counters, hash collisions make the counts of unrelated texts look alike.
_GRAMS_PER_COUNTER = 8
_MIN_COUNTERS = 128
_COUNTERS_PER_TILE = 1 << 20


def gram_counts(texts: pa.Array) -> pa.Array:
    """Return uint8 q-gram counters for each text. The number of counters is a power of two that grows with length."""
    padding, counts = "\0" * (_GRAM_SIZE - 1), []
    for text in texts.cast(pa.binary()):
        code_points = np.frombuffer(
            (padding + text.as_py().decode(errors="replace") + padding).encode(
                "utf-32-le"
            ),
            "<u4",
        )
        code_points = code_points.astype(np.uint64)
        gram_hashes = mix64(
            (code_points[:-2] << 2 * _CODE_POINT_BITS)
            | (code_points[1:-1] << _CODE_POINT_BITS)
            | code_points[2:]
        ).view(np.int64)
        width = max(
            1 << (len(gram_hashes) // _GRAMS_PER_COUNTER).bit_length(), _MIN_COUNTERS
        )
        counts.append(
            np.bincount(gram_hashes & (width - 1), minlength=width).astype(np.uint8)
        )
    return packed(
        np.concatenate([np.zeros(0, np.uint8), *counts]),
        lengths_to_offsets([len(counters) for counters in counts]),
    )


def edit_distance_lower_bound(
    counts: pa.ChunkedArray | pa.Array, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the edit distance for each pair of row indices into the output of `gram_counts`."""
    counters, offsets = unpack_binary_column(counts, np.uint8)
    widths = np.diff(offsets)
    pair_widths = np.minimum(widths[left_rows], widths[right_rows])
    differences = np.zeros(len(left_rows), np.int64)
    for width in np.unique(pair_widths):
        pair_indices = np.flatnonzero(pair_widths == width)
        rows, inverse = np.unique(
            np.concatenate([left_rows[pair_indices], right_rows[pair_indices]]),
            return_inverse=True,
        )
        folded = np.lib.stride_tricks.sliding_window_view(counters, width)[
            offsets[rows]
        ]
        for i in np.flatnonzero(widths[rows] > width):
            row_counters = counters[offsets[rows[i]] : offsets[rows[i] + 1]]
            folded[i] = row_counters.reshape(-1, width).sum(axis=0, dtype=np.uint8)
        batch_size = max(_COUNTERS_PER_TILE // width, 1)
        for start in range(0, len(pair_indices), batch_size):
            left, right = folded[inverse.reshape(2, -1)[:, start : start + batch_size]]
            differences[pair_indices[start : start + batch_size]] = np.minimum(
                left - right, right - left
            ).sum(axis=1)
    return -(-differences // (2 * _GRAM_SIZE))
