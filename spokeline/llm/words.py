"""Vectorized word splitting over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm.arrays import (
    lengths_to_offsets,
    mix64,
    packed,
    pair_names,
    ranges,
    row_sums,
    unpack_binary_column,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_word_byte_mask(separators: Iterable[int]) -> np.ndarray:
    """Build a lookup table marking the byte values that belong to words. `separators` must include the space."""
    return ~np.isin(np.arange(256), list(separators))


NON_WHITESPACE_MASK = build_word_byte_mask(b" \t\n\v\f\r")


class Words:
    """The words in a text column, indexed consecutively across all texts.

    `data` holds the texts, each followed by a space, at the offsets in `text_bounds`. Word `n` is
    `data[starts[n]:ends[n]]`, and text `t` contains the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_byte_mask: np.ndarray = NON_WHITESPACE_MASK,
    ) -> None:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        self.data, self.text_bounds = unpack_binary_column(
            pc.binary_join_element_wise(texts, empty, space), np.uint8
        )
        self._in_word = np.frombuffer(
            self.data.tobytes().translate(word_byte_mask.tobytes()), bool
        )
        edges = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indexes: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indexes, "right") - 1

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        return packed(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        indexes = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * ranges(np.ones_like(long_words), n_extra_chunks)
        chunks = (
            windows[self.starts[indexes] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indexes] - offsets, 8)]
        )
        hashes[long_words] += row_sums(
            pair_names(mix64(chunks), offsets.view(np.uint64)),
            lengths_to_offsets(n_extra_chunks),
            np.uint64,
        )
        return pair_names(hashes, lengths.view(np.uint64))
