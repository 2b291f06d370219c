"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled windows (bins) at each fill level. Each document is assigned to the level that
minimizes the sum of squared counts, which keeps gaps of all sizes available for later documents. The algorithm is
online, so each task packs its own partition: no shuffle is needed, and a failed task can simply be retried.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    packed,
    to_struct_array,
)
from spokeline.llm.corpus import texts
from spokeline.llm.tasks import Batches, map_in_chunks
from spokeline.llm.tokens import ID_TYPE, CHUNK_BYTES, Vocabulary

_SEQUENCE_SCHEMA = "ids binary, pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
_SEQUENCES_PER_BATCH = 512


class DocumentPiece(NamedTuple):
    """A contiguous slice of token `ids`, beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        """Split the piece into its first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[DocumentPiece]


def _count_window_tokens(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


class SumOfSquaresPacker:
    """Packs a stream of documents into windows of `capacity` tokens."""

    def __init__(self, capacity: int, smallest_gap: int, max_open: int) -> None:
        self._capacity = capacity
        self._smallest_gap = smallest_gap
        self._max_open = max_open
        self.counts = np.zeros(capacity, np.int64)
        self._open: dict[int, list[Window]] = defaultdict(list)

    def pack(self, documents: Iterable[DocumentPiece]) -> Iterator[Window]:
        """Pack the documents, yielding each window as soon as it is complete."""
        for remainder in documents:
            while len(remainder.ids) >= self._capacity:
                full_piece, remainder = remainder.split(self._capacity)
                yield [full_piece]
            if len(remainder.ids):
                # Copy, because a view would keep the whole chunk's token ids in memory while the window is open.
                yield from self._place(remainder._replace(ids=remainder.ids.copy()))
            if self.counts.sum() >= self._max_open:
                yield from self._close_all()
        yield from self._close_all()

    def best_level(self, size: int) -> int:
        """Return the fill level where adding `size` tokens minimizes the sum of squares; 0 means a new window.

        Removing a window from a level with n windows changes the sum by 1 - 2n, and adding one changes it by
        1 + 2n. Empty and full windows are not counted. Ties go to the highest fill level.
        """
        source_counts = self.counts[: self._capacity - size + 1]
        deltas = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        deltas[0] = 0
        deltas[:-1] += 1 + 2 * self.counts[size:]
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def _place(self, piece: DocumentPiece) -> Iterator[Window]:
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            yield window
        else:
            self._open[level].append(window)
            self.counts[level] += 1

    def _close_all(self) -> Iterator[Window]:
        """Flush the open windows, fullest first, filling their gaps with pieces split from the emptiest ones."""
        pending = deque(
            window for level in sorted(self._open) for window in self._open.pop(level)
        )
        self.counts[:] = 0
        while pending:
            window = pending.pop()
            gap = self._capacity - _count_window_tokens(window)
            while pending and gap >= self._smallest_gap:
                head, remainder = pending[0].pop().split(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            yield window


def split_into_powers_of_two(window: Window) -> Iterator[Window]:
    """Split a window into the fewest windows with power-of-two lengths, longest first."""
    pending = window[::-1]
    remaining_tokens = _count_window_tokens(window)
    while remaining_tokens:
        subwindow = []
        gap = 1 << (remaining_tokens.bit_length() - 1)
        remaining_tokens -= gap
        while gap:
            head, remainder = pending.pop().split(gap)
            subwindow.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                pending.append(remainder)
        yield subwindow


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    smallest_gap: int = 8,
    max_open: int = 4096,
    short_sequences: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence with `sequence_id`, the unpadded token `ids` and the document `pieces`. Token ids are
    little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    A document longer than `capacity` first fills whole sequences. Otherwise, documents are split only when a task ends
    or reaches `max_open` open windows, to fill gaps of at least `smallest_gap` tokens. This can leave one window with
    a larger gap. With `short_sequences`, that window is split into power-of-two lengths, which avoids padding for
    trainers that accept such sequences.

    Null or empty text is encoded as just the end token. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces no sequences.
    """
    if min(capacity, smallest_gap, max_open) < 1:
        raise ValueError("capacity, smallest_gap and max_open must be positive")

    def finalize_window(window: Window) -> Iterable[Window]:
        return (
            split_into_powers_of_two(window)
            if short_sequences
            and capacity - _count_window_tokens(window) >= smallest_gap
            else [window]
        )

    def pack_partition(chunks: Batches) -> Batches:
        windows = SumOfSquaresPacker(capacity, smallest_gap, max_open).pack(
            _documents(chunks, vocabulary)
        )
        return map(
            _build_sequence_batch,
            batched(
                chain.from_iterable(map(finalize_window, windows)), _SEQUENCES_PER_BATCH
            ),
        )

    sequences = map_in_chunks(
        texts(docs), pack_partition, _SEQUENCE_SCHEMA, CHUNK_BYTES
    )
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: `sequence_id`, `doc_id`, `start`, `length`, `doc_tokens`, `offset` and its `ids`."""
    byte_offset, byte_count = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_count))


def _documents(chunks: Batches, vocabulary: Vocabulary) -> Iterator[DocumentPiece]:
    for chunk in chunks:
        token_ids, offsets = vocabulary.encode(chunk["text"])
        for doc_id, (start, end) in zip(
            chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield DocumentPiece(doc_id, end - start, 0, token_ids[start:end])


def _build_sequence_batch(windows: tuple[Window, ...]) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, token_ids = zip(
        *(piece for window in windows for piece in window)
    )
    piece_offsets = lengths_to_offsets(np.array([len(window) for window in windows]))
    token_offsets = lengths_to_offsets(
        np.array([len(piece_ids) for piece_ids in token_ids])
    )
    window_offsets = token_offsets[piece_offsets]
    pieces = to_struct_array(
        doc_id=pa.array(doc_ids, pa.int64()),
        start=pa.array(starts),
        length=np.diff(token_offsets),
        doc_tokens=pa.array(doc_tokens),
        offset=token_offsets[:-1]
        - np.repeat(window_offsets[:-1], np.diff(piece_offsets)),
    )
    return pa.record_batch(
        {
            "ids": packed(np.concatenate(token_ids), window_offsets),
            "pieces": to_list_array(pieces, piece_offsets),
        }
    )
