"""Block codec for token files: static range asymmetric numeral systems (rANS; Duda, 2013), interleaved (Giesen, 2014).

Token n of a block is assigned to lane n mod `num_lanes`. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words, so one vectorized operation advances them all. A checkpoint stores the states and the stream offset at
the start of a segment of tokens, plus the segment's checksum, so segments can be decoded and verified independently.
"""

from __future__ import annotations

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from spokeline.errors import BadInputError
from spokeline.llm.tokens import ID_TYPE

WORD_DTYPE = np.dtype("<u4")

_STATE_DTYPE = np.dtype("<u8")
_STATE_LOWER_BOUND = 1 << 31
_MIN_PRECISION = 20
_MAX_LANES = 1024
_STEPS_PER_CHECKPOINT = 512


class CorruptBlockError(BadInputError):
    """Raised when a block does not decode to the token ids that were written."""


class Checkpoint(NamedTuple):
    """The lane `states` and stream offset (in words) at the start of a segment, with its `n_tokens` and `crc32`."""

    states: bytes
    words_before: int
    n_tokens: int
    crc32: int


class FrequencyTable:
    """Token frequencies indexed by token id. Frequencies sum to a power of two, and unseen tokens have frequency 0."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self._first_slots = np.cumsum(self.frequencies) - self.frequencies
        self._precision = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts to sum to a power of two, giving every observed token a frequency of at least 1."""
        seen = counts > 0
        if not seen.any():
            return cls(counts)
        num_slots = 1 << max(_MIN_PRECISION, int(seen.sum()).bit_length() + 2)
        frequencies = (counts / counts.sum() * (num_slots - seen.sum())).astype(
            np.int64
        ) + seen
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=ID_TYPE),
            self.frequencies.astype(np.int64),
        )

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, list[Checkpoint]]:
        """Encode a non-empty block into words and checkpoints. Encoding runs backwards so decoding can run forwards."""
        num_lanes = min(_MAX_LANES, len(ids) // _STEPS_PER_CHECKPOINT + 1)
        segment_length = num_lanes * _STEPS_PER_CHECKPOINT
        states = np.full(num_lanes, _STATE_LOWER_BOUND, _STATE_DTYPE)
        word_chunks, words_written, checkpoints = [], 0, []
        for start in reversed(range(0, len(ids), num_lanes)):
            step_ids = ids[start : start + num_lanes].astype(np.intp)
            active_states = states[: len(step_ids)]
            frequency = self.frequencies[step_ids]
            (overflow_lanes,) = (
                active_states >> (63 - self._precision) >= frequency
            ).nonzero()
            word_chunks.append(active_states[overflow_lanes].astype(WORD_DTYPE))
            words_written += len(overflow_lanes)
            active_states[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(active_states, frequency)
            active_states[:] = (
                (quotient << self._precision) + remainder + self._first_slots[step_ids]
            )
            if start % segment_length == 0:
                segment = ids[start : start + segment_length].astype(ID_TYPE)
                checkpoints.append(
                    Checkpoint(
                        states.tobytes(),
                        -words_written,
                        len(segment),
                        zlib.crc32(segment),
                    )
                )
        rebased_checkpoints = [
            ckpt._replace(words_before=words_written + ckpt.words_before)
            for ckpt in reversed(checkpoints)
        ]
        return np.concatenate(word_chunks[::-1]), rebased_checkpoints

    def decode(self, words: np.ndarray, checkpoint: Checkpoint) -> np.ndarray:
        """Decode and verify the token ids of the segment that starts at `checkpoint` in a block's `words`."""
        states = np.frombuffer(checkpoint.states, _STATE_DTYPE).copy()
        ids = np.empty(checkpoint.n_tokens, ID_TYPE)
        read_offset = checkpoint.words_before
        for start in range(0, len(ids), len(states)):
            active_states = states[: len(ids) - start]
            slots = active_states & ((1 << self._precision) - 1)
            step_ids = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            ids[start : start + len(step_ids)] = step_ids
            active_states[:] = (
                self.frequencies[step_ids] * (active_states >> self._precision)
                + slots
                - self._first_slots[step_ids]
            )
            (underflow_lanes,) = (active_states < _STATE_LOWER_BOUND).nonzero()
            if read_offset + len(underflow_lanes) > len(words):
                raise CorruptBlockError("A block ends before its last id")
            active_states[underflow_lanes] = (
                active_states[underflow_lanes] << 32
            ) | words[read_offset : read_offset + len(underflow_lanes)]
            read_offset += len(underflow_lanes)
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("A block's ids don't match their checksum")
        return ids
