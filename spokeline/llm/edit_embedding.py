"""Randomised CGK embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a text from the start. At each time step (tick) it emits the current character, then advances or
stays according to a random bit determined by the tick and the character. All texts share the same random bits. After
an edit, the walks over two texts drift until they resynchronise, and then emit the same characters at the same ticks.

A fingerprint samples the output of several walks at ticks spread over the whole text, so the fraction of matching
samples estimates the Hamming similarity of two embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from spokeline.llm.arrays import lengths_to_offsets, mix64, pair_names

_PERIOD = 4096
_CHARACTER_CLASSES = 256
_TICKS_PER_CHARACTER = 2
_MAX_JUMPS = 64
_CELLS_PER_TILE = 1 << 18


@dataclass(frozen=True)
class EditEmbedding:
    """An embedding made of `walks` independent random walks with `samples` one-byte samples each.

    Fingerprints are comparable only if their embeddings have identical parameters.
    """

    walks: int = 4
    samples: int = 32
    seed: int = 0

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Compute fingerprints as an array of shape (texts, walks, samples)."""
        char_classes = [
            _encode_character_classes(text) for text in texts.cast(pa.binary())
        ]
        lengths = np.array([len(encoded) for encoded in char_classes], np.int64)
        ticks = self.sampled_ticks(lengths)
        emitted = self._written_at(
            np.concatenate([*char_classes, np.zeros(1, np.uint8)]), lengths, ticks
        )
        return pair_names(ticks.view(np.uint64), emitted).astype(np.uint8)

    def sampled_ticks(self, lengths: np.ndarray) -> np.ndarray:
        """Return the ticks to sample for each text: uniform over each walk, and mostly the same for similar lengths.

        Uses jump consistent hashing (Lamping and Veach, 2014): as a walk grows to n ticks, a sample moves to the
        newest tick with probability 1/n.
        """
        draws = (
            self._random(1, (self.walks * self.samples, _MAX_JUMPS)) >> 11
        ) / 2.0**53
        jumps = np.zeros_like(draws)
        for jump in range(1, _MAX_JUMPS):
            jumps[:, jump] = np.floor((jumps[:, jump - 1] + 1) / (1 - draws[:, jump]))
        walk_lengths = np.maximum(lengths * _TICKS_PER_CHARACTER, 1)
        ticks = np.stack(
            [
                sample_jumps[np.searchsorted(sample_jumps, walk_lengths) - 1]
                for sample_jumps in jumps
            ],
            axis=1,
        )
        return ticks.astype(np.int64).reshape(len(lengths), self.walks, self.samples)

    def coins(self) -> np.ndarray:
        """Return the random advance/stay bits by character class, walk and tick. They repeat every `_PERIOD` ticks."""
        advance_bits = (
            self._random(0, (_CHARACTER_CLASSES, self.walks, _PERIOD // 64))
            .astype("<u8")
            .view(np.uint8)
        )
        advance_bits = np.unpackbits(advance_bits, axis=-1).view(bool)
        advance_bits[..., -1] = True
        return advance_bits

    def _random(self, stream_id: int, shape: tuple[int, ...]) -> np.ndarray:
        stream_seed = mix64(
            np.array([2 * self.seed + stream_id], np.int64).view(np.uint64)
        )
        return pair_names(
            np.arange(np.prod(shape), dtype=np.uint64), stream_seed
        ).reshape(shape)

    def _written_at(
        self, char_classes: np.ndarray, lengths: np.ndarray, ticks: np.ndarray
    ) -> np.ndarray:
        """Return the character classes emitted at `ticks`. All texts are processed together, one tile at a time."""
        transitions = _build_transition_table(self)
        emitted = np.full(ticks.shape, _CHARACTER_CLASSES, np.uint64)
        current_ticks = np.zeros((len(lengths), self.walks), np.int64)
        offsets = lengths_to_offsets(lengths)
        chars_read = 0
        while len(active := np.flatnonzero(lengths > chars_read)):
            tile_length = min(
                max(_CELLS_PER_TILE // (len(active) * self.walks), 64),
                1024,
                lengths.max() - chars_read,
            )
            tile = char_classes.take(
                offsets[active]
                + np.arange(chars_read, chars_read + tile_length)[:, None],
                mode="clip",
            )
            row_offsets = np.repeat(
                tile.astype(np.intp) * (self.walks * _PERIOD), self.walks, axis=1
            )
            states = np.empty(
                (tile_length + 1, len(active) * self.walks), transitions.dtype
            )
            states[0] = (
                current_ticks[active] % _PERIOD + _PERIOD * np.arange(self.walks)
            ).ravel()
            for row_offset, state, next_state in zip(row_offsets, states, states[1:]):
                transitions.take(row_offset + state, out=next_state, mode="clip")

            ticks_per_char = np.diff(states, axis=0) & (_PERIOD - 1)
            elapsed = ticks_per_char.cumsum(axis=0, dtype=np.int32).reshape(
                tile_length, len(active), self.walks
            )
            relative_ticks = ticks[active] - current_ticks[active][:, :, None]
            text_idx, walk_idx, sample_idx = np.nonzero(
                (relative_ticks >= 0) & (relative_ticks < elapsed[-1][:, :, None])
            )
            char_idx = _find_first_char_after_tick(
                elapsed,
                text_idx,
                walk_idx,
                relative_ticks[text_idx, walk_idx, sample_idx],
            )
            in_bounds = chars_read + char_idx < lengths[active[text_idx]]
            emitted[
                active[text_idx[in_bounds]], walk_idx[in_bounds], sample_idx[in_bounds]
            ] = tile[char_idx[in_bounds], text_idx[in_bounds]]
            current_ticks[active] += elapsed[-1]
            chars_read += tile_length
        return emitted


@lru_cache(maxsize=2)
def _build_transition_table(embedding: EditEmbedding) -> np.ndarray:
    """Build a table mapping a character class and state (walk, tick) to the state after consuming that character."""
    state_dtype = np.min_scalar_type(embedding.walks * _PERIOD)
    exit_ticks = np.where(
        embedding.coins(),
        np.arange(1, _PERIOD + 1, dtype=state_dtype),
        state_dtype.type(_PERIOD),
    )
    next_exit_ticks = np.minimum.accumulate(exit_ticks[..., ::-1], axis=-1)[..., ::-1]
    return (
        next_exit_ticks % _PERIOD
        + _PERIOD * np.arange(embedding.walks, dtype=state_dtype)[:, None]
    ).ravel()


def _find_first_char_after_tick(
    elapsed: np.ndarray, text_idx: np.ndarray, walk_idx: np.ndarray, ticks: np.ndarray
) -> np.ndarray:
    """Binary search for the index of the first character that each walk advances past after the given tick."""
    char_idx = np.zeros(len(ticks), np.intp)
    for bit in reversed(range(len(elapsed).bit_length())):
        probe = np.minimum(char_idx + (1 << bit), len(elapsed))
        char_idx = np.where(
            elapsed[probe - 1, text_idx, walk_idx] <= ticks, probe, char_idx
        )
    return char_idx


def _encode_character_classes(text: pa.BinaryScalar) -> np.ndarray:
    """Map each code point to a one-byte character class. Letters within the same alphabet do not collide."""
    code_points = np.frombuffer(
        text.as_py().decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    return (code_points + 167 * (code_points >> 8)).astype(np.uint8)
