"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spokeline.llm.arrays import (
    lengths_to_offsets,
    packed,
    ranges,
    unpack_binary_column,
)

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 6 << 20

_MOST_KNOWN_WORDS = 800_000
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's a  probe,\tof the\n\n 12 ways: in which don't  words meet . \r\nÉcole 世界 end "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, at a path that all executors can read, and the end id appended to every document.

    Special token strings in a document are encoded as ordinary text, which prevents special token injection.
    """

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Create a vocabulary from `file_name` in `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and each text's offsets into them."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """Tokenizer wrapper with a bounded word cache. Encoding each distinct word only once is several times faster.

    A word includes its leading whitespace. This gives the same ids as encoding whole texts as long as no token
    spans a word and the following space. If the tokenizer fails a probe for this, whole texts are encoded instead.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)
        probe = pa.array([_PROBE_TEXT.encode()])
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("two words")) > 1
            and np.array_equal(
                self._encode_each(_split_texts(probe)[0])[0],
                self._encode_each(probe)[0],
            )
        )
        # In a byte-level tokenizer without a normalizer, a token string has one character per input byte.
        self._token_bytes = None
        if isinstance(pre_tokenizer, ByteLevel) and self._tokenizer.normalizer is None:
            tokens = map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
            self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._encode_each(texts.cast(pa.binary()))
        words, word_offsets = _split_texts(texts)
        cache_indexes = self._learn(words)
        lengths = np.diff(self._bounds)[cache_indexes]
        return (
            self._ids[ranges(self._bounds[cache_indexes], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add new words to the cache and return each word's cache index."""
        if len(self._known) > _MOST_KNOWN_WORDS:
            # Frequent words are cached early, so evict the newest quarter.
            n_retained = _MOST_KNOWN_WORDS * 3 // 4
            self._known, self._bounds = (
                self._known[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        n_cached = len(self._known)
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._known, words]), memory_pool=pa.system_memory_pool()
        )
        ids, offsets = self._encode_words(dict_array.dictionary[n_cached:])
        self._known = dict_array.dictionary
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return dict_array.indices.to_numpy()[n_cached:]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but encode many words as one text if token lengths can recover the word boundaries."""
        if self._token_bytes is None or not len(words):
            return self._encode_each(words)
        data, offsets = unpack_binary_column(words, np.uint8)
        is_run_boundary = ~_split_boundary_mask(data)[offsets]
        is_run_boundary[::_WORDS_PER_CALL] = True
        runs = (
            [run.decode(errors="replace")]
            for run in packed(data, offsets[is_run_boundary]).to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast(run, add_special_tokens=False)[0]
            for run in runs
        )
        ids = np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != offsets[-1]:
            return self._encode_each(words)
        return ids, np.searchsorted(token_offsets, offsets)

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, ID_TYPE)]
        lengths = [np.empty(0, np.int64)]
        for batch in batched(pieces.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            strings = [piece.decode(errors="replace") for piece in batch]
            # Each string is still encoded independently. The batch API would use every core on the machine.
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                )
            )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return _Encoder(path)


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts using `_split_boundary_mask` and return the pieces and each text's offsets into them."""
    data, text_offsets = unpack_binary_column(texts, np.uint8)
    is_boundary = _split_boundary_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return packed(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _split_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets, from 0 to `len(data)` inclusive, at which ASCII whitespace follows a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] - 0x09 <= 0x0D - 0x09)) & (
        data[:-1] > 0x20
    )
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3. A run of whitespace must not be split.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - 0xE1 > 0xE3 - 0xE1
    return is_boundary
