"""MinHash LSH bands for near duplicates whose edit count grows with text length.

Random walks over two texts take time to resynchronise after an edit, and frequent edits make them diverge permanently.
These bands do not depend on the preceding text: each selects the character n-gram with the minimum hash from every
quarter of a text (Broder, 1997). An edit affects only the n-grams that contain it, and a shared passage that covers
just one or two quarters does not produce a match.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa

from spokeline.llm.arrays import changes, mix64, pair_names, hash_ngrams

_GRAM_SIZE = 8
_NUM_PARTS = 4
_FALSE_NEGATIVE_RATE = 0.01
_GRAMS_PER_TILE = 2048


def compute_band_count(percent: int) -> int:
    """Return the number of bands needed for 99% recall on pairs with `percent` of their characters edited at random.

    Fewer edits, or adjacent edits such as changed words, affect fewer n-grams and give higher recall.
    """
    intact_prob = (1 - percent / 100) ** _GRAM_SIZE
    band_match_prob = (intact_prob / (2 - intact_prob)) ** _NUM_PARTS
    return math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-band_match_prob))


def compute_gram_bands(texts: pa.Array, num_bands: int) -> np.ndarray:
    """Compute band keys as an array of shape (texts, num_bands)."""
    band_seeds = mix64(np.arange(num_bands, dtype=np.uint64))
    multipliers = band_seeds.astype(np.uint32)[:, None] | 1
    min_hashes = np.full(
        (_NUM_PARTS, len(texts), num_bands), np.iinfo(np.uint32).max, np.uint32
    )
    for text_idx, text in enumerate(texts.cast(pa.binary())):
        for signature, grams in zip(
            min_hashes[:, text_idx], _hash_grams_by_part(text.as_py())
        ):
            for start in range(0, len(grams), _GRAMS_PER_TILE):
                np.minimum(
                    signature,
                    (multipliers * grams[start : start + _GRAMS_PER_TILE]).min(axis=1),
                    out=signature,
                )
    return reduce(pair_names, min_hashes, band_seeds).view(np.int64)


def _hash_grams_by_part(text: bytes) -> list[np.ndarray]:
    """Return the n-gram hashes for each part of a text.

    Repeats within a part are hashed with their occurrence index, so repetitive text keeps its weight.
    """
    padding = "\0" * (_GRAM_SIZE - 1)
    code_points = np.frombuffer(
        (padding + text.decode(errors="replace") + padding).encode("utf-32-le"), "<u4"
    )
    grams = hash_ngrams(code_points.astype(np.uint64), _GRAM_SIZE)
    parts = [
        slice(len(grams) * part // _NUM_PARTS, len(grams) * (part + 1) // _NUM_PARTS)
        for part in range(_NUM_PARTS)
    ]
    for part in parts:
        grams[part].sort()
    is_run_start = changes(grams)
    positions = np.arange(len(grams), dtype=np.uint64)
    is_run_start[[part.start for part in parts]] = True
    hashes = pair_names(
        grams, positions - np.maximum.accumulate(positions * is_run_start)
    ).astype(np.uint32)
    return [hashes[part] for part in parts]
