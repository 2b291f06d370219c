"""Substring deduplication: use recompression to remove long passages that also occur in an earlier document.

Three passes run over the same document shards, with a corpus-wide aggregation (`Census`) between passes:

1. Assign each window an anchor, a high-level symbol shared by all equal windows (see `recompression`). The aggregation
   computes each anchor's document frequency.
2. Hash the full contents of windows with a shared anchor, since only those can be duplicates. The aggregation finds
   the minimum document id for each hash.
3. Remove windows that also occur in a document with a smaller id.

No document pairs are generated, so a passage shared by millions of documents costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.llm.arrays import (
    lengths_to_offsets,
    changes,
    to_list_array,
    mix64,
    packed,
    pair_names,
    ranges,
    row_sums,
    hash_ngrams,
    to_struct_array,
)
from spokeline.llm.census import REQUEST_SCHEMA, SHARD_BYTES, Census, ShardedCorpus
from spokeline.llm.corpus import texts
from spokeline.llm.recompression import compute_window_anchors
from spokeline.llm.words import Words

_TRIMMED_DOC_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start long, length long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller id.

    Returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and the `removed` spans (in words) for each row.
    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and whitespace around a removed span is preserved.

    Null text is returned as an empty string. Repeats within a document or between rows with the same id are kept, so
    duplicate rows get identical results. Null ids sort last. Texts are searched in full regardless of length, other
    columns are ignored, and empty input produces no rows. `docs` is read twice.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    shards = ShardedCorpus(texts(docs), shard_bytes)
    finder = _DuplicateSubstringFinder(
        window,
        # An anchor hash collision only sends extra candidates to the second aggregation, which uses wider tags.
        holders=Census("anchors", shards.count, np.add, np.uint32, np.uint8),
        first_holder=Census("windows", shards.count, np.minimum, np.uint64, np.int64),
    )
    anchor_doc_counts = finder.holders.answers(
        shards.apply(finder.ask_about_anchors, REQUEST_SCHEMA)
    )
    min_doc_ids = finder.first_holder.answers(
        shards.apply_with(anchor_doc_counts, finder.ask_about_windows, REQUEST_SCHEMA)
    )
    return shards.apply_with(
        anchor_doc_counts.union(min_doc_ids), finder.cut_repeats, _TRIMMED_DOC_SCHEMA
    )


@dataclass(frozen=True)
class _DuplicateSubstringFinder:
    """Per-shard logic for each of the three deduplication passes."""

    window: int
    holders: Census
    first_holder: Census

    def ask_about_anchors(self, shard: pa.Table) -> pa.Table:
        words = Words(shard["text"])
        anchors, starts, _ = self._stretches(words, words.names())
        is_first_in_doc = np.zeros(len(anchors), np.uint8)
        is_first_in_doc[
            np.unique(
                pair_names(anchors, words.text_of(starts).view(np.uint64)),
                return_index=True,
            )[1]
        ] = 1
        return self.holders.questions(shard, anchors, anchors, is_first_in_doc)

    def ask_about_windows(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words(shard["text"])
        starts, keys, tags = self._suspects(words, responses)
        return self.first_holder.questions(
            shard, keys, tags, _get_doc_ranks(shard)[words.text_of(starts)]
        )

    def cut_repeats(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words(shard["text"])
        starts, keys, _ = self._suspects(words, responses)
        starts = starts[
            self.first_holder.read(responses, keys)
            < _get_doc_ranks(shard)[words.text_of(starts)]
        ]

        is_span_start = changes(words.text_of(starts)) | (
            np.diff(starts, prepend=0) > self.window
        )
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + self.window
        span_offsets = np.searchsorted(span_starts, words.bounds)
        spans = to_struct_array(
            start=span_starts - words.bounds[words.text_of(span_starts)],
            length=span_ends - span_starts,
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "text": _remove_byte_ranges(
                    words, words.starts[span_starts], words.ends[span_ends - 1]
                ),
                "n_words": words.counts,
                "n_removed": row_sums(span_ends - span_starts, span_offsets),
                "removed": to_list_array(spans, span_offsets),
            }
        )

    def _stretches(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run-length encode each text's window anchors, returning the anchor, start and window count of each run."""
        window_counts = np.maximum(words.counts - self.window + 1, 0)
        starts = ranges(words.bounds[:-1], window_counts)
        anchors = compute_window_anchors(word_hashes, self.window)[starts]
        is_run_start = changes(anchors)
        is_run_start[lengths_to_offsets(window_counts)[:-1][window_counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        return (
            mix64(anchors[run_starts]),
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
        )

    def _suspects(
        self, words: Words, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and two independent hashes of each window whose anchor occurs in multiple documents."""
        word_hashes = words.names()
        anchors, starts, window_counts = self._stretches(words, word_hashes)
        is_shared = self.holders.read(responses, anchors) > 1
        starts = ranges(starts[is_shared], window_counts[is_shared])
        # Hash only the words covered by candidate windows. Each contributes its words up to the next window's start.
        word_counts = np.minimum(np.diff(starts, append=len(word_hashes)), self.window)
        covered_hashes = word_hashes[ranges(starts, word_counts)]
        offsets = lengths_to_offsets(word_counts)[:-1]
        return (
            starts,
            hash_ngrams(covered_hashes, self.window)[offsets],
            hash_ngrams(mix64(covered_hashes), self.window)[offsets],
        )


def _get_doc_ranks(shard: pa.Table) -> np.ndarray:
    return shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _remove_byte_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Return the texts with the given byte ranges removed."""
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_bounds[1:] - 1] = False
    keep_mask[ranges(starts, ends - starts)] = False
    bytes_removed = row_sums(ends - starts, np.searchsorted(starts, words.text_bounds))
    return packed(
        words.data[keep_mask],
        lengths_to_offsets(np.diff(words.text_bounds) - 1 - bytes_removed),
    ).view(pa.string())
