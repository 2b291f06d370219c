"""License detection using an exact set-containment join between text blocks and templates (Xiao et al., 2008).

A token is a word bigram. A block matches a template if it contains a given fraction of the template's distinct
tokens. Blocks are twice as long as the longest template and overlap by half, so every template-length passage is
fully contained in some block.

A single pass over the texts keeps only the tokens that occur in a template. These are sorted by corpus-wide
frequency, rarest first, so that the prefix, length and positional filters leave few pairs to verify. The templates
are a parameter, so they and their vocabulary are broadcast; nothing that scales with the corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import changes, to_list_array, to_struct_array
from spokeline.llm.corpus import stored, texts
from spokeline.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from spokeline.llm.tasks import map_in_chunks
from spokeline.llm.words import Words, build_word_byte_mask

LicenseTexts = Sequence[tuple[str, str]]

_LETTERS_AND_DIGITS = build_word_byte_mask(
    [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)
_CHUNK_BYTES = 4 << 20
_SCAN_SCHEMA = (
    "doc_id long, n_words long, places array<struct<start long, label string>>, "
    "blocks array<struct<start long, tokens array<long>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: LicenseTexts = LICENSE_TEMPLATES,
    phrases: LicenseTexts = LICENSE_PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Detect license notices, returning `doc_id`, `n_words`, `places` and `matches` for each row.

    `places` lists exact phrase matches as (start, label). `matches` lists (start, label, containment) for each block
    containing at least `percent` of a template's tokens. Both are sorted by start, a zero-based word offset. Words
    are runs of ASCII letters, digits and non-ASCII characters; ASCII letters are lowercased.

    A null or empty text has zero words and two empty arrays. Every input row gets a result, including duplicates and
    rows with null ids. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    scanner = _LicenseScanner(templates, phrases)
    scanned = map_in_chunks(
        texts(docs),
        lambda batches: map(scanner.scan, batches),
        _SCAN_SCHEMA,
        _CHUNK_BYTES,
    )
    scanned = stored(
        scanned.withColumn("row_no", F.monotonically_increasing_id()), "blocks"
    )

    block_matches = _match_templates(
        scanned.select("row_no", F.inline("blocks")), scanner, percent
    )
    doc_matches = block_matches.groupBy("row_no").agg(
        F.collect_set(F.struct("start", "label", "containment")).alias("matches")
    )
    sorted_matches = F.sort_array(F.coalesce("matches", F.array())).alias("matches")
    return scanned.join(doc_matches, "row_no", "left").select(
        "doc_id", "n_words", "places", sorted_matches
    )


def _match_templates(
    blocks: DataFrame, scanner: _LicenseScanner, percent: int
) -> DataFrame:
    """Join `blocks` to the templates they match, adding `label` and `containment` for each pair."""
    frequencies = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        range(len(scanner.tokens)), key=lambda token: frequencies.get(token, 0)
    )
    ranks = np.argsort(tokens_by_frequency).tolist()

    index_entries = []
    for label, tokens in scanner.templates:
        template_ranks, required_overlap = sorted(ranks[token] for token in tokens), -(
            -len(tokens) * percent // 100
        )
        template_prefix = template_ranks[: len(template_ranks) - required_overlap + 1]
        index_entries += [
            {
                "rank": rank,
                "label": label,
                "needed": required_overlap,
                "wanted": template_ranks,
            }
            for rank in template_prefix
        ]
    min_overlap = min(entry["needed"] for entry in index_entries)
    prefix_index = blocks.sparkSession.createDataFrame(
        pa.Table.from_pylist(index_entries)
    )

    rank_lookup = F.from_json(F.lit(str(ranks)), "array<long>")
    block_ranks = F.sort_array(
        F.transform("tokens", lambda token: F.get(rank_lookup, token.cast("int")))
    )
    eligible_blocks = blocks.filter(F.size("tokens") >= min_overlap).select(
        "row_no", "start", block_ranks.alias("held")
    )
    block_prefix = F.slice("held", 1, F.size("held") - min_overlap + 1)
    probes = eligible_blocks.select(
        "*", F.posexplode(block_prefix).alias("place", "rank")
    )
    # Positional filter: from its first match onward, a block needs enough tokens to reach the required overlap.
    candidates = probes.join(F.broadcast(prefix_index), "rank").filter(
        F.size("held") - F.col("place") >= F.col("needed")
    )
    overlap = F.size(F.array_intersect("held", "wanted"))
    return candidates.filter(overlap >= F.col("needed")).withColumn(
        "containment", overlap / F.size("wanted")
    )


class _LicenseScanner:
    """Extracts phrase matches and blocks of template tokens from texts. Words are compared bytewise."""

    def __init__(self, templates: LicenseTexts, phrases: LicenseTexts) -> None:
        license_texts = [*templates, *phrases]
        words = _tokenize_words(
            pa.array([text for _, text in license_texts], pa.string())
        )
        if (
            not templates
            or words.counts[: len(templates)].min() < 2
            or words.counts.min() < 1
        ):
            raise ValueError(
                "There must be a template, and each needs two words; a phrase needs one"
            )
        self._vocabulary = words.spellings().unique()
        word_ids = self._numbers(words)
        encoded_texts = [
            (label, word_ids[start:end])
            for (label, _), (start, end) in zip(license_texts, pairwise(words.bounds))
        ]
        self._phrases = encoded_texts[len(templates) :]
        template_bigrams = [
            (label, np.unique(self._pairs(ids)))
            for label, ids in encoded_texts[: len(templates)]
        ]
        self.tokens = np.unique(
            np.concatenate([bigrams for _, bigrams in template_bigrams])
        )
        self.templates = [
            (label, np.searchsorted(self.tokens, bigrams))
            for label, bigrams in template_bigrams
        ]
        self._stride = int(words.counts[: len(templates)].max())

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_words(batch["text"])
        word_ids = self._numbers(words)
        match_columns = {
            "places": self._places(words, word_ids),
            "blocks": self._blocks(words, word_ids),
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": words.counts, **match_columns}
        )

    def _numbers(self, words: Words) -> np.ndarray:
        """Map each word to its vocabulary id. Out-of-vocabulary words share the next unused id."""
        word_ids = pc.index_in(words.spellings(), self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        return word_ids.to_numpy().astype(np.int64)

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] * (len(self._vocabulary) + 1) + word_ids[1:]

    def _places(self, words: Words, word_ids: np.ndarray) -> pa.ListArray:
        matches = [np.empty((0, 2), np.int64)]
        for phrase_id, (_, phrase) in enumerate(self._phrases):
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.bounds[words.text_of(starts) + 1]
            ]
            for offset, word_id in enumerate(phrase):
                starts = starts[word_ids[starts + offset] == word_id]
            matches.append(np.column_stack([starts, np.full_like(starts, phrase_id)]))
        starts, phrase_ids = np.unique(np.concatenate(matches), axis=0).T
        labels = pa.array([label for label, _ in self._phrases], pa.string()).take(
            phrase_ids
        )
        occurrences = to_struct_array(
            start=starts - words.bounds[words.text_of(starts)], label=labels
        )
        return to_list_array(occurrences, np.searchsorted(starts, words.bounds))

    def _blocks(self, words: Words, word_ids: np.ndarray) -> pa.ListArray:
        """Return each text's blocks that contain a template token. Tokens are assigned to blocks by their first word."""
        bigrams = self._pairs(word_ids)
        positions = np.flatnonzero(np.isin(bigrams, self.tokens))
        positions = positions[words.text_of(positions) == words.text_of(positions + 1)]
        tokens = np.searchsorted(self.tokens, bigrams[positions])
        text_starts = words.bounds[words.text_of(positions)]
        aligned_starts = positions - (positions - text_starts) % self._stride
        block_starts = np.concatenate(
            [aligned_starts, np.maximum(aligned_starts - self._stride, text_starts)]
        )
        starts, tokens = np.divmod(
            np.unique(block_starts * len(self.tokens) + np.tile(tokens, 2)),
            len(self.tokens),
        )

        block_offsets = np.flatnonzero(changes(starts))
        starts = starts[block_offsets]
        tokens = to_list_array(tokens, np.append(block_offsets, len(tokens)))
        blocks = to_struct_array(
            start=starts - words.bounds[words.text_of(starts)], tokens=tokens
        )
        return to_list_array(blocks, np.searchsorted(starts, words.bounds))


def _tokenize_words(column: pa.Array) -> Words:
    return Words(pc.ascii_lower(column), _LETTERS_AND_DIGITS)
