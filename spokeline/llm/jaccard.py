"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set is sorted by corpus-wide frequency, rarest shingle first. Two sets with an overlap of `o` then share at least
`m` shingles among the first `size - o + m` of each. `m = 1` gives the shortest prefix; each additional match extends
it by one shingle but prunes more false positives. `m` is chosen per document by estimated cost.

Shingles that occur only once sort first and can't match. Most documents have only such shingles in their prefix and
are pruned before the join; the rest keep only their shared shingles. Identical sets are deduplicated before the join.
Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import (
    lengths_to_offsets,
    changes,
    to_list_array,
    ranges,
    row_sums,
    hash_ngrams,
)
from spokeline.llm.census import REQUEST_SCHEMA, SHARD_BYTES, Census, ShardedCorpus
from spokeline.llm.corpus import (
    ColumnPassthrough,
    id_sort_fields,
    row_key,
    stored,
    texts,
)
from spokeline.llm.linking import (
    generate_candidate_pairs,
    join_pair_nodes,
    assign_clusters,
)
from spokeline.llm.words import Words
from spokeline.operators.joins import lookup_join
from spokeline.operators.records import evaluate_once
from spokeline.operators.salting import salted_lookup_join

_RANKED_SET_SCHEMA = "doc_id long, row_key binary, set_key binary, n_shingles long, matches long, prefix array<long>, rest array<long>"


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `percent`.

    `words` is the shingle size. Text is split on ASCII whitespace, and ASCII letters are lowercased. `most_matches`
    caps the number of matches that a prefix can require.
    """

    words: int = 5
    percent: int = 80
    most_matches: int = 8

    def __post_init__(self) -> None:
        if self.words < 1 or self.most_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and most_matches must be positive, and percent from 1 to 100"
            )

    def shortest_prefix(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the prefix length that guarantees at least one match with any similar set."""
        return size * (100 - self.percent) // 100 + 1

    def cheapest_matches(self, frequencies: np.ndarray) -> int:
        """Return the required match count with the lowest estimated cost, given ascending shingle frequencies.

        The candidate count is bounded by the postings (occurrences in other documents) of the shortest prefix, and
        each candidate costs one prefix comparison. A candidate with `m` matches accounts for `m` postings of the
        extended prefix and costs a full set comparison.
        """
        size = len(frequencies)
        min_prefix_length = self.shortest_prefix(len(frequencies))
        posting_counts = np.cumsum(
            frequencies[: min_prefix_length + self.most_matches - 1] - 1.0
        )[min_prefix_length - 1 :]
        match_counts = np.arange(1, len(posting_counts) + 1)
        cost = (
            posting_counts[0] * (min_prefix_length + match_counts - 1)
            + np.minimum(posting_counts[0], posting_counts / match_counts) * size
        )
        return int(match_counts[cost.argmin()])


def find_similar_groups(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Assign each row to a connected component of similar documents.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component), `group` and `row_key` per row.

    A text shorter than the shingle size is treated as a single shingle. Null or blank texts have no shingles and are
    never linked. Duplicate rows are linked like any other copies. `component_id` is null only if every id in the
    component is null; use `group` to identify components uniquely. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. `docs` is read twice.
    """
    members, sets = _build_ranked_sets(docs, similarity, shard_bytes)
    clusters = assign_clusters(
        sets, partial(_verify_candidate_pairs, sets, similarity)
    ).select("set_key", "class")
    components = stored(_assign_set_components(members, clusters), "components")
    labeled = salted_lookup_join(
        members, components, ["set_key"], ["row_key"], "left", counts=components
    )

    has_words = F.col("n_shingles") > 0
    component_id = F.coalesce(F.when(has_words, F.col("component_id")), "doc_id").alias(
        "component_id"
    )
    group = F.coalesce(
        F.unhex(F.hex("class")), F.when(has_words, F.col("set_key")), "row_key"
    ).alias("group")
    return labeled.select("doc_id", "n_shingles", component_id, group, "row_key")


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, set_key) per row, and (set_key, other_key, jaccard) per similar pair of distinct sets.

    Edge cases are handled as in `find_similar_groups`. Exact duplicates add no pairs, but a group of near-duplicates
    can produce quadratically many; `find_similar_groups` finds the same components without enumerating them.
    """
    members, sets = _build_ranked_sets(docs, similarity, shard_bytes)
    similar_pairs = join_pair_nodes(
        _verify_candidate_pairs(sets, similarity, generate_candidate_pairs(sets)),
        sets.select("node", "set_key"),
    )
    return members.select("doc_id", "set_key"), similar_pairs.selectExpr(
        "a.set_key", "b.set_key AS other_key", "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_similar_groups`, preserving the columns of `docs`.

    Documents without words are all kept, except that rows with the same id and text are deduplicated.
    """
    passthrough = ColumnPassthrough(docs, "doc_id", "text")
    first_row_key = F.min(F.struct(*id_sort_fields(), "row_key"))["row_key"].alias(
        "row_key"
    )
    retained_keys = stored(
        find_similar_groups(docs, similarity)
        .groupBy("group")
        .agg(first_row_key)
        .select("row_key"),
        "staying",
    )
    keyed_docs = passthrough.rows.withColumn("row_key", row_key())
    return passthrough.restore(
        keyed_docs.dropDuplicates(["row_key"]).join(retained_keys, "row_key")
    )


def _assign_set_components(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return (set_key, count, class, component_id) for sets that are duplicated or are join candidates.

    Duplicates are aggregated to one row before joining. Every other set is a single-document component.
    """
    sets = members.groupBy("set_key").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("first_id")
    )
    min_ids = (
        sets.join(clusters, "set_key")
        .groupBy("class")
        .agg(F.min("first_id").alias("smallest_id"))
    )
    labeled = sets.join(
        lookup_join(clusters, min_ids, ["class"]), "set_key", "left"
    ).filter("count > 1 OR class IS NOT NULL")
    return labeled.select(
        "set_key",
        "count",
        "class",
        F.coalesce("smallest_id", "first_id").alias("component_id"),
    )


def _build_ranked_sets(
    docs: DataFrame, similarity: JaccardConfig, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its set key, and the distinct candidate sets as nodes for `linking`."""
    shards = ShardedCorpus(texts(docs).withColumn("row_key", row_key()), shard_bytes)
    # Frequencies only determine sort order, so short hash tags are safe: a collision just inflates a frequency.
    census = Census("shingles", shards.count, np.add, np.uint32, np.uint32)
    frequencies = census.answers(
        shards.apply(partial(_count_shingles, census, similarity), REQUEST_SCHEMA)
    )
    ranked = stored(
        shards.apply_with(
            frequencies, partial(_rank_shingles, census, similarity), _RANKED_SET_SCHEMA
        ),
        "shingles",
    )

    sets = ranked.filter("matches > 0").select(
        "set_key", F.col("n_shingles").alias("size"), "matches", "prefix", "rest"
    )
    sets = stored(
        sets.dropDuplicates(["set_key"]).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "sets",
    )
    return ranked, sets.withColumn("entries", _build_prefix_entries(similarity))


def _build_shingle_sets(
    shard: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array (values, offsets)."""
    words = Words(pc.ascii_lower(shard["text"]))
    word_counts = words.counts
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    word_hashes = np.insert(words.names(), np.repeat(words.bounds[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    shingles = hash_ngrams(word_hashes, shingle_size)[
        ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = changes(shingles)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        row_sums(is_first_occurrence, offsets)
    )


def _count_shingles(
    census: Census, similarity: JaccardConfig, shard: pa.Table
) -> pa.Table:
    shingles, _ = _build_shingle_sets(shard, similarity.words)
    return census.questions(shard, shingles, shingles, np.ones(len(shingles), np.uint8))


def _rank_shingles(
    census: Census, similarity: JaccardConfig, shard: pa.Table, answers: pa.Table
) -> pa.Table:
    """Build each row's set. Only one row per candidate set in the shard stores the shared shingles, rarest first."""
    shingles, offsets = _build_shingle_sets(shard, similarity.words)
    frequencies = census.read(answers, shingles)
    sizes = np.diff(offsets)
    singleton_counts = row_sums(frequencies == 1, offsets)
    set_keys = [
        blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in pairwise(offsets.tolist())
    ]

    required_matches = np.zeros_like(sizes)
    order = np.arange(len(shingles))
    candidate_rows = np.flatnonzero(
        (sizes > 0) & (singleton_counts < similarity.shortest_prefix(sizes))
    )
    for row in {set_keys[row]: row for row in candidate_rows}.values():
        row_slice = slice(offsets[row], offsets[row + 1])
        order[row_slice] = row_slice.start + np.argsort(
            frequencies[row_slice], kind="stable"
        )
        required_matches[row] = similarity.cheapest_matches(
            frequencies[order[row_slice]]
        )

    def slice_shingles(starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        lengths = np.where(required_matches > 0, ends - starts, 0)
        return to_list_array(
            shingles[order[ranges(offsets[:-1] + starts, lengths)]].view(np.int64),
            lengths_to_offsets(lengths),
        )

    prefix_lengths = similarity.shortest_prefix(sizes) + required_matches - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "row_key": shard["row_key"],
            "set_key": set_keys,
            "n_shingles": sizes,
            "matches": required_matches,
            "prefix": slice_shingles(singleton_counts, prefix_lengths),
            "rest": slice_shingles(prefix_lengths, sizes),
        }
    )


def _build_prefix_entries(similarity: JaccardConfig) -> Column:
    """Build a (bucket, reach) entry for each prefix shingle that can be a pair's first match.

    `reach` is the positional filter bound: the largest set size that the remaining shingles could still match.
    """
    size = F.col("size")
    shared_count = (F.size("prefix") + F.size("rest")).cast("long")

    def build_entry(shingle: Column, position: Column) -> Column:
        max_match_size = (
            F.floor(
                (shared_count - position)
                * (100 + similarity.percent)
                / similarity.percent
            )
            - size
        )
        return F.struct(shingle.alias("bucket"), max_match_size.alias("reach"))

    return F.filter(
        F.transform("prefix", build_entry),
        lambda entry: 100 * entry["reach"] >= similarity.percent * size,
    )


def _verify_candidate_pairs(
    sets: DataFrame, similarity: JaccardConfig, pairs: DataFrame
) -> DataFrame:
    """Filter pairs by prefix overlap (the lower of the two required match counts), then by exact Jaccard similarity."""

    def count_overlap(column: str) -> Column:
        return F.size(F.array_intersect(f"a.{column}", f"b.{column}")).cast("long")

    with_prefixes = join_pair_nodes(pairs, sets.select("node", "matches", "prefix"))
    candidates = with_prefixes.filter(
        count_overlap("prefix") >= F.least("a.matches", "b.matches")
    ).select(pairs.columns)
    with_shingles = join_pair_nodes(
        candidates,
        sets.select("node", "size", F.concat("prefix", "rest").alias("shared")),
    )
    intersection_size = F.col("common")
    union_size = F.col("a.size") + F.col("b.size") - intersection_size
    similar_pairs = evaluate_once(
        with_shingles, "common", count_overlap("shared")
    ).filter(100 * intersection_size >= similarity.percent * union_size)
    return similar_pairs.select(
        *pairs.columns, (intersection_size / union_size).alias("jaccard")
    )
