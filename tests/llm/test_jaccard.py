import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeline.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from spokeline.llm.linking import assign_clusters
from tests.llm.corpora import (
    NO_BROADCAST_NO_AQE_CONF,
    ascii_lower,
    row_multiset,
    max_partition_fraction,
    edge_case_docs,
    generate_text,
    brute_force_components,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force(docs, config):
    def is_linked(i, j):
        return shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= config.percent * len(shingle_sets[i] | shingle_sets[j])

    shingle_sets = [shingles(text, config.words) for _, text in docs]
    return Counter(
        zip(
            [doc_id for doc_id, _ in docs],
            map(len, shingle_sets),
            brute_force_components(docs, is_linked),
        )
    )


def generate_near_duplicates(seed, num_groups, vocab_size):
    """Generate groups of texts by editing earlier members, so similarities fall on both sides of the threshold."""
    rng, texts = random.Random(seed), []
    for group_index in range(num_groups):
        members = [
            split_words(
                generate_text(
                    1000 * seed + group_index,
                    rng.choice([3, 9, 14, 40, 120]),
                    vocab_size,
                )
            )
        ]
        for _ in range(rng.randrange(14)):
            words = list(rng.choice(members))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                inserted = split_words(
                    generate_text(rng.randrange(9), rng.randrange(3), vocab_size)
                )
                words[pos : pos + rng.randrange(3)] = inserted
            members.append(words)
        texts += map(" ".join, members)
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "vocabulary"),
    [(JaccardConfig(), 5000), (JaccardConfig(words=2, percent=55, most_matches=3), 30)],
)
def test_components_match_brute_force(spark, similarity, vocabulary):
    boundary_docs = enumerate(
        ["a b c d e f g h", "a b c d e f g h i", "p q r s t u v", "p q r s t u v w"], 20
    )
    docs = [
        *edge_case_docs(),
        *boundary_docs,
        *generate_near_duplicates(7, 60, vocabulary),
    ]
    groups_df = find_similar_groups(
        with_conflicting_columns(table(spark, docs)), similarity, shard_bytes=20_000
    )
    assert row_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force(docs, similarity)


def test_each_similar_pair_of_distinct_sets_is_returned_once_with_its_score(spark):
    docs = dict(generate_near_duplicates(3, 60, 40))
    members_df, pairs_df = find_similar_pairs(
        table(spark, docs.items()),
        JaccardConfig(words=2, percent=60),
        shard_bytes=20_000,
    )
    shingle_sets = {
        row.set_key: shingles(docs[row.doc_id], 2) for row in members_df.collect()
    }
    jaccard = {
        frozenset((a, b)): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    actual = Counter(
        (frozenset((row.set_key, row.other_key)), row.jaccard)
        for row in pairs_df.collect()
    )
    assert len(actual) > 300 and actual == Counter(
        scored_pair for scored_pair in jaccard.items() if scored_pair[1] >= 0.6
    )


def test_prefix_is_extended_only_while_next_shingles_are_rare():
    def choose_match_count(*frequency_runs):
        return JaccardConfig().cheapest_matches(np.repeat(*zip(*frequency_runs)))

    assert choose_match_count((1, 20), (5, 1), (100_000, 79)) == 1
    assert choose_match_count((5, 23), (100_000, 77)) == 3
    assert choose_match_count((5, 100)) == JaccardConfig().most_matches


def test_verification_count_is_linear_for_large_near_duplicate_group(spark):
    entries = F.expr(
        "transform(sequence(1L, 4L), bucket -> struct(bucket, 20 AS reach))"
    )
    nodes_df = spark.range(3000).select(
        F.col("id").alias("node"), F.lit(10).alias("size"), entries.alias("entries")
    )
    candidate_counts = []

    def verify(pairs_df):
        candidate_counts.append(pairs_df.count())
        return pairs_df.filter("(source < 2) = (target < 2)")

    assert sorted(
        row_multiset(assign_clusters(nodes_df, verify), "class").values()
    ) == [2, 2998]
    assert sum(candidate_counts) < 3 * 3000


def test_many_duplicate_and_blank_texts_do_not_skew_partitions(spark, configure):
    configure(NO_BROADCAST_NO_AQE_CONF)
    groups_df = find_similar_groups(
        table(spark, enumerate([generate_text(1, 20), ""] * 1000))
    )
    assert row_multiset(groups_df, "doc_id", "component_id") == Counter(
        (n, n if n % 2 else 0) for n in range(2000)
    )
    assert max_partition_fraction(groups_df) < 0.35


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    docs = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (7, ""),
        (8, None),
        (9, generate_text(2, 50)),
    ]
    docs_df = with_conflicting_columns(table(spark, docs))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_multiset(deduped_df, "doc_id", "group") == Counter(
        (doc_id, "mine") for doc_id in (3, 7, 8, 9)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(table(spark, [])).collect() == []
