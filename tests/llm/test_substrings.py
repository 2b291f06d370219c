import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm.arrays import mix64
from spokeline.llm.census import ShardedCorpus
from spokeline.llm.recompression import compute_window_anchors
from spokeline.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import (
    final_plan,
    id_rank,
    edge_case_docs,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def brute_force_deduplicate(docs, window_size):
    def sliding_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_rank = {}
    for doc_id, text in sorted(docs, key=lambda doc: id_rank(doc[0]), reverse=True):
        min_rank |= dict.fromkeys(sliding_windows(split_words(text)), id_rank(doc_id))
    for doc_id, text in docs:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words))
            if min_rank[ngram] < id_rank(doc_id)
        ]
        removed = frozenset(
            start + offset for start in starts for offset in range(window_size)
        )
        yield doc_id, len(words), len(removed), removed, tuple(
            w for i, w in enumerate(words) if i not in removed
        )


def generate_overlapping_texts(window_size):
    """Yield documents mixing filler with roughly window-sized shared passages, word runs and periodic sequences."""
    rng = random.Random(window_size)
    shared_words = split_words(generate_text(99, 30 * window_size))
    for doc_id in rng.sample(range(100, 1000), 120):
        words = []
        for _ in range(rng.randrange(4)):
            length = window_size + rng.randrange(-2, 4)
            start = rng.randrange(25) * window_size + rng.randrange(3)
            periodic = (shared_words[: rng.choice([1, 2, 3, 7])] * length)[:length]
            words += rng.choice([shared_words[start : start + length], periodic]) + [
                f"x{doc_id}"
            ] * rng.randrange(2)
        yield doc_id, rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("window", [3, 50])
def test_removed_words_match_brute_force_reference(spark, window):
    docs = [*edge_case_docs(), *generate_overlapping_texts(window)]
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            frozenset(
                span.start + offset
                for span in row.removed
                for offset in range(span.length)
            ),
            tuple(split_words(row.text)),
        )
        for row in remove_duplicate_substrings(
            with_conflicting_columns(table(spark, docs)), window, shard_bytes=20_000
        ).collect()
    )
    assert actual == Counter(brute_force_deduplicate(docs, window))


def test_preserves_whitespace_and_shuffles_text_once(spark, folder):
    table(spark, [(1, "a\tb c\n"), (2, "x\n\ny a b  c z\n")]).write.parquet(
        f"{folder}/docs"
    )
    deduplicated_df = remove_duplicate_substrings(
        spark.read.parquet(f"{folder}/docs"), window=3
    )
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        1: "a\tb c\n",
        2: "x\n\ny  z\n",
    }
    plan = final_plan(deduplicated_df)
    assert plan.count("FileScan") == 1 and "hashpartitioning(shard" not in plan


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


@settings(deadline=None, max_examples=200)
@given(st.data(), st.sampled_from([1, 2, 5, 1000]), st.sampled_from([1, 8, 50]))
def test_window_anchor_is_independent_of_context(data, max_word_id, window_size):
    def draw_words(min_size, max_size):
        return data.draw(
            st.lists(st.integers(0, max_word_id), min_size=min_size, max_size=max_size)
        )

    def compute_anchor(prefix, suffix):
        return compute_window_anchors(
            mix64(np.array(prefix + window + suffix, np.uint64)), window_size
        )[len(prefix)]

    window = draw_words(window_size, window_size)
    assert compute_anchor([], []) == compute_anchor(
        draw_words(0, 60), draw_words(0, 60)
    )


def test_anchors_are_sparse_and_long():
    anchors = compute_window_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 50)[
        :-49
    ]
    assert len(np.unique(anchors)) < len(anchors) / 8
    assert np.median(anchors >> 58) >= 6


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    skewed_df = spark.range(0, 30_000, 1, 30).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'the same text' AS text"
    )
    sizes = (
        ShardedCorpus(skewed_df, 10_000)
        .apply(lambda shard: pa.table({"rows": [shard.num_rows]}), "rows long")
        .collect()
    )
    assert (
        sum(size.rows for size in sizes)
        == 30_000
        > 10 * max(size.rows for size in sizes)
    )
