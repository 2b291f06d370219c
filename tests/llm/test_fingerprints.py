import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokeline.llm import edit_distance, pair_grid
from spokeline.llm.arrays import pair_names
from spokeline.llm.edit_distance import (
    pairs_within_edit_distance,
    is_within_edit_distance,
)
from spokeline.llm.edit_embedding import EditEmbedding
from spokeline.llm.fingerprints import (
    cluster_by_edit_distance,
    fingerprint_similarity,
    with_fingerprints,
)
from spokeline.llm.gram_bands import compute_band_count, compute_gram_bands
from spokeline.llm.gram_counts import edit_distance_lower_bound, gram_counts
from tests.llm.corpora import (
    row_multiset,
    edge_case_docs,
    generate_text,
    brute_force_components,
    table,
    with_conflicting_columns,
)
from tests.traffic import get_bytes_sent_to_python, executions


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def replace_random_words(text, words_per_edit, rng):
    words = text.split()
    for _ in range(len(words) // words_per_edit):
        pos = rng.randrange(len(words))
        new_word = generate_text(rng.randrange(10**6), 1)
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


def distance(one, other):
    code_points = np.array([ord(character) for character in other])
    positions = np.arange(len(other) + 1)
    row = positions
    for i, character in enumerate(one, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row[-1])


def test_fingerprints_match_samples_of_reference_random_walk():
    embedding = EditEmbedding(walks=2, samples=16, seed=5)
    texts = ["", "a", *(generate_text(seed, 3**seed) for seed in range(8))]
    random_bits = embedding.coins()
    sampled_steps = embedding.sampled_ticks(np.array([len(text) for text in texts]))

    def simulate_walk(text, walk_index):
        output, pos = [], 0
        while pos < len(text):
            code_point = ord(text[pos])
            pos += int(
                random_bits[code_point, walk_index, len(output) % random_bits.shape[-1]]
            )
            output.append(code_point)
        return np.array(output + [256] * (2 * len(text) + 1), np.uint64)

    samples = np.array(
        [
            [simulate_walk(text, n)[steps[n]] for n in range(2)]
            for text, steps in zip(texts, sampled_steps)
        ]
    )
    assert np.array_equal(
        embedding.fingerprints(pa.array(texts)),
        pair_names(sampled_steps.view(np.uint64), samples) % 256,
    )


def test_similarity_decreases_with_edits_anywhere_in_text(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 400) for seed in range(30)]
    pairs = [
        (num_edits, text, apply_random_edits(text, num_edits, rng))
        for num_edits in (0, 1, 10, 300)
        for text in texts
    ]
    pairs += [
        (-1, text, text[: len(text) * 3 // 4].ljust(len(text), "#")) for text in texts
    ]
    fingerprints_df = with_fingerprints(
        spark.createDataFrame(pairs, "edits int, a string, b string"), a="a", b="b"
    )
    mean_similarity = dict(
        fingerprints_df.select("edits", fingerprint_similarity("a", "b").alias("near"))
        .groupBy("edits")
        .avg("near")
        .collect()
    )
    assert (
        1
        == mean_similarity[0]
        > mean_similarity[1]
        > 0.9
        > mean_similarity[10]
        > 0.5
        > mean_similarity[300]
    )
    assert mean_similarity[-1] == pytest.approx(0.75, abs=0.1)


def test_clustering_has_high_recall_and_no_false_positives(spark):
    rng = random.Random(1)
    texts = {100 + 10 * n: generate_text(100 + n, 150 + 5 * n) for n in range(60)}
    near_duplicates = [
        (doc_id + 1, apply_random_edits(text, rng.randint(1, 8), rng))
        for doc_id, text in texts.items()
    ]
    non_duplicates = [
        (doc_id + 2, text[:-17] + "@" * 17) for doc_id, text in texts.items()
    ]
    clusters_df = cluster_by_edit_distance(
        with_conflicting_columns(
            table(
                spark,
                [*texts.items(), *near_duplicates, *non_duplicates, *edge_case_docs()],
            )
        ),
        max_edits=8,
    )
    actual = row_multiset(clusters_df, "doc_id", "class_id")

    assert sum(
        actual[doc_id, doc_id - 1] for doc_id, _ in near_duplicates
    ) >= 0.95 * len(near_duplicates)
    assert all(
        actual[doc_id, doc_id] for doc_id, _ in [*texts.items(), *non_duplicates]
    )
    expected_short = [(1, 1), (2, 1), (None, 1)]
    expected_long = [
        (4, 4),
        (4, 4),
        (4, 4),
        (None, 4),
        (None, None),
        (2**63 - 2, -(2**63)),
        (10, 10),
    ]
    assert Counter(expected_short + expected_long) <= actual
    assert actual.total() == 3 * len(texts) + len(edge_case_docs())


def test_clusters_match_brute_force_for_word_level_edits(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(2)
    originals = [generate_text(200 + n, 40 + 25 * n) for n in range(10)]
    docs = list(
        enumerate(
            originals
            + [
                replace_random_words(text, words_per_edit, rng)
                for text in originals
                for words_per_edit in (30, 18, 8)
            ]
        )
    )

    def is_linked(one, other):
        shorter, longer = sorted((docs[one][1], docs[other][1]), key=len)
        return (
            len(longer) - len(shorter) <= len(longer) // 20
            and distance(shorter, longer) <= len(longer) // 20
        )

    expected = brute_force_components(docs, is_linked)
    assert len(originals) < len(set(expected)) <= len(docs) - len(originals)
    assert row_multiset(
        cluster_by_edit_distance(table(spark, docs)), "doc_id", "class_id"
    ) == Counter(enumerate(expected))


def test_edit_threshold_scales_with_longer_text_and_is_exact(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(3)
    long_texts = [
        generate_text(num_words, num_words) for num_words in (2000, 8000, 20_000)
    ]
    similar_pairs = [
        (text, replace_random_words(text, 25, rng)) for text in long_texts
    ] + [("ab" * 2000, apply_random_edits("ab" * 2000, 100, rng))]
    at_limit = generate_text(6, 300)[:1900]
    over_limit = generate_text(7, 300)[:1900]
    pairs = [
        *similar_pairs,
        (at_limit, "#" * 100 + at_limit),
        (over_limit, "#" * 101 + over_limit),
    ]
    clusters_df = cluster_by_edit_distance(
        table(spark, enumerate(text for pair in pairs for text in pair))
    )
    assert row_multiset(clusters_df, "doc_id", "class_id") == Counter(
        enumerate([0, 0, 2, 2, 4, 4, 6, 6, 8, 8, 10, 11])
    )


def test_gram_bands_tolerate_random_edits_and_ignore_shared_prefix():
    # The texts and their edits are synthetic.
    rng = random.Random(4)
    texts = [
        generate_text(0, 100) + "".join(rng.choices(ascii_lowercase, k=1500))
        for _ in range(200)
    ]
    edited_texts = [apply_random_edits(text, len(text) // 20, rng) for text in texts]
    original_bands, edited_bands = (
        compute_gram_bands(pa.array(batch), compute_band_count(5))
        for batch in (texts, edited_texts)
    )
    assert (original_bands == edited_bands).any(axis=1).mean() >= 0.97
    assert len(np.unique(original_bands)) == original_bands.size


def test_bounded_edit_distance_matches_reference():
    rng = random.Random(5)
    for _ in range(300):
        left, right = (
            "".join(rng.choices("ab😀", k=rng.choice([0, 1, 63, 64, 65, 300])))
            for _ in range(2)
        )
        if len(left) > 60 and rng.random() < 0.7:
            right = (
                apply_random_edits(left, rng.randrange(30), rng)[
                    rng.choice([0, 5, 70]) :
                ]
                + right[: rng.choice([0, 70])]
            )
        num_edits = distance(left, right)
        assert is_within_edit_distance(
            left, right, num_edits
        ) and not is_within_edit_distance(left, right, num_edits - 1)


@pytest.fixture(scope="module")
def measured_pairs():
    """Return synthetic texts and the edit distance of each pair, at indices (0, 1), (2, 3) and so on."""
    rng = random.Random(6)
    texts = ["a" * 700, "a" * 440]
    for alphabet in [
        "ab\0😀",
        [chr(code_point) for code_point in range(0x4E00, 0x5000)],
    ] * 150:
        left, right = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 63, 64, 65, 128, 300])))
            for _ in range(2)
        )
        if len(left) > 60 and rng.random() < 0.7:
            right = (
                apply_random_edits(left, rng.randrange(30), rng)[
                    rng.choice([0, 5, 70]) :
                ]
                + right[: rng.choice([0, 70])]
            )
        texts += [left, right]
    return texts, np.array(list(map(distance, texts[::2], texts[1::2])))


@pytest.mark.parametrize("lanes_per_column", [1e-9, edit_distance._LANES_PER_COLUMN])
def test_vectorized_edit_distance_matches_reference(
    measured_pairs, monkeypatch, lanes_per_column
):
    monkeypatch.setattr(edit_distance, "_LANES_PER_COLUMN", lanes_per_column)
    texts, distances = measured_pairs
    left_indices = np.arange(0, len(texts), 2)
    for margin in (-1, 0, 1, 40):
        assert set(
            pairs_within_edit_distance(
                texts, left_indices, left_indices + 1, distances + margin
            )
        ) == {margin >= 0}


def test_gram_counts_give_valid_lower_bound_and_prune_unrelated_texts(measured_pairs):
    texts, distances = measured_pairs
    left_indices = np.arange(0, len(texts), 2)
    assert (
        edit_distance_lower_bound(
            gram_counts(pa.array(texts)), left_indices, left_indices + 1
        )
        <= distances
    ).all()
    prefix_counts = gram_counts(
        pa.array([generate_text(1, 900)[:size] for size in range(2040, 2061)])
    )
    left_indices = np.arange(20)
    assert len({len(counts.as_py()) for counts in prefix_counts}) == 2 and set(
        edit_distance_lower_bound(prefix_counts, left_indices, left_indices + 1)
    ) == {1}
    unrelated_texts = [
        "".join(random.Random(seed).choices(ascii_lowercase, k=20_000))
        for seed in range(21)
    ]
    assert (
        edit_distance_lower_bound(
            gram_counts(pa.array(unrelated_texts)), left_indices, left_indices + 1
        )
        > 1000
    ).all()


def test_pair_grid_checks_each_pair_once_in_bounded_cells_despite_skew(
    spark, monkeypatch
):
    def has_odd_sum(nodes, left_indices, right_indices):
        assert len(nodes) <= 100
        return (
            nodes["value"].to_numpy()[left_indices]
            + nodes["value"].to_numpy()[right_indices]
        ) % 2 == 1

    monkeypatch.setattr(pair_grid, "_BYTES_PER_CELL", 60_000)
    pairs = [(0, n) for n in range(1, 1000)] + [
        (m, n) for n in range(60) for m in range(1, n)
    ]
    pairs_df = spark.createDataFrame(pairs, "source long, target long")
    nodes_df = spark.range(1000).selectExpr("id AS node", "id * 3 AS value")
    filtered_df = pair_grid.filter_pairs(
        pairs_df, F.col("source") % 3, nodes_df, F.lit(1000), has_odd_sum
    )
    assert row_multiset(filtered_df, "source", "target") == Counter(
        pair for pair in pairs if sum(pair) % 2
    )


def test_texts_just_over_edit_threshold_are_not_sent_to_python_per_pair(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(7)
    shared_suffix = "".join(rng.choices(ascii_lowercase, k=1860))
    texts = [
        "".join(rng.choices(ascii_lowercase, k=140)) + shared_suffix for _ in range(400)
    ]
    with executions(spark) as captured_executions:
        clusters = row_multiset(
            cluster_by_edit_distance(table(spark, enumerate([*texts, texts[0] + "#"]))),
            "doc_id",
            "class_id",
        )
    assert clusters == Counter(enumerate([*range(400), 0]))
    assert (
        sum(map(len, texts))
        < get_bytes_sent_to_python(spark, captured_executions)
        < 50 * sum(map(len, texts))
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_edit_distance(table(spark, [])).collect() == []


def test_equal_texts_have_equal_fingerprints_and_columns_are_preserved(spark):
    fingerprints_df = with_fingerprints(
        with_conflicting_columns(table(spark, edge_case_docs()))
    )
    assert row_multiset(fingerprints_df, "doc_id", "text", "size") == Counter(
        (*doc, "mine") for doc in edge_case_docs()
    )
    pairs = {
        (text or "", bytes(fingerprint))
        for text, fingerprint in row_multiset(fingerprints_df, "text", "fingerprint")
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
