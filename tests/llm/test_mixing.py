from collections import Counter

import pytest

from spokeline.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from tests.llm.corpora import (
    row_multiset,
    edge_case_docs,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)

SOURCES = ["Z", "a", "blank", "hot", "é", "😀", None]
ROWS = [
    *((doc_id, text, "a") for doc_id, text in edge_case_docs(2000)),
    (50, " ", "blank"),
    *(
        (
            100 + n,
            generate_text(n, 5 + n % 40),
            ["hot", "hot", "hot", "Z", "é", "😀", None][n % 7],
        )
        for n in range(400)
    ),
]


def make_corpus(spark, rows, partitions=3):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, text string, source string"
        ).repartition(partitions)
    )


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def allocate_capped_shares(weights, limits, total_words):
    shares = {
        source: total_words * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: limits[source] for source in weights if shares[source] > limits[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | allocate_capped_shares(
            uncapped_weights, limits, total_words - sum(capped.values())
        )
        if capped
        else shares
    )


@pytest.fixture(scope="module")
def recipe(spark):
    return MixConfig(
        assign_cyclic_weights(make_corpus(spark, ROWS), (5, 2, 1)),
        volume=1.5,
        max_epochs=2,
    )


@pytest.fixture(scope="module")
def plan(spark, recipe):
    return plan_mix(make_corpus(spark, ROWS), recipe)


def test_each_source_meets_its_target_after_redistribution(plan):
    word_counts = count_words_by_source(ROWS)
    rows = plan.collect()
    limits = {source: 2 * count for source, count in word_counts.items()}
    targets = allocate_capped_shares(
        dict(zip(SOURCES, (5, 2, 1) * 3)), limits, 1.5 * word_counts.total()
    )
    assert row_multiset(plan, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    for source in SOURCES:
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (word_counts[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=0.5
        )
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    assert not uses_python_workers(plan)


def test_plan_is_independent_of_row_order_and_partitioning(
    spark, configure, recipe, plan
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reordered_plan = plan_mix(make_corpus(spark, ROWS[::-1], partitions=7), recipe)
    assert row_multiset(reordered_plan, "doc_id", "taken") == row_multiset(
        plan, "doc_id", "taken"
    )


def test_mix_matches_planned_word_count_per_document(spark, recipe, plan):
    mixed_df = mix(make_corpus(spark, ROWS), recipe)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan.collect():
        planned_counts[row.doc_id] += row.taken
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in ROWS
        )
    assert actual_counts == planned_counts
    assert mixed_df.dtypes == make_corpus(spark, ROWS).dtypes


def test_excludes_sources_with_zero_or_missing_weight_even_if_target_is_unmet(spark):
    weight_rows = [("hot", 1.0), (None, 3.0), ("Z", 0.0), ("unknown", 9.0)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    mixed_df = mix(
        make_corpus(spark, ROWS), MixConfig(weights_df, volume=50, max_epochs=3)
    ).select("doc_id", "text", "source")
    assert count_words_by_source(mixed_df.collect()) == {
        source: 3 * count_words_by_source(ROWS)[source] for source in ("hot", None)
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix(
            make_corpus(spark, []),
            MixConfig(assign_cyclic_weights(make_corpus(spark, []), [1])),
        ).collect()
        == []
    )
