import random

import pyarrow as pa
import pytest

from spokeline.llm.quality import (
    SampleLimits,
    fit_quality_model,
    filter_by_quality_score,
    sample_labelled_docs,
    score_quality,
)
from tests.llm.corpora import (
    row_multiset,
    edge_case_docs,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def example(seed):
    """Return a synthetic (text, label) pair. Even seeds are degraded with keyword stuffing, all caps or symbols."""
    words = split_words(generate_text(seed, 20 + seed % 150))
    repeated_words = [word for word in words[:4] for _ in range(30)]
    low_quality_variants = [
        repeated_words,
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
    ]
    return (
        (" ".join(words), 1)
        if seed % 2
        else (" ".join(random.Random(seed).choice(low_quality_variants)), 0)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *edge_case_docs(),
        *((doc_id, example(doc_id)[0]) for doc_id in range(100, 300)),
    ]
    edge_case_labels = [
        (None, 1),
        (4, None),
        (5, 0),
        (5, 1),
        (6, 7),
        (101, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(
        [
            *edge_case_labels,
            *((doc_id, example(doc_id)[1]) for doc_id in range(100, 300)),
        ],
        LABEL_SCHEMA,
    )
    return fit_quality_model(with_conflicting_columns(table(spark, docs)), labels_df)


def test_filters_unseen_texts_by_quality_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        table(spark, [(doc_id, example(doc_id)[0]) for doc_id in range(1000, 1200)])
    )
    filtered_df = filter_by_quality_score(docs_df, model, threshold=0.7)
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(row_multiset(filtered_df, "doc_id", "score")) == {
        (doc_id, "mine") for doc_id in range(1001, 1200, 2)
    }


def test_score_depends_only_on_full_text(spark, model):
    scored_rows = score_quality(
        with_conflicting_columns(table(spark, edge_case_docs())), model
    ).collect()
    assert len(scored_rows) == len(edge_case_docs())
    for row in scored_rows:
        assert (
            0 <= row.score == model.probabilities(pa.array([row.text or ""]))[1, 0] <= 1
        )
    clean_score, spam_suffix_score = model.probabilities(
        pa.array([generate_text(0, 2000), generate_text(0, 2000) + " spam" * 20_000])
    )[1]
    assert clean_score > 0.7 > spam_suffix_score


@pytest.mark.parametrize(
    ("bounds", "examples"),
    [({}, 9), ({"rows": 4}, 4), ({"total_bytes": 35}, 3), ({"text_bytes": 9}, 0)],
)
def test_sample_respects_limits_and_excludes_conflicting_labels(
    spark, bounds, examples
):
    labels_df = spark.createDataFrame(
        [(0, 0), *((doc_id, 1) for doc_id in range(50))], LABEL_SCHEMA
    )
    docs_df = table(spark, [(doc_id, "ten bytes.") for doc_id in range(10)] * 2)
    assert [
        row.label
        for row in sample_labelled_docs(
            docs_df, labels_df, SampleLimits(**bounds)
        ).collect()
    ] == [1] * examples


def test_scores_default_to_half_without_training_data(spark):
    model = fit_quality_model(table(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert score_quality(table(spark, []), model).collect() == []
    assert row_multiset(
        score_quality(table(spark, [(1, "some text"), (2, None)]), model), "score"
    ) == {(0.5,): 2}
