"""Tests for the corpus queries and pipeline, using the provided tables and edge-case data."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokeline.catalog import discover_queries
from spokeline.llm import queries, settings
from spokeline.llm.__main__ import main
from spokeline.session import materialize
from spokeline.sources.warehouse import read_table
from spokeline.specs import load_sql_spec
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    row_multiset,
    edge_case_docs,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.tokenising import reference_encode


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.fixture(scope="module")
def texts(spark, small_warehouse):
    return dict(
        read_table(spark, small_warehouse, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries(["spokeline.llm"]).values()
        if load_sql_spec(query)
    ],
)
def test_query_matches_sql_spec(spark, warehouse, query):
    assert_matches_sql(query(spark, warehouse), warehouse, load_sql_spec(query))


def test_license_labels_include_phrase_matches(spark, warehouse):
    labelled_df = queries.license_labels(spark, warehouse).join(
        read_table(spark, warehouse, "documents"), "doc_id"
    )
    for row in labelled_df.collect():
        assert ("mit" in row.base_labels) == (
            "under the mit license" in row.text.lower()
        )
        assert ("gpl" in row.labels) == (
            "gnu general public license" in row.text.lower()
        )
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.n_base == 0) == (row.first_word is None) and (
            row.score > 0
        ) == bool(row.labels)


def test_piece_and_token_file_checksums_match_reference_encoding(
    spark, small_warehouse, texts
):
    for piece in queries.packed_pieces(spark, small_warehouse).collect():
        token_ids = reference_encode(settings.packing_vocabulary(), texts[piece.doc_id])
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
    vocabulary = settings.archive_vocabulary()
    expected = Counter(
        (doc_id, checksum(reference_encode(vocabulary, text)))
        for doc_id, text in texts.items()
    )
    assert (
        row_multiset(
            queries.token_file_index(spark, small_warehouse), "doc_id", "ids_crc32"
        )
        == expected
    )


def test_source_mix_samples_150_percent_of_corpus_words(spark, small_warehouse, texts):
    (sampled_word_count,) = (
        queries.source_mix(spark, small_warehouse).agg(F.sum("taken")).first()
    )
    assert sampled_word_count == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in texts.values()), abs=10
    )


def test_replaces_all_pii_and_leaves_other_documents_unchanged(spark, warehouse):
    pii_pattern = (
        r"\d+@[\w.]+\w|\d{16}|\d+\.\d+\.\d+\.\d+|\d{3}\) \d{3}-\d{4}|\p{XDigit}{40}"
    )
    originals_df = read_table(spark, warehouse, "documents").select(
        "doc_id",
        F.col("text").alias("original"),
        F.regexp_extract_all("text", F.lit(pii_pattern), 0).alias("private"),
    )
    for row in (
        queries.surrogate_texts(spark, warehouse).join(originals_df, "doc_id").collect()
    ):
        assert (row.text != row.original) == bool(
            row.private
        ) and row.n_entities == len(row.private)
        assert not any(value in row.text for value in row.private)


def test_predicts_held_out_labels_without_leakage(spark, warehouse, folder):
    labels_df = read_table(spark, warehouse, "labels")
    read_table(spark, warehouse, "documents").write.parquet(
        f"{folder}/documents.parquet"
    )
    flipped_quality = F.when(settings.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{folder}/labels.parquet"
    )

    scores_df = queries.quality_scores(spark, warehouse)
    assert row_multiset(scores_df, "doc_id", "score") == row_multiset(
        queries.quality_scores(spark, folder), "doc_id", "score"
    )
    confusion_matrix = row_multiset(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert all(
        confusion_matrix[label, label] > 20 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )


def test_cli_assigns_exact_duplicates_to_same_cluster(
    spark, small_warehouse, texts, folder
):
    main(["edit_near_copies", small_warehouse, f"{folder}/classes"])
    cluster_ids = dict(
        spark.read.parquet(f"{folder}/classes").select("doc_id", "class_id").collect()
    )
    assert len({(text, cluster_ids[doc_id]) for doc_id, text in texts.items()}) == len(
        set(texts.values())
    )


def test_each_pipeline_stage_transforms_its_input(spark, warehouse):
    stage_dfs = [read_table(spark, warehouse, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], warehouse), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        row_multiset(df, "doc_id", "text") for df in stage_dfs[:-1]
    )
    assert raw > filtered > exact_deduped > near_deduped and len(
        {text for _, text in exact_deduped}
    ) == len(exact_deduped)

    def count_words(docs):
        return sum(len(split_words(text)) for _, text in docs.elements())

    assert count_words(mixed) == pytest.approx(1.5 * count_words(near_deduped), abs=10)
    token_count = sum(
        len(reference_encode(settings.packing_vocabulary(), text))
        for _, text in mixed.elements()
    )
    assert stage_dfs[-1].agg(F.sum("length")).first()[0] == token_count


@pytest.mark.parametrize(
    ("docs", "packed"),
    [([], set()), (edge_case_docs(), {-(2**63), 4, 5, 6, 7, 9, 10, None})],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, folder, docs, packed):
    docs_df = table(spark, docs).selectExpr(
        "*", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    docs_df.select("doc_id", F.lit(1).alias("quality")).write.parquet(
        f"{folder}/labels.parquet"
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    } == packed


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_exact_copies, {1, 2, 2**63 - 2}),
        (corpus_pipeline.drop_near_copies, {6, 8, 2**63 - 2}),
        (corpus_pipeline.mix_sources, {1, 2, 3}),
        (corpus_pipeline.pack, set()),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(
    spark, folder, stage, dropped
):
    docs_df = with_conflicting_columns(
        table(spark, edge_case_docs()).selectExpr(
            "*", "string(NULL) AS source", "bigint(NULL) AS n_chars"
        )
    )
    result_df = stage(spark, docs_df, folder)
    assert stage is corpus_pipeline.pack or result_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in result_df.collect()} == {
        doc_id for doc_id, _ in edge_case_docs()
    } - dropped
