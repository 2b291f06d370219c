from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokeline.llm.corpus import stored
from spokeline.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
    without_spaces,
)
from tests.llm.corpora import (
    NO_BROADCAST_NO_AQE_CONF,
    row_multiset,
    final_plan,
    id_rank,
    max_partition_fraction,
    edge_case_docs,
    uses_python_workers,
    table,
    with_conflicting_columns,
    split_words,
)


def brute_force(docs):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), id_rank(doc[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), n == 0)
        for ids in groups.values()
        for n, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "digest",
    [content_hash, lambda content: F.length(content) % 2],
    ids=["real", "colliding"],
)
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(table(spark, edge_case_docs())),
        without_spaces,
        prefer_longest=True,
        digest=digest,
    )
    assert row_multiset(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force(edge_case_docs())
    assert not uses_python_workers(marked_df)


def test_keeps_smallest_id_by_default_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                (3, "a b"),
                (2, "a b"),
                (2, "a b"),
                (1, "ab"),
                (None, "ab"),
                (5, None),
                (6, ""),
            ],
        )
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_multiset(deduped_df, "doc_id", "text", "kept") == Counter(
        [(2, "a b", "mine"), (1, "ab", "mine"), (5, None, "mine")]
    )


@pytest.mark.parametrize("docs", [[], [(1, "a"), (2, "b")]], ids=["empty", "no copies"])
def test_keeps_all_rows_when_there_are_no_duplicates(spark, docs):
    assert row_multiset(
        drop_exact_duplicates(table(spark, docs)), "doc_id", "text"
    ) == Counter(docs)


def test_large_duplicate_group_is_filtered_and_distributed_without_skew(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_NO_AQE_CONF)
    stored_dfs = []

    def stored_spy(df, purpose):
        stored_dfs.append(df)
        return stored(df, purpose)

    monkeypatch.setattr("spokeline.llm.exact_dedup.stored", stored_spy)
    marked_df = mark_exact_duplicates(
        spark.range(4000).selectExpr(
            "id AS doc_id", "IF(id % 2 = 0, 'same', string(id)) AS text"
        )
    )
    assert row_multiset(marked_df, "group_size", "kept") == {
        (1, True): 2000,
        (2000, True): 1,
        (2000, False): 1999,
    }
    (duplicates_df,) = stored_dfs
    assert (
        max_partition_fraction(duplicates_df) < 0.4
        and max_partition_fraction(marked_df) < 0.2
    )
    plan = final_plan(duplicates_df)
    assert plan.index("LeftSemi") < plan.index("Exchange") < plan.index("Subquery")
