"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Only hashes are shuffled to detect duplicate candidates. Texts are shuffled only for rows that share a hash. Large
duplicate groups are partially aggregated to one row per task to select the row to keep, and are salted in every join.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import (
    ColumnPassthrough,
    id_sort_fields,
    stored,
    materialize_with_metrics,
    text_or_empty,
)
from spokeline.operators.joins import bloom_filter_condition
from spokeline.operators.records import evaluate_once
from spokeline.operators.salting import salted_lookup_join

Transform = Callable[[Column], Column]


def unchanged(text: Column) -> Column:
    """Return the text as is, for comparison without normalisation."""
    return text


def without_spaces(text: Column) -> Column:
    """Remove ASCII whitespace so that comparisons ignore it."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), " \t\n\v\f\r", text)


def content_hash(content: Column) -> Column:
    """Return the 128-bit MD5 hash used to group duplicates."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Transform = unchanged,
    prefer_longest: bool = False,
    digest: Transform = content_hash,
) -> DataFrame:
    """Annotate every row with its duplicate group's `keep_id` and `group_size`, and a `kept` flag for the row to keep.

    A group contains the rows whose texts are byte-identical after `normalise`; a `digest` collision costs time but
    never merges groups. The row with the smallest id is kept; with `prefer_longest`, the smallest id among the rows
    whose original text has the most code points.

    Null and empty texts form one group. A row with a null id is kept only if no row with an id ranks as high, and
    `keep_id` is then null. Exactly one of any tied or identical rows is kept. Texts are compared in full regardless of
    length, empty input gives empty output, and the three new columns replace any existing columns of the same name.
    """
    passthrough = ColumnPassthrough(docs, "doc_id", "text")
    content = normalise(text_or_empty()).cast("binary")
    hashed_df = evaluate_once(passthrough.rows, "hash", digest(content))
    hash_counts_df, metrics = materialize_with_metrics(
        hashed_df.groupBy("hash").count().filter("count > 1"), "hashes"
    )
    duplicate_hashes_df = hash_counts_df.select("hash")

    unique_df = salted_lookup_join(
        hashed_df,
        duplicate_hashes_df,
        ["hash"],
        ["doc_id"],
        "left_anti",
        hash_counts_df,
    ).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )

    prefiltered_df = hashed_df.filter(
        bloom_filter_condition(duplicate_hashes_df, metrics["rows"])
    )
    candidates_df = salted_lookup_join(
        prefiltered_df,
        duplicate_hashes_df,
        ["hash"],
        ["doc_id"],
        "left_semi",
        hash_counts_df,
    )
    candidates_df = stored(
        candidates_df.withColumn("row_no", F.monotonically_increasing_id()), "copies"
    )
    candidates_df = candidates_df.withColumn("content", content)
    length_rank = -F.length(text_or_empty()) if prefer_longest else F.lit(0)
    rank = F.struct(
        length_rank.alias("shortness"),
        *id_sort_fields(),
        F.xxhash64("text").alias("tie"),
        "row_no",
    )
    groups_df = candidates_df.groupBy("hash", "content").agg(
        F.min(rank).alias("best"), F.count("*").alias("group_size")
    )
    marked_df = salted_lookup_join(
        candidates_df, groups_df, ["hash", "content"], ["row_no"]
    ).withColumns(
        {
            "keep_id": F.col("best.doc_id"),
            "kept": F.col("row_no") == F.col("best.row_no"),
        }
    )

    added_cols = ("keep_id", "group_size", "kept")
    return passthrough.restore(unique_df, *added_cols).union(
        passthrough.restore(marked_df, *added_cols)
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Transform = unchanged, prefer_longest: bool = False
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with exactly the columns of `docs`."""
    passthrough = ColumnPassthrough(docs, "doc_id", "text")
    return passthrough.restore(
        mark_exact_duplicates(passthrough.rows, normalise, prefer_longest).filter(
            "kept"
        )
    )
