"""Shared helpers for document columns and for materializing the intermediate results of operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.session import materialize, materialize_and_measure

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_MATERIALIZE_CONF = {
    # Without this, a step's shuffle files stay on the executors until the application runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Without this, AQE leaves a hot join key in one task whenever splitting it would require an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key(*extra_cols: Column) -> Column:
    """Return a 128-bit hash of a row's id, text and any `extra_cols`. Unlike an id, it is never null."""
    key_fields = F.struct(
        F.col("doc_id").cast("long").alias("id"),
        *(col.alias(f"v{i}") for i, col in enumerate(extra_cols)),
    )
    return F.unhex(F.md5(F.concat(F.to_json(key_fields), text_or_empty())))


def id_sort_fields() -> list[Column]:
    """Return struct fields that sort rows by ascending id, nulls last."""
    return [F.col("doc_id").isNull().alias("no_id"), F.col("doc_id")]


class ColumnPassthrough:
    """Passes all input columns through an operator, aliased to avoid collisions with the operator's own columns."""

    def __init__(self, docs: DataFrame, *used_cols: str) -> None:
        self._names = docs.columns
        self._aliases = [
            name.lower() if name.lower() in used_cols else f"_other_{i}"
            for i, name in enumerate(docs.columns)
        ]
        self.rows = docs.toDF(*self._aliases)

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original column names and append `added_cols`, which replace any columns of the same name."""
        alias_pairs = zip(self._aliases, self._names)
        return df.select(
            *(
                F.col(alias).alias(name)
                for alias, name in alias_pairs
                if name.lower() not in added_cols
            ),
            *added_cols,
        )


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable forced skew join optimization, zstd compression and shuffle file cleanup for writes."""
    previous_conf = {name: spark.conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to shared storage, so the result has no lineage and survives executor loss."""
    with storing(df.sparkSession):
        return materialize(df, purpose)


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` like `stored`, computing the row count (`rows`) and aggregate `metrics` in the same pass."""
    with storing(df.sparkSession):
        return materialize_and_measure(df, purpose, **metrics)
