"""Lookup joins that salt hot keys based on row counts, regardless of the session's skew join settings.

Adaptive query execution detects skew from compressed bytes. It misses hot keys whose rows are narrow or similar, even
if each is expensive to process, and it does not split a key when that would require an extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokeline.operators.joins import lookup_join

# At most this many key hashes are collected to the driver. Any other key has less than 1/_MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 256
_MAX_TRACKED_KEYS = 16 * _MAX_HOT_KEYS
# Salt buckets are hashed to arbitrary tasks, so they are sized below the average task load.
_SALT_BUCKETS_PER_TASK = 4


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti `lookup_join`, salting keys that have too many rows for one task.

    The salt is a hash of `salt_columns`, so it is deterministic across task retries. Matching rows of `lookup_df`
    are replicated to every salt bucket. Hot keys are detected in one pass over the keys of `df` with a bounded-size
    sketch. If `counts` provides the keys and their row `count`, it is used instead.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in keys))
    total_rows, top_keys = (
        _estimate_top_keys(df, key_hash)
        if counts is None
        else _top_keys_from_counts(counts, key_hash)
    )
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_buckets = {
        hashed: _SALT_BUCKETS_PER_TASK * num_tasks * count // total_rows
        for hashed, count in top_keys
        if count * num_tasks > total_rows
    }
    if not hot_key_buckets:
        return lookup_join(df, lookup_df, keys, how)

    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_key_buckets)).cast("array<bigint>"),
        F.lit(list(hot_key_buckets.values())),
    )
    num_buckets = F.coalesce(F.try_element_at(buckets_by_key, key_hash), F.lit(1)).cast(
        "bigint"
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_columns), num_buckets))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_top_keys(df: DataFrame, key_hash: Column) -> tuple[int, list[Row]]:
    """Return the total row count and the most frequent key hashes with their approximate counts."""
    top_keys = F.call_function(
        "approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS), F.lit(_MAX_TRACKED_KEYS)
    )
    return tuple(df.agg(F.count("*"), top_keys).first())


def _top_keys_from_counts(counts: DataFrame, key_hash: Column) -> tuple[int, list[Row]]:
    """Return the total row count and the most frequent key hashes with their counts, from precomputed `counts`."""
    counts = counts.select(
        key_hash, F.col("count").cast("bigint").alias("rows")
    ).filter("rows > 0")
    return counts.agg(F.sum("rows")).first()[0], counts.orderBy(F.desc("rows")).take(
        _MAX_HOT_KEYS
    )
