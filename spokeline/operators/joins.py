"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter sets three bits in one 64-bit word per key. It is capped at 16 MiB, and is skipped when it would
# be too saturated at that size to reject most rows.
_KEYS_PER_FILTER_WORD = 4
_MAX_KEYS_PER_FILTER_WORD = 32
_MOST_FILTER_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using null-safe equality.

    There are no join hints: adaptive query execution (AQE) broadcasts `table` if it is small at runtime, and
    otherwise splits skewed partitions. Splitting requires both sides to come directly from a shuffle, but a
    plain equi-join reuses the partitioning of a table just aggregated by `keys`. The null-safe condition
    forces a separate shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi join `rows` to `keys`, a single-column DataFrame of at most `key_count` keys.

    If Spark can't broadcast the keys, a plain semi join shuffles every row to keep a few. A size-bounded Bloom
    filter first drops most non-matching rows during the scan. `keys` is read twice, and null keys never match.
    """
    (key,) = keys.columns
    # Joining on a generated column stops the optimizer from pushing the join below the filter.
    probe_df = rows.withColumn("_probe", F.explode(F.array(key)))
    build_df = keys.select(F.col(key).cast(dict(rows.dtypes)[key]).alias("_probe"))
    return (
        probe_df.filter(bloom_filter_condition(build_df, key_count))
        .join(build_df, "_probe", "left_semi")
        .drop("_probe")
    )


def bloom_filter_condition(keys: DataFrame, key_count: int) -> Column:
    """Build a Bloom filter predicate for a column named and typed as in `keys`. It may give false positives."""
    (key,) = keys.columns
    num_words = min(key_count // _KEYS_PER_FILTER_WORD + 1, _MOST_FILTER_WORDS)
    if key_count > num_words * _MAX_KEYS_PER_FILTER_WORD:
        return F.lit(True)
    hashed = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(hashed, 18), F.lit(num_words))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(hashed, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    zeros = keys.sparkSession.range(num_words).select(
        F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")
    )
    words = (
        zeros.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bloom = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bloom, word_index.cast("int")).bitwiseAND(mask) == mask
