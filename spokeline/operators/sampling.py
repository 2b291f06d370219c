"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.operators.joins import lookup_join, filter_by_keys
from spokeline.session import materialize, materialize_and_measure

_COPIES_PER_BLOCK = 2**16
_BUCKET_BITS = 12


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies in `copy_no`.

    Rows with very many copies are first split into blocks and repartitioned across the cluster.
    """
    needs_split = F.col("copies") > _COPIES_PER_BLOCK
    block_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(_COPIES_PER_BLOCK)
    )
    split_blocks = (
        counts.filter(needs_split)
        .withColumn("first_copy", F.explode(block_starts))
        .repartition("first_copy")
    )
    blocks = (
        counts.filter(~needs_split)
        .withColumn("first_copy", F.lit(0))
        .unionByName(split_blocks)
    )
    last_copy = F.least("copies", F.col("first_copy") + _COPIES_PER_BLOCK) - 1
    return blocks.withColumn(
        "copy_no", F.explode(F.sequence("first_copy", last_copy))
    ).drop("copies", "first_copy")


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float, seed: int
) -> DataFrame:
    """Sample ceil(n * fraction) of each stratum's n rows without replacement, adding a sampling `weight`.

    Each row gets a pseudorandom sort key (`lot`), hashed from the seed, its values and its index among its
    duplicates. Rows with the lowest keys are selected, so the sample is independent of input order and partitioning.
    A histogram identifies the buckets containing the lowest keys, and only those are sorted, each independently.

    Sampling operates on 128-bit row hashes. A second pass over `df` then retrieves the selected rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {fraction}")
    exact_fraction = Fraction(fraction).limit_denominator(10**9)
    # xxhash64 skips nulls, so without the null flags (a, null) and (null, a) would collide.
    hash_inputs = [*df.columns, *(F.col(name).isNull() for name in df.columns)]
    hashed = df.withColumn(
        "row_hash",
        F.struct(*(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in "ab")),
    )
    hash_counts = materialize(
        hashed.groupBy(stratum, "row_hash").agg(F.count("*").alias("copies")), "hashes"
    )
    sort_keys = _explode_copies(hash_counts).withColumn(
        "lot", F.xxhash64(F.lit(seed), "row_hash", "copy_no")
    )
    sort_keys = sort_keys.withColumn("bucket", F.shiftright("lot", 64 - _BUCKET_BITS))

    stratum_window = Window.partitionBy(stratum).orderBy("bucket")
    stratum_size = F.sum("rows").over(
        stratum_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ceil_numerator = stratum_size.cast("decimal(28,0)") * exact_fraction.numerator + (
        exact_fraction.denominator - 1
    )
    sample_size = F.call_function(
        "div", ceil_numerator, F.lit(exact_fraction.denominator)
    )
    remaining_quota = sample_size - (F.sum("rows").over(stratum_window) - F.col("rows"))
    quotas = (
        sort_keys.groupBy(stratum, "bucket")
        .agg(F.count("*").alias("rows"))
        .select(
            stratum,
            "bucket",
            remaining_quota.alias("quota"),
            (stratum_size / sample_size).alias("weight"),
        )
        .filter(F.col("quota") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum, "bucket").orderBy("lot", "row_hash")
    )
    candidates = lookup_join(
        sort_keys, materialize(quotas, "quotas"), [stratum, "bucket"]
    ).withColumn("place", rank)
    sampled_hashes = candidates.filter(F.col("place") <= F.col("quota")).select(
        "row_hash", "weight"
    )
    sampled_hashes, metrics = materialize_and_measure(sampled_hashes, "lots")
    sampled_rows = filter_by_keys(
        hashed, sampled_hashes.select("row_hash").distinct(), metrics["rows"]
    ).distinct()
    return sampled_rows.join(sampled_hashes, "row_hash").select(*df.columns, "weight")
