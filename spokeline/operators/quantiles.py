"""Exact quantiles per group, computed without collecting a group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, as_column
from spokeline.operators.running import with_running_aggregates, total

MEDIAN = Fraction(1, 2)

_BUCKETS_PER_DOUBLING = 4


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, **quantiles: Fraction
) -> DataFrame:
    """Return one row per key with its `count`, its `mean` and one column per named quantile.

    Uses the nearest-rank method: quantile q of n values is at position ceil(q * n) in ascending order.
    Duplicate values are counted before the shuffle, and cumulative counts are computed bucket by bucket over
    the value range. Keys must be non-null and values must be finite.
    """
    histogram = df.groupBy(*keys, as_column(value).cast("double").alias("value")).agg(
        F.count("*").alias("times")
    )
    log_bucket = F.floor(
        F.signum("value") * F.log2(F.abs("value") + 1) * _BUCKETS_PER_DOUBLING
    )
    cumulative = with_running_aggregates(
        histogram,
        keys,
        ["value"],
        log_bucket,
        through={"position": total("times")},
        overall={"size": total("times")},
    )

    def value_at(quantile: Fraction) -> Column:
        reaches_quantile = (
            F.col("position") * quantile.denominator
            >= F.col("size") * quantile.numerator
        )
        return F.min(F.when(reaches_quantile, F.col("value")))

    return cumulative.groupBy(*keys).agg(
        F.sum("times").alias("count"),
        (F.sum(F.col("value") * F.col("times")) / F.sum("times")).alias("mean"),
        *(value_at(quantile).alias(name) for name, quantile in quantiles.items()),
    )
