"""Distributed prefix sums that avoid moving a whole table, or all rows of one key, into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName
from spokeline.llm.corpus import storing
from spokeline.operators.running import (
    with_range_buckets,
    with_running_aggregates,
    total,
)


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **sums: ColumnOrName
) -> DataFrame:
    """Add a column for each entry in `sums` with its exclusive prefix sum per key. A key's first row gets 0.

    Rows are range-partitioned into buckets of roughly equal size, so a skewed key spans many tasks. Each bucket is
    summed independently and offset by the totals of the preceding buckets. Keys must not be null; `df` is read twice.
    """
    with storing(df.sparkSession):
        bucketed = with_range_buckets(df, keys, order_by)
    running_totals = with_running_aggregates(
        bucketed,
        keys,
        order_by,
        F.col("_range"),
        before={name: total(value) for name, value in sums.items()},
    )
    return running_totals.select(
        *df.columns, *(F.coalesce(name, F.lit(0)).alias(name) for name in sums)
    )
