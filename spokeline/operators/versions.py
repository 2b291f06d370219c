"""Deduplication of versioned records to the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `version_columns`, with `sum_columns` summed across all versions.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    columns = df.columns
    value_columns = [
        name for name in columns if name not in (*keys, *version_columns, *sum_columns)
    ]
    latest = (
        [F.max(F.struct(*version_columns, *value_columns)).alias("_latest")]
        if version_columns or value_columns
        else []
    )
    aggregated = df.groupBy(*keys).agg(
        *latest, *(F.sum(name).alias(name) for name in sum_columns)
    )
    return aggregated.selectExpr(
        *(
            f"`{name}`" if name in (*keys, *sum_columns) else f"_latest.`{name}`"
            for name in columns
        )
    )
