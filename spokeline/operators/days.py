"""Date filters that limit incremental processing to the days affected by a change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_days(df: DataFrame, date_col: str) -> list[int]:
    """Collect the distinct dates as sorted epoch days. The result is bounded by the date range, not the row count."""
    epoch_days = (
        df.select(F.unix_date(date_col).alias("day"))
        .agg(F.collect_set("day"))
        .first()[0]
    )
    return sorted(epoch_days)


def is_in_days(date_col: str, days: list[int]) -> Column:
    """Build a predicate matching epoch days from `distinct_days`. It uses literals to allow partition pruning."""
    if not days:
        return F.lit(False)
    return F.expr(
        f"`{date_col}` IN ({', '.join(f'date_from_unix_date({epoch_day:d})' for epoch_day in days)})"
    )
