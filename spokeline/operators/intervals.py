"""Time interval operators: sessionization, coverage, concurrency and range counts, all without range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.times import (
    DAY,
    HOUR,
    epoch_period_index,
    seconds_between,
    shift_timestamp,
)
from spokeline.operators.joins import lookup_join
from spokeline.operators.running import (
    max_aggregate,
    with_running_aggregates,
    smallest,
    total,
)
from spokeline.session import materialize


def merge_spans(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart, summing `sum_cols`.

    Spans that start in the same time bucket of length `gap` always merge, so they are pre-aggregated before
    the shuffle. This reduces even a hot key to one row per bucket.
    """
    aggregates = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = spans.groupBy(key, epoch_period_index(start, gap)).agg(*aggregates)
    window = Window.partitionBy(key).orderBy(start)
    session_cutoff = shift_timestamp(
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)), gap
    )
    sessionized = buckets.withColumn(
        "_breaks", F.count_if(F.col(start) > session_cutoff).over(window)
    )
    return sessionized.groupBy(key, "_breaks").agg(*aggregates).drop("_breaks")


def coverage(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Compute time coverage per key, in seconds. Overlapping or adjacent spans form one period.

    Returns the number of `periods`, their `covered` duration, the `summed` duration of the individual spans,
    the `longest_gap` between periods and the `extent` from the first start to the last end.
    """
    starts = spans.groupBy(key, start).agg(
        F.max(end).alias(end), F.sum(seconds_between(start, end)).alias("summed")
    )
    starts = materialize(starts, "starts")
    running = with_running_aggregates(
        starts,
        [key],
        [start],
        epoch_period_index(start, DAY),
        before={"reach": max_aggregate(end)},
    )
    gap = F.when(F.col(start) > F.col("reach"), seconds_between("reach", start))
    extent = seconds_between(F.min(start), F.max(end))
    return running.groupBy(key).agg(
        (F.count(gap) + 1).alias("periods"),
        (extent - F.coalesce(F.sum(gap), F.lit(0.0))).alias("covered"),
        F.sum("summed").alias("summed"),
        F.max(gap).alias("longest_gap"),
        extent.alias("extent"),
    )


def concurrency(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Count the active spans (`under_way`) at each `instant` when a span starts. End times are exclusive.

    Days are processed in parallel. The only global step handles one row per calendar day.
    """

    def make_boundary(time_col: str, delta: int) -> Column:
        return F.struct(F.col(time_col).alias("instant"), F.lit(delta).alias("change"))

    boundaries = spans.select(
        F.inline(F.array(make_boundary(start, 1), make_boundary(end, -1)))
    )
    instants = boundaries.groupBy("instant").agg(
        F.count_if(F.col("change") > 0).alias("starts"),
        F.count_if(F.col("change") < 0).alias("ends"),
    )
    aggregates = {"under_way": total(F.col("starts") - F.col("ends"))}
    running = with_running_aggregates(
        instants,
        [],
        ["instant"],
        epoch_period_index("instant", DAY),
        through=aggregates,
    )
    return running.filter(F.col("starts") > 0).select("instant", "under_way")


def count_nearby(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Add `matches`, the number of same-key events in the inclusive range [time - `before`, time + `after`].

    `events` has the columns (key, instant, events). `first_match` is the earliest matching instant.

    A sweep line runs over each key's timeline in descending order, and its running count is read at both
    bounds of every range. The cost is linear even if both sides are heavily skewed toward one key.
    """

    def make_bound(offset: timedelta, side: int) -> Column:
        return F.struct(
            shift_timestamp(time_col, offset).alias("instant"),
            F.lit(side).alias("side"),
        )

    ranges = df.select(key, time_col).distinct()
    bounds = ranges.select(
        key, time_col, F.inline(F.array(make_bound(after, -1), make_bound(-before, 1)))
    )
    timeline = bounds.unionByName(
        events.select(key, "instant", "events", F.lit(0).alias("side")), True
    )
    running = with_running_aggregates(
        timeline,
        [key],
        [F.desc("instant"), "side"],
        -epoch_period_index("instant", HOUR),
        through={
            "passed": total("events"),
            "nearest": smallest(F.when(F.col("side") == 0, F.col("instant"))),
        },
    )
    matches = F.coalesce(F.sum(F.col("side") * F.col("passed")), F.lit(0))
    counts = (
        running.filter(F.col("side") != 0)
        .groupBy(key, time_col)
        .agg(
            matches.alias("matches"),
            F.when(matches > 0, F.min("nearest")).alias("first_match"),
        )
    )
    return lookup_join(df, counts, [key, time_col])
