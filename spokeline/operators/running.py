"""Running aggregates over skewed keys that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, all_null
from spokeline.session import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be re-aggregated or merged pairwise."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum of `value`, which is null if there are no non-null values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum of `value`. Pass a struct starting with the sort columns to get the latest row."""
    return MergeableAggregate(value, F.max, F.greatest)


def smallest(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum of `value`."""
    return MergeableAggregate(value, F.min, F.least)


def with_range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_buckets: int | None = None,
) -> DataFrame:
    """Materialize `df` with a `_range` bucket column to use as `slice_by` in `with_running_aggregates`.

    Buckets are roughly equal in size, even under skew. `df` is read twice, first for a sample whose size grows
    with `num_buckets`, which defaults to the number of shuffle partitions.
    """
    partitioned = (
        df.repartitionByRange(num_buckets, *keys, *order_by)
        if num_buckets
        else df.repartitionByRange(*keys, *order_by)
    )
    return materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_by: Column,
    *,
    through: Mapping[str, MergeableAggregate] | None = None,
    before: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add inclusive (`through`) and exclusive (`before`) running aggregates and whole-key (`overall`) aggregates.

    A window partitioned by `keys` alone would sort a hot key in one task. Instead, each key is split into
    slices that are scanned independently; a second window, over one summary row per slice, supplies the
    aggregate of the preceding slices. `slice_by` must be non-decreasing in `order_by` order, such as the date
    of a timestamp, and neither it nor the keys may be null. `df` is read twice.
    """
    through, before, overall = through or {}, before or {}, overall or {}
    running_aggs = {**through, **before}
    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn("_slice", slice_by)

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_summaries = sliced.groupBy(*slice_keys).agg(
        *(
            agg.aggregate(agg.value).alias(name)
            for name, agg in {**running_aggs, **overall}.items()
        )
    )
    cross_slice_aggs = slice_summaries.select(
        *slice_keys,
        *(
            agg.aggregate(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, agg in running_aggs.items()
        ),
        *(
            agg.aggregate(name).over(all_slices).alias(name)
            for name, agg in overall.items()
        ),
    )

    def build_running_column(name: str, agg: MergeableAggregate) -> Column:
        frame_end = Window.currentRow if name in through else -1
        frame = (
            Window.partitionBy(*slice_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return agg.combine(
            F.col(f"_carried_{name}"), agg.aggregate(agg.value).over(frame)
        ).alias(name)

    # An inner join would infer a filter on one side only, preventing both sides from reusing one shuffle of `df`.
    return sliced.join(cross_slice_aggs, slice_keys, "left").select(
        *df.columns,
        *(build_running_column(name, agg) for name, agg in running_aggs.items()),
        *overall,
    )


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    slice_by: Column,
    condition: Column,
) -> DataFrame:
    """Add the preceding row with the same key as the struct `previous`, then filter by `condition`.

    Most rows find their predecessor within their slice (see `with_running_aggregates`). Only the first and last
    row of each slice go through a window over the whole key.
    """
    row_struct = F.struct(*df.drop(key).columns)
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {
            "previous": F.lag(row_struct).over(slice_window),
            "_is_last": F.lead("_slice").over(slice_window).isNull(),
        }
    )
    is_boundary = all_null("previous") | F.col("_is_last")
    boundary_window = Window.partitionBy(
        key, F.when(~is_boundary, F.col("_slice"))
    ).orderBy(*order_by)
    previous = F.coalesce("previous", F.lag(row_struct).over(boundary_window))
    with_previous = lagged.filter(is_boundary | condition).withColumn(
        "previous", previous
    )
    return with_previous.filter(condition).select(*df.columns, "previous")
