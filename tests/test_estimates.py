"""Tests for the error bounds of approximate aggregates and for exact-size, unbiased, reproducible sampling."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spokeline.analytics import estimates, queries
from spokeline.operators.sampling import stratified_sample
from spokeline.schemas import TRIP_COLUMNS
from spokeline.sources.warehouse import read_table
from tests.samples import parse_utc, collect_multiset, make_df, collect_tuples


def test_active_bike_estimates_are_within_three_percent(spark):
    rng = random.Random(9)
    first_day = parse_utc("2024-01-01")
    counts_by_offset = {0: 1, 1: 40, 7: 30_000, 8: 9_000, 31: 5}
    daily_counts = {
        first_day + timedelta(days=offset): count
        for offset, count in counts_by_offset.items()
    }
    rides = [
        (start, rng.randrange(count * 3))
        for start, count in daily_counts.items()
        for _ in range(count)
    ]
    trips = make_df(
        spark,
        "start_date timestamp, bike_id bigint",
        [*rides, (None, 1), (parse_utc("2024-01-05"), None)],
    )
    sketches = estimates.build_daily_bike_sketches(trips)
    assert sketches.agg(F.max(F.length("bikes"))).first()[0] < 33_000

    actual = sorted(collect_tuples(estimates.estimate_active_bikes(sketches)))
    assert [row[:2] for row in actual] == [
        (start.date(), count) for start, count in daily_counts.items()
    ]
    for date, _, *estimated in actual:
        exact = [
            len(
                {
                    bike
                    for start, bike in rides
                    if 0 <= (date - start.date()).days < days
                }
            )
            for days in (1, 7, 30)
        ]
        assert estimated == pytest.approx(exact, rel=0.03)


def test_duration_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(10)
    rides = [
        (rng.choice(["hub"] * 50 + ["small"]), float(rng.randrange(-100, 10**6)))
        for _ in range(60_000)
    ]
    rides += [("one", 0.0)]
    invalid_rides = [
        (None, 5.0),
        ("hub", None),
        ("hub", float("nan")),
        ("unusable", float("inf")),
    ]
    groups = defaultdict(list)
    for station, duration in sorted(rides, key=lambda ride: ride[1]):
        groups[station].append(duration)
        groups[None].append(duration)

    trips = make_df(
        spark, "start_station_id string, duration float", rides + invalid_rides
    ).repartition(7)
    actual = collect_tuples(estimates.estimate_duration_quantiles(trips))
    assert {row[:2] for row in actual} == {
        (station, len(group)) for station, group in groups.items()
    }
    for station, count, *values in actual:
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            ranks = range(
                bisect.bisect_left(groups[station], value) + 1,
                bisect.bisect(groups[station], value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_sample_takes_one_percent_per_day_rounded_up(spark, warehouse):
    trips = collect_multiset(read_table(spark, warehouse, "trips"))
    daily_counts = Counter(trip[2] and trip[2].date() for trip in trips.elements())
    sample = queries.sample_trips(spark, warehouse)
    assert collect_multiset(sample.select(*TRIP_COLUMNS)) <= trips
    sample_sizes = {
        date: math.ceil(count / 100) for date, count in daily_counts.items()
    }
    assert collect_multiset(sample.select("trip_date", "weight")) == {
        (date, daily_counts[date] / n): n for date, n in sample_sizes.items()
    }


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(2100).select(
        (F.col("id") % 3).alias("stratum"), (F.col("id") % 500).alias("value")
    )
    sample = collect_multiset(stratified_sample(df, "stratum", 0.01, seed=1))
    assert sample.total() == 21
    assert (
        collect_multiset(
            stratified_sample(
                df.orderBy(F.desc("value")).repartition(5), "stratum", 0.01, seed=1
            )
        )
        == sample
    )
    assert collect_multiset(stratified_sample(df, "stratum", 0.01, seed=2)) != sample


def test_duplicate_rows_are_sampled_individually(spark):
    value = F.when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(450_000).select(
        F.lit(None).cast("int").alias("stratum"), value.alias("value")
    )
    sample = collect_multiset(
        stratified_sample(df, "stratum", 0.01, seed=0).select("value")
    )
    assert sample.total() == 4500
    assert sample[(None,)] == pytest.approx(1500, abs=130)
