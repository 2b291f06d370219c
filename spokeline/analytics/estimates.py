"""Low-cost approximations with known error: distinct bike counts, duration quantiles and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.numbers import is_finite
from spokeline.functions.times import utc_day
from spokeline.operators.sampling import stratified_sample
from spokeline.sources.files import replace_parquet

# 2^15 HyperLogLog registers: at most 32 KB per day, and a standard error of 0.6%.
_REGISTER_BITS = 15

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_bike_sketches(trips: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with the trip count and a mergeable HyperLogLog sketch of bike ids."""
    by_day = trips.filter(all_not_null("start_date", "bike_id")).groupBy(
        utc_day("start_date").alias("trip_date")
    )
    return by_day.agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg("bike_id", _REGISTER_BITS).alias("bikes"),
    )


def write_bike_sketches(trips: DataFrame, path: str) -> None:
    """Write the output of `build_daily_bike_sketches` as Parquet, overwriting existing sketches."""
    replace_parquet(build_daily_bike_sketches(trips), path)


def estimate_active_bikes(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct bikes over rolling calendar-day windows, using only `build_daily_bike_sketches` output."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("bikes")))
        ).alias(f"bikes_{days}d")
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("trip_date", age).alias("trip_date"))
        .agg(F.sum(F.when(age == 0, F.col("trips"))).alias("trips"), *estimates)
        .filter(all_not_null("trips"))
    )


def estimate_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 durations per start station, plus an overall row with a null station.

    For n durations, each estimate is an observed value with a rank error of at most n / `accuracy`.
    """
    valid_trips = trips.filter(all_not_null("start_station_id") & is_finite("duration"))
    estimates = F.percentile_approx(
        F.col("duration").cast("double"), list(QUANTILES.values()), accuracy
    )
    return valid_trips.rollup("start_station_id").agg(
        F.count("*").alias("trips"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def sample_trips_by_day(
    trips: DataFrame, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of `fraction` of each start day (rounded up), with sampling weights."""
    return stratified_sample(
        trips.withColumn("trip_date", utc_day("start_date")),
        "trip_date",
        fraction,
        seed,
    )
