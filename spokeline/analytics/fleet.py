"""Fleet analytics: bike relocations, utilisation and service dates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.numbers import is_finite
from spokeline.functions.times import HOUR, epoch_period_index, utc_day
from spokeline.operators.intervals import concurrency, coverage
from spokeline.operators.running import with_previous_row

SERVICE_INTERVAL = timedelta(hours=20)


def find_relocations(trips: DataFrame) -> DataFrame:
    """Find relocations, where a trip's start station differs from the end station of the bike's previous trip.

    Trips are deduplicated first. A trip with a null station stays in the sequence, so the trips before and after
    it are not compared with each other.
    """
    columns = ("start_date", "end_date", "start_station_id", "end_station_id")
    distinct_trips = (
        trips.filter(all_not_null("bike_id", "start_date"))
        .select("bike_id", *columns)
        .distinct()
    )
    order_by = [F.asc_nulls_last(name) for name in columns]
    is_relocated = F.col("previous.end_station_id") != F.col("start_station_id")
    return with_previous_row(
        distinct_trips,
        "bike_id",
        order_by,
        epoch_period_index("start_date", HOUR),
        is_relocated,
    ).select(
        "bike_id",
        F.col("previous.end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
        F.col("previous.end_date").alias("left_at"),
        F.col("start_date").alias("found_at"),
    )


def _filter_end_after_start(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("end_date") > F.col("start_date"))


def utilisation(trips: DataFrame) -> DataFrame:
    """Compute each bike's time in use, merging overlapping and duplicate trips."""
    bike_coverage = coverage(
        _filter_end_after_start(trips).filter(all_not_null("bike_id")),
        "bike_id",
        "start_date",
        "end_date",
    )
    return bike_coverage.select(
        "bike_id",
        F.col("periods").alias("busy_periods"),
        F.col("covered").alias("busy_seconds"),
        (F.col("summed") - F.col("covered")).alias("overlap_seconds"),
        F.col("longest_gap").alias("longest_idle_seconds"),
        (F.col("covered") / F.col("extent")).alias("utilisation"),
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the earliest trip start time at that peak."""
    concurrent_counts = concurrency(
        _filter_end_after_start(trips), "start_date", "end_date"
    )
    peak_at = F.min(F.struct(-F.col("under_way"), "instant"))["instant"]
    return concurrent_counts.groupBy(utc_day("instant").alias("trip_date")).agg(
        F.max("under_way").alias("peak_trips"), peak_at.alias("peak_at")
    )


def compute_service_dates(
    trips: DataFrame, interval: timedelta = SERVICE_INTERVAL
) -> DataFrame:
    """Return the dates on which each bike's ride time since its last service reaches `interval`.

    A service resets the counter with no carry-over, so a running sum cannot be used. Instead, each bike's daily
    totals are folded in date order. The collected array has at most one entry per day, regardless of trip count.
    """
    daily_totals = (
        trips.filter(all_not_null("start_date", "bike_id"))
        .filter((F.col("duration") > 0) & is_finite("duration"))
        .groupBy("bike_id", utc_day("start_date").alias("day"))
        .agg(F.sum("duration").alias("seconds"), F.count("*").alias("trips"))
    )

    def build_state(seconds: Column, trip_count: Column, services: Column) -> Column:
        return F.struct(
            seconds.alias("seconds"),
            trip_count.alias("trips"),
            services.alias("services"),
        )

    def reset_state(services: Column) -> Column:
        return build_state(F.lit(0.0), F.lit(0).cast("bigint"), services)

    def update_state(state: Column, day: Column) -> Column:
        seconds = state["seconds"] + day["seconds"]
        trip_count = state["trips"] + day["trips"]
        service = F.struct(
            day["day"].alias("due_date"),
            seconds.alias("ride_seconds"),
            trip_count.alias("trips"),
        )
        state_after_service = reset_state(F.concat(state["services"], F.array(service)))
        return F.when(
            seconds >= interval.total_seconds(), state_after_service
        ).otherwise(build_state(seconds, trip_count, state["services"]))

    no_services = F.array().cast(
        "array<struct<due_date: date, ride_seconds: double, trips: bigint>>"
    )
    sorted_days = F.sort_array(F.collect_list(F.struct("day", "seconds", "trips")))
    services = daily_totals.groupBy("bike_id").agg(
        F.aggregate(sorted_days, reset_state(no_services), update_state)[
            "services"
        ].alias("all")
    )
    exploded = services.select(
        "bike_id", F.posexplode_outer("all").alias("position", "service")
    )
    return exploded.filter(all_not_null("position")).select(
        "bike_id", (F.col("position") + 1).alias("service_no"), "service.*"
    )
