"""Variations on the daily winner: more places, longer periods, other entities and other ways to credit time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.numbers import finite_or_null, is_finite
from spokeline.functions.times import DAY, day_start, seconds_between, utc_day
from spokeline.operators.joins import lookup_join
from spokeline.operators.leaders import top_rows_per_group, top_n_per_group
from spokeline.session import materialize

PERIOD_TYPES = ("week", "month", "year")
ENTITY_TYPES = ("start_station_id", "end_station_id", "zip_code")

# A longer duration is a runaway timer rather than a ride.
MAX_RIDE_DURATION = timedelta(days=30)


def _aggregate_by_bike_and_day(trips: DataFrame, *within: str) -> DataFrame:
    """Trips and ride time per bike and start day, over trips that have a start, a bike and a finite duration."""
    return (
        trips.filter(all_not_null("start_date", "bike_id", *within))
        .filter(is_finite("duration"))
        .groupBy(*within, utc_day("start_date").alias("trip_date"), "bike_id")
        .agg(F.sum("duration").alias("total_duration"), F.count("*").alias("trips"))
    )


def compute_bike_day_totals(trips: DataFrame) -> DataFrame:
    """Trips and ride time per day and bike beside the day's largest total. Null days and bikes are groups too."""
    totals = trips.groupBy(utc_day("start_date").alias("trip_date"), "bike_id").agg(
        F.count("*").alias("trips"),
        F.sum(finite_or_null("duration")).alias("total_duration"),
    )
    totals = materialize(totals, "totals")
    return lookup_join(
        totals,
        totals.groupBy("trip_date").agg(F.max("total_duration").alias("day_max")),
        ["trip_date"],
    )


def get_daily_top_n_bikes(trips: DataFrame, places: int = 10) -> DataFrame:
    """Each day's best `places` bikes, with how far they are behind the leader and their share of the day."""
    totals = _aggregate_by_bike_and_day(trips)
    total = F.col("total_duration")
    days = totals.groupBy("trip_date").agg(
        F.max(total).alias("day_max"), F.sum(total).alias("day_sum")
    )
    return lookup_join(
        top_n_per_group(totals, ["trip_date"], "total_duration", places),
        days,
        ["trip_date"],
    ).select(
        "trip_date",
        "bike_id",
        "place",
        total,
        (F.col("day_max") - total).alias("behind"),
        F.when(F.col("day_sum") > 0, total / F.col("day_sum")).alias("day_share"),
    )


def get_period_winners(trips: DataFrame) -> DataFrame:
    """The most ridden bikes of each week (from Monday), month and year, keeping ties."""
    periods = (
        F.struct(
            F.lit(kind).alias("period_type"),
            F.trunc("trip_date", kind).alias("period_start"),
        )
        for kind in PERIOD_TYPES
    )
    totals = (
        _aggregate_by_bike_and_day(trips)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("period_type", "period_start", "bike_id")
        .agg(
            F.sum("total_duration").alias("total_duration"),
            F.sum("trips").alias("trips"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
    return top_rows_per_group(totals, ["period_type", "period_start"], "total_duration")


def get_daily_top_entities(
    trips: DataFrame, entity_types: Sequence[str] = ENTITY_TYPES
) -> DataFrame:
    """Each day's leading values of each text column, by number of trips and by ride time, in one scan."""
    started = trips.filter(all_not_null("start_date")).withColumn(
        "trip_date", utc_day("start_date")
    )
    totals = (
        started.unpivot(
            ["trip_date", "duration"], list(entity_types), "entity_type", "entity"
        )
        .filter(F.col("entity") != "")
        .groupBy("trip_date", "entity_type", "entity")
        .agg(
            F.count("*").cast("double").alias("trips"),
            F.sum(finite_or_null("duration")).alias("duration"),
        )
        .unpivot(
            ["trip_date", "entity_type", "entity"],
            ["trips", "duration"],
            "measure",
            "max_total",
        )
        .filter(all_not_null("max_total"))
    )
    contest = ["trip_date", "entity_type", "measure"]
    return top_rows_per_group(totals, contest, "max_total").select(
        *contest, "entity", "max_total"
    )


def get_station_daily_winners(trips: DataFrame) -> DataFrame:
    """The most ridden bikes per start station and day, with the number of bikes that competed there."""
    contest = ["start_station_id", "trip_date"]
    totals = _aggregate_by_bike_and_day(trips, "start_station_id").drop("trips")
    # Counting the totals rather than the rows makes both branches need the same shuffle, which then runs once.
    field = totals.groupBy(*contest).agg(F.count("total_duration").alias("bikes"))
    return lookup_join(
        top_rows_per_group(totals, contest, "total_duration"), field, contest
    )


def get_winners_by_prorated_duration(
    trips: DataFrame, longest: timedelta = MAX_RIDE_DURATION
) -> DataFrame:
    """Each day's most ridden bikes when a trip's seconds are credited to the days in which they fall."""
    day_length = DAY.total_seconds()
    first_day = utc_day("start_date")
    begins = seconds_between(day_start(first_day), "start_date")
    rides = (
        trips.filter(all_not_null("start_date", "bike_id"))
        .filter(
            (F.col("duration") > 0) & (F.col("duration") <= longest.total_seconds())
        )
        .select(
            "bike_id",
            first_day.alias("first_day"),
            begins.alias("begins"),
            F.col("duration").cast("double"),
        )
    )
    midnights = F.greatest(
        F.ceil((F.col("begins") + F.col("duration")) / day_length) - 1, F.lit(0)
    ).cast("int")
    # Seconds into the trip at which each of its days begins; negative for the first.
    day_begins = F.col("day_no") * day_length - F.col("begins")
    credit = F.least("duration", day_begins + day_length) - F.greatest(
        day_begins, F.lit(0.0)
    )
    totals = (
        rides.withColumn("day_no", F.explode(F.sequence(F.lit(0), midnights)))
        .groupBy(F.date_add("first_day", "day_no").alias("trip_date"), "bike_id")
        .agg(F.sum(credit).alias("ride_seconds"))
    )
    return top_rows_per_group(totals, ["trip_date"], "ride_seconds")


def get_rolling_winners(trips: DataFrame, days: int = 7) -> DataFrame:
    """For each day with a trip, the bikes ridden most over the `days` calendar days that end with it."""
    totals = materialize(_aggregate_by_bike_and_day(trips), "totals")
    windows = (
        totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("trip_date", "age").alias("as_of_date"), "bike_id")
        .agg(
            F.sum("total_duration").alias("total_duration"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
    days_with_trips = totals.select(F.col("trip_date").alias("as_of_date")).distinct()
    return lookup_join(
        top_rows_per_group(windows, ["as_of_date"], "total_duration"),
        days_with_trips,
        ["as_of_date"],
    )


def build_leaderboard(trips: DataFrame) -> DataFrame:
    """Per bike that ever won a day: how often, how often jointly, when, and its longest run of days."""
    wins = top_rows_per_group(
        _aggregate_by_bike_and_day(trips), ["trip_date"], "total_duration"
    )
    wins = wins.withColumn(
        "shared", F.count("*").over(Window.partitionBy("trip_date")) > 1
    )
    # A bike has at most one win per day, and along a streak the date and the win's number rise together.
    streak = F.date_sub(
        "trip_date",
        F.row_number().over(Window.partitionBy("bike_id").orderBy("trip_date")),
    )
    streaks = wins.withColumn("streak", streak)
    lengths = streaks.withColumn(
        "length", F.count("*").over(Window.partitionBy("bike_id", "streak"))
    )
    return lengths.groupBy("bike_id").agg(
        F.count("*").alias("wins"),
        F.count_if("shared").alias("shared_wins"),
        F.min("trip_date").alias("first_win"),
        F.max("trip_date").alias("last_win"),
        F.max("length").cast("int").alias("longest_streak"),
        F.max("total_duration").alias("best_total"),
    )
