"""Station and route analytics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.numbers import finite_or_null, is_finite
from spokeline.functions.text import normalize_nfc, trim_and_lowercase
from spokeline.functions.times import utc_day, utc_hour
from spokeline.operators.joins import lookup_join
from spokeline.operators.quantiles import MEDIAN, exact_quantiles
from spokeline.operators.salting import salted_lookup_join
from spokeline.session import materialize
from spokeline.sources.index import FileIndex, SearchIndex

ROUTE_KEY = ("start_station_id", "end_station_id")

USAGE_DIMENSIONS = ("trip_month", "start_station_id", "subscription")
USAGE_KEY = ("rolled_up", *USAGE_DIMENSIONS)
USAGE_SCHEMA = (
    "rolled_up int, trip_month date, start_station_id string, subscription string, "
    "trips bigint, bikes bigint, total_duration double"
)


def _explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival rows of (station_id, station_name, time, is_departure) in one scan."""
    is_departure = F.col("is_departure")

    def get_endpoint_column(suffix: str) -> Column:
        return F.when(is_departure, F.col(f"start_{suffix}")).otherwise(
            F.col(f"end_{suffix}")
        )

    endpoints = trips.withColumn(
        "is_departure", F.explode(F.array(F.lit(True), F.lit(False)))
    ).select(
        get_endpoint_column("station_id").alias("station_id"),
        get_endpoint_column("station_name").alias("station_name"),
        get_endpoint_column("date").alias("time"),
        is_departure,
    )
    return endpoints.filter(all_not_null("station_id"))


def station_names(trips: DataFrame) -> DataFrame:
    """Return each station's name history, merging variants that differ in case, surrounding spaces or Unicode form.

    Each name uses its most frequent spelling, and `main` flags the station's most frequent name.
    Spellings are aggregated first, so only distinct values need to be normalised.
    """

    def get_most_frequent(column: str) -> Column:
        return F.min(F.struct(-F.col("mentions"), column))[column]

    spellings = (
        _explode_trip_endpoints(trips)
        .filter(F.trim("station_name") != "")
        .groupBy("station_id", "station_name")
        .agg(
            F.count("*").alias("mentions"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    names = (
        spellings.withColumn(
            "name_key", normalize_nfc(trim_and_lowercase("station_name"))
        )
        .groupBy("station_id", "name_key")
        .agg(
            get_most_frequent("station_name").alias("station_name"),
            F.sum("mentions").alias("mentions"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    names = materialize(names, "station-names")
    main_names = names.groupBy("station_id").agg(
        get_most_frequent("name_key").alias("main")
    )
    return lookup_join(names, main_names, ["station_id"]).withColumn(
        "main", F.col("main") == F.col("name_key")
    )


def compute_hourly_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and hour, with the cumulative net flow since the start of the day."""
    hourly_counts = (
        _explode_trip_endpoints(trips)
        .filter(all_not_null("time"))
        .groupBy("station_id", utc_hour("time").alias("hour_start"))
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
        )
    )
    day_window = Window.partitionBy("station_id", utc_day("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_counts.withColumn(
        "day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(day_window)
    )


def build_usage_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip count, distinct bikes and ride time by month, start station and subscription.

    `rolled_up` is the grouping id, with one bit per aggregated dimension, and distinguishes subtotals from null values.
    Trips are pre-aggregated per bike, so the cube's eightfold expansion applies to far fewer rows.
    """
    per_bike = trips.groupBy(
        F.trunc(utc_day("start_date"), "month").alias("trip_month"),
        "start_station_id",
        "subscription_type",
        "bike_id",
    ).agg(
        F.count("*").alias("trips"),
        F.sum(finite_or_null("duration")).alias("total_duration"),
    )
    return (
        per_bike.withColumn("subscription", trim_and_lowercase("subscription_type"))
        .cube(*USAGE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trips"),
            F.count_distinct("bike_id").alias("bikes"),
            F.sum("total_duration").alias("total_duration"),
        )
        .select(*USAGE_KEY, "trips", "bikes", "total_duration")
    )


def usage_index(spark: SparkSession, path: str) -> FileIndex:
    """Return the dashboard index that stores `build_usage_cube` rows as documents."""
    return FileIndex(spark, path, USAGE_SCHEMA, USAGE_KEY)


def index_usage(trips: DataFrame, index: SearchIndex) -> None:
    """Overwrite the dashboard index with the current output of `build_usage_cube`."""
    index.overwrite(build_usage_cube(trips))


def filter_valid_route_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with non-null start and end stations and a positive, finite duration."""
    return trips.filter(all_not_null(*ROUTE_KEY)).filter(
        (F.col("duration") > 0) & is_finite("duration")
    )


def compute_route_stats(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, share of its origin's trips, and exact mean, median and p90 duration."""
    routes = exact_quantiles(
        filter_valid_route_trips(trips),
        ROUTE_KEY,
        "duration",
        median=MEDIAN,
        p90=Fraction(9, 10),
    )
    # Each window partition has at most one row per destination, regardless of the station's trip volume.
    origin_total = F.sum("count").over(Window.partitionBy("start_station_id"))
    return routes.select(
        *ROUTE_KEY,
        F.col("count").alias("trips"),
        (F.col("count") / origin_total).alias("origin_share"),
        *(F.col(name).alias(f"{name}_duration") for name in ("mean", "median", "p90")),
    )


def find_duration_outliers(
    trips: DataFrame, min_trips: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips whose duration exceeds Q3 + `iqr_multiplier` * IQR for their route.

    Routes with fewer than `min_trips` trips are skipped because their quartiles are unreliable.
    """
    valid_trips = filter_valid_route_trips(trips).select(
        "id", "bike_id", "start_date", *ROUTE_KEY, "duration"
    )
    quartiles = exact_quantiles(
        valid_trips, ROUTE_KEY, "duration", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    upper_limit = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    limits = quartiles.filter(F.col("count") >= min_trips).select(
        *ROUTE_KEY, "count", upper_limit.alias("upper_limit")
    )
    limits = materialize(limits, "limits")
    joined = salted_lookup_join(
        valid_trips, limits.drop("count"), ROUTE_KEY, valid_trips.columns, counts=limits
    )
    return joined.filter(F.col("duration") > F.col("upper_limit"))
