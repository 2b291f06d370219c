"""Analytics queries that run against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.analytics import estimates, fleet, network, rankings, stations
from spokeline.operators.leaders import daily_top
from spokeline.session import scratch_path
from spokeline.sources.warehouse import read_table


def daily_entity_total(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return total ride time per bike and day, along with the daily maximum."""
    return rankings.compute_bike_day_totals(read_table(spark, warehouse, "trips"))


def daily_top_any_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply `daily_top` to the `events` table to get each day's top users by total value, in hundredths."""
    hundredths = F.round(F.col("value") * 100).try_cast("bigint")
    top_users = daily_top(
        read_table(spark, warehouse, "events"),
        time="ts",
        entity="user_id",
        measure=hundredths,
    )
    return top_users.withColumnsRenamed({"day": "event_date", "total": "max_total"})


def daily_top_k(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each day's top ten bikes by ride time."""
    return rankings.get_daily_top_n_bikes(read_table(spark, warehouse, "trips"))


def period_top_bikes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top bikes by ride time for each week, month and year."""
    return rankings.get_period_winners(read_table(spark, warehouse, "trips"))


def daily_top_by_entity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each day's top start station, end station and postal code."""
    return rankings.get_daily_top_entities(read_table(spark, warehouse, "trips"))


def station_daily_top(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top bikes by ride time per start station and day."""
    return rankings.get_station_daily_winners(read_table(spark, warehouse, "trips"))


def daily_top_midnight_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each day's top bikes by ride time, splitting trips at midnight."""
    return rankings.get_winners_by_prorated_duration(
        read_table(spark, warehouse, "trips")
    )


def rolling_week_top(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each day's top bikes by ride time over a trailing seven-day window."""
    return rankings.get_rolling_winners(read_table(spark, warehouse, "trips"))


def winner_leaderboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each bike's number of daily wins and longest winning streak."""
    return rankings.build_leaderboard(read_table(spark, warehouse, "trips"))


def station_directory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the name history of each station."""
    return stations.station_names(read_table(spark, warehouse, "trips"))


def usage_cube(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the dashboard usage cube into a search index and return the indexed rows."""
    index = stations.usage_index(spark, scratch_path(spark, "usage-index"))
    stations.index_usage(read_table(spark, warehouse, "trips"), index)
    return index.read()


def route_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return trip statistics per origin-destination pair."""
    return stations.compute_route_stats(read_table(spark, warehouse, "trips"))


def station_hourly_flow(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return departures, arrivals and the day's cumulative net flow per station and hour."""
    return stations.compute_hourly_flow(read_table(spark, warehouse, "trips"))


def duration_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return trips with unusually long durations for their route."""
    return stations.find_duration_outliers(read_table(spark, warehouse, "trips"))


def bike_relocations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return bike relocations between consecutive trips."""
    return fleet.find_relocations(read_table(spark, warehouse, "trips"))


def bike_utilisation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each bike's time in use and longest idle period."""
    return fleet.utilisation(read_table(spark, warehouse, "trips"))


def peak_concurrent_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return fleet.compute_daily_peak_concurrency(read_table(spark, warehouse, "trips"))


def bike_service_due(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the service due dates for each bike."""
    return fleet.compute_service_dates(read_table(spark, warehouse, "trips"))


def station_rank(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each station's trip-weighted PageRank."""
    return network.compute_station_pagerank(read_table(spark, warehouse, "trips"))


def station_networks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the connected components of the station graph."""
    return network.find_station_components(read_table(spark, warehouse, "trips"))


def hub_travel_times(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return shortest-path travel times from the busiest station to every other station."""
    return network.compute_shortest_paths_from_hub(
        read_table(spark, warehouse, "trips")
    )


def station_zones(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the service zones found by community detection on the station graph."""
    return network.detect_service_zones(read_table(spark, warehouse, "trips"))


def approx_active_bikes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct bikes over trailing 1-, 7- and 30-day windows from stored daily sketches."""
    sketch_path = scratch_path(spark, "bike-sketches")
    estimates.write_bike_sketches(read_table(spark, warehouse, "trips"), sketch_path)
    return estimates.estimate_active_bikes(spark.read.parquet(sketch_path))


def approx_duration_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate p50, p90 and p99 durations per start station and overall."""
    return estimates.estimate_duration_quantiles(read_table(spark, warehouse, "trips"))


def sample_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a reproducible 1% sample of trips, stratified by day."""
    return estimates.sample_trips_by_day(read_table(spark, warehouse, "trips"))
