"""Tests for queries without a complete SQL spec, checking the properties that SQL can verify."""

import pytest

from spokeline.analytics import queries
from spokeline.streaming.queries import approx_busy_stations
from tests.comparison import query_duckdb, assert_matches_sql
from tests.samples import collect_dicts

FROM_TRIPS_WITH_STATIONS = (
    "FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL"
)


def test_station_rank_arrivals_match_sql_and_scores_sum_to_one(spark, small_warehouse):
    ranks = queries.station_rank(spark, small_warehouse)
    arrivals_sql = f"SELECT end_station_id AS station_id, count(*) AS arrivals {FROM_TRIPS_WITH_STATIONS} GROUP BY ALL"
    assert_matches_sql(
        ranks.filter("arrivals > 0").drop("score"), small_warehouse, arrivals_sql
    )
    assert sum(row["score"] for row in collect_dicts(ranks)) == pytest.approx(1)


def test_each_station_has_one_zone_labeled_by_min_station_id(spark, small_warehouse):
    zones = collect_dicts(queries.station_zones(spark, small_warehouse))
    stations = query_duckdb(
        small_warehouse,
        f"SELECT DISTINCT unnest([start_station_id, end_station_id]) AS id {FROM_TRIPS_WITH_STATIONS}",
    )
    zone_by_station = {row["station_id"]: row["zone_id"] for row in zones}
    assert len(zone_by_station) == len(zones) and set(zone_by_station) >= set(
        stations["id"].to_pylist()
    )
    assert all(
        zone_by_station[zone] == zone <= station
        for station, zone in zone_by_station.items()
    )


def test_only_hub_has_zero_travel_time(spark, small_warehouse):
    reachable = collect_dicts(queries.hub_travel_times(spark, small_warehouse).dropna())
    hub = query_duckdb(
        small_warehouse,
        f"SELECT mode(start_station_id) AS id {FROM_TRIPS_WITH_STATIONS} AND duration > 0",
    )["id"]
    assert [
        row["station_id"] for row in reachable if row["fewest_legs"] == 0
    ] == hub.to_pylist()
    assert len(reachable) > 1 and all(
        (row["travel_seconds"] > 0) == (row["fewest_legs"] > 0) for row in reachable
    )


def test_approx_daily_active_bikes_are_within_tolerance(spark, small_warehouse):
    daily_sql = "SELECT timezone('UTC', start_date)::DATE AS day, count(DISTINCT bike_id) AS bikes FROM trips GROUP BY day"
    exact = {
        row["day"]: row["bikes"]
        for row in query_duckdb(small_warehouse, daily_sql).to_pylist()
    }
    estimated = collect_dicts(queries.approx_active_bikes(spark, small_warehouse))
    assert estimated and all(
        row["bikes_1d"] == pytest.approx(exact[row["trip_date"]], rel=0.03)
        for row in estimated
    )


def test_approx_busy_stations_is_exact_at_low_cardinality(spark, rough_warehouse):
    exact_sql = """
        SELECT start_station_id, count(*) AS trips_estimate, (sum(count(*)) OVER ())::BIGINT AS all_trips
        FROM {{sent_trips}} WHERE start_station_id IS NOT NULL GROUP BY start_station_id
    """
    assert_matches_sql(
        approx_busy_stations(spark, rough_warehouse), rough_warehouse, exact_sql
    )
