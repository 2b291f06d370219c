"""Tests comparing the station graph algorithms with single-machine reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokeline.analytics import network
from spokeline.sources.warehouse import read_table
from tests.samples import collect_multiset, make_df, collect_tuples

RIDE_SCHEMA = "start_station_id string, end_station_id string, duration float"


def tangle():
    """Return rides in two disconnected clusters with a hub, sinks, self-loops, parallel edges, nulls and invalid durations."""
    rng = random.Random(7)
    clusters = [["hub"] * 5 + [f"a{i}" for i in range(12)], ["", "é", "Z", "10", "9"]]
    rides = [
        (*rng.choices(cluster, k=2), rng.choice([10, 20, 300, 1000]))
        for cluster in rng.choices(clusters, [4, 1], k=70)
    ]
    edge_cases = [
        ("a1", "dead end", 5),
        ("loop", "loop", 5),
        ("half", None, 5),
        (None, None, 5),
        ("hub", "a2", float("nan")),
    ]
    return [*rides, *edge_cases, ("hub", "untimed", 0)]


def chain():
    """Return rides forming a long directed path, plus a slower direct edge from its first node to its last."""
    return [(f"s{i}", f"s{i + 1}", 1) for i in range(30)] + [("s0", "s30", 500)]


@pytest.fixture(params=["tangle", "chain", "archive", "empty"])
def rides(request, spark, small_warehouse):
    if request.param == "archive":
        trips = read_table(spark, small_warehouse, "trips")
        return collect_tuples(
            trips.select("start_station_id", "end_station_id", "duration")
        )
    return {"tangle": tangle, "chain": chain, "empty": list}[request.param]()


def build_trip_matrix(rides):
    edges = [(start, end) for start, end, _ in rides if None not in (start, end)]
    stations = sorted({station for edge in edges for station in edge})
    matrix = np.zeros((len(stations), len(stations)))
    for start, end in edges:
        matrix[stations.index(start), stations.index(end)] += 1
    return stations, matrix


def test_pagerank_matches_stationary_distribution(spark, rides):
    stations, matrix = build_trip_matrix(rides)
    num_stations = len(stations)
    transitions = np.array(
        [
            (
                0.85 * row / row.sum() + 0.15 / num_stations
                if row.any()
                else row + 1 / num_stations
            )
            for row in matrix
        ]
    )
    expected = np.linalg.matrix_power(transitions, 1024)[0] if num_stations else []

    actual = sorted(
        collect_tuples(
            network.compute_station_pagerank(make_df(spark, RIDE_SCHEMA, rides))
        )
    )
    assert [(station, arrivals) for station, _, arrivals in actual] == list(
        zip(stations, matrix.sum(axis=0))
    )
    assert [score for _, score, _ in actual] == pytest.approx(expected, rel=1e-8)


def test_connected_components_match_reference(spark, rides):
    components = []
    for start, end, _ in rides:
        endpoints = {start, end} - {None}
        merged = endpoints.union(
            *(stations for stations in components if stations & endpoints)
        )
        components = [
            stations for stations in components if not stations & endpoints
        ] + [merged]
    expected = [
        (station, min(stations), len(stations))
        for stations in components
        for station in stations
    ]
    assert collect_multiset(
        network.find_station_components(make_df(spark, RIDE_SCHEMA, rides))
    ) == collect_multiset(expected)


def test_shortest_paths_minimize_travel_time_and_hop_count_independently(spark, rides):
    valid_rides = [
        ride for ride in rides if None not in ride and 0 < ride[2] < math.inf
    ]
    edge_durations = defaultdict(list)
    departures = Counter(start for start, _, _ in valid_rides)
    for start, end, duration in valid_rides:
        edge_durations[start, end].append(duration)
    stations = {station for edge in edge_durations for station in edge}
    distances = {
        min(
            departures,
            key=lambda station: (-departures[station], station),
            default=None,
        ): (0, 0)
    }
    for _ in stations:
        for (start, end), durations in edge_durations.items():
            if start in distances:
                candidate = (
                    distances[start][0] + statistics.median_low(durations),
                    distances[start][1] + 1,
                )
                distances[end] = tuple(
                    map(min, candidate, distances.get(end, candidate))
                )
    expected = [
        (station, *distances.get(station, (None, None))) for station in stations
    ]
    assert collect_multiset(
        network.compute_shortest_paths_from_hub(make_df(spark, RIDE_SCHEMA, rides))
    ) == collect_multiset(expected)


def modularity(weights, zones):
    degrees = weights.sum(axis=1)
    same_zone = np.equal.outer(zones, zones)
    return (
        (weights - np.outer(degrees, degrees) / degrees.sum()) * same_zone
    ).sum() / degrees.sum()


def louvain(weights):
    """Assign each node to a zone using sequential Louvain community detection."""
    zones = np.arange(len(weights))
    degrees = weights.sum(axis=1)
    moved = True
    modularity_matrix = weights - np.outer(degrees, degrees) / degrees.sum()
    np.fill_diagonal(modularity_matrix, 0)
    while moved:
        moved = False
        for node in range(len(weights)):
            gains = np.bincount(zones, modularity_matrix[node])
            if gains.max() > gains[zones[node]] + 1e-9:
                zones[node], moved = gains.argmax(), True
    labels, zones = np.unique(zones, return_inverse=True)
    membership = np.eye(len(labels))[zones]
    return (
        zones
        if len(labels) == len(weights)
        else louvain(membership.T @ weights @ membership)[zones]
    )


def check_zones(spark, rides):
    stations, matrix = build_trip_matrix([ride for ride in rides if ride[0] != ride[1]])
    weights = matrix + matrix.T
    actual = sorted(
        collect_tuples(network.detect_service_zones(make_df(spark, RIDE_SCHEMA, rides)))
    )
    assert [(station, trips) for station, trips, _ in actual] == list(
        zip(stations, weights.sum(axis=1))
    )
    if stations:
        zones = np.array([stations.index(zone) for _, _, zone in actual])
        connected = np.linalg.matrix_power(
            (weights + np.eye(len(stations))) > 0, len(stations)
        )
        for node, zone in enumerate(zones):
            assert zone == np.flatnonzero(zones == zone)[0] and connected[node, zone]
        assert modularity(weights, zones) >= 0.95 * modularity(
            weights, louvain(weights)
        )


def test_zone_modularity_is_close_to_sequential_louvain(spark, rides):
    check_zones(spark, rides)


def test_zones_are_detected_in_noisy_graph(spark):
    rng = random.Random(8)
    pairs = [(a, b) for a in range(80) for b in range(a)]
    check_zones(
        spark,
        [
            (str(a), str(b), 1)
            for a, b in pairs
            if rng.random() < (0.5 if a % 4 == b % 4 else 0.05)
        ],
    )
