"""Station graph analytics. Trips are aggregated to one edge per route in a single scan before any iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.stations import ROUTE_KEY, filter_valid_route_trips
from spokeline.functions import all_not_null
from spokeline.operators.communities import detect_communities
from spokeline.operators.graphs import connected_components, page_rank, shortest_paths
from spokeline.operators.quantiles import MEDIAN, exact_quantiles
from spokeline.operators.records import project
from spokeline.session import materialize


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return materialize(
        trips.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight"), "routes"
    )


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each station's arrival count and trip-weighted PageRank, which shows where bikes tend to end up."""
    edges = _build_route_edges(trips.filter(all_not_null(*ROUTE_KEY)))
    arrivals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    scores = page_rank(edges).join(arrivals, "node", "left")
    return project(
        scores,
        {
            "station_id": "node",
            "score": "score",
            "arrivals": F.coalesce("arrivals", F.lit(0)),
        },
    )


def find_station_components(trips: DataFrame) -> DataFrame:
    """Find the connected components of the station graph, each labelled with its smallest station id."""
    components = connected_components(_build_route_edges(trips))
    return project(
        components,
        {"station_id": "node", "network_id": "component", "network_size": "size"},
    )


def compute_shortest_paths_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest start station, both by median route duration and by hop count."""
    medians = exact_quantiles(
        filter_valid_route_trips(trips), ROUTE_KEY, "duration", weight=MEDIAN
    )
    edges = materialize(
        medians.withColumnsRenamed(dict(zip(ROUTE_KEY, ("source", "target")))), "legs"
    )
    departures = edges.groupBy("source").agg(F.sum("count").alias("trips"))
    hub = departures.orderBy(F.desc("trips"), "source").first()
    paths = shortest_paths(edges, hub and hub.source)
    return project(
        paths,
        {"station_id": "node", "travel_seconds": "distance", "fewest_legs": "hops"},
    )


def detect_service_zones(trips: DataFrame) -> DataFrame:
    """Group stations into zones using community detection, labelling each zone with its smallest station id."""
    zones = detect_communities(_build_route_edges(trips))
    return project(zones, {"station_id": "node", "trips": "degree", "zone_id": "zone"})
