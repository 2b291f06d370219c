"""Cluster stations by their hourly departure profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.times import hour_of_day
from spokeline.session import materialize

_HOURS = range(24)


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Build a `profile`, the share of departures per hour of day, for each station with at least `min_trips` trips."""
    counts = (
        trips.filter(all_not_null("start_date", "start_station_id"))
        .groupBy("start_station_id", hour_of_day("start_date").alias("hour"))
        .count()
    )
    shares = (
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        / F.sum("count")
        for hour in _HOURS
    )
    profiles = counts.groupBy("start_station_id").agg(
        F.sum("count").alias("trips"), F.array(*shares).alias("profile")
    )
    return profiles.filter(F.col("trips") >= min_trips)


def _fit_centroids(
    profiles: DataFrame, n_clusters: int, restarts: int
) -> list[list[float]]:
    """Return the lowest-cost centroids across several seeds, since k-means can converge to a poor local optimum."""
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(n_clusters + 1)
    ]
    if len(distinct_profiles) <= n_clusters:
        return sorted(distinct_profiles)
    points = profiles.select(array_to_vector("profile").alias("features"))
    models = (
        KMeans(k=n_clusters, maxIter=300, tol=1e-9, seed=seed).fit(points)
        for seed in range(restarts)
    )
    return sorted(
        centroid.tolist()
        for centroid in min(
            models, key=lambda m: m.summary.trainingCost
        ).clusterCenters()
    )


def assign_station_clusters(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 20, restarts: int = 3
) -> DataFrame:
    """Return each station's `cluster_no` and its Euclidean `distance` from the cluster centroid."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    profiles = materialize(build_hourly_profiles(trips, min_trips), "profiles")
    centroids = F.lit(_fit_centroids(profiles, n_clusters, restarts)).cast(
        "array<array<double>>"
    )
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", F.transform(centroids, distance_to)).select(
        "start_station_id",
        "trips",
        (F.array_position("distances", min_distance) - 1)
        .cast("int")
        .alias("cluster_no"),
        min_distance.alias("distance"),
    )
