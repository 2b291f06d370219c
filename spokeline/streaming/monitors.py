"""Streaming metrics for the trip topic: departures per station, the busiest stations and topic health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.times import (
    HOUR,
    seconds_between,
    shift_timestamp,
    utc_day,
    utc_hour,
)
from spokeline.session import cached
from spokeline.sources.batches import AppendTable, BatchId
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.topics import Topic
from spokeline.streaming.documents import is_undecodable
from spokeline.streaming.runs import MicroBatchState, StreamRun

# Maximum delay between a trip's start and its report for the trip to count as on time.
REPORTING_DEADLINE = timedelta(hours=24)


def is_on_time() -> Column:
    """Return whether a trip was reported between its start time and the reporting deadline."""
    return F.col("sent_at").between(
        F.col("start_date"), shift_timestamp("start_date", REPORTING_DEADLINE)
    )


def station_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the day-partitioned table of departures and ride time per station (1-hour window, 15-minute slide)."""
    schema = "window_start timestamp, start_station_id string, trips bigint, total_duration double, day date"
    keys = ["window_start", "start_station_id", "day"]
    return KeyedTable(
        spark,
        path,
        schema,
        keys,
        counters=["trips", "total_duration"],
        partition_by="day",
    )


def current_windows(windows: KeyedTable) -> DataFrame:
    """Read one row per window and station from `station_windows_table`."""
    return windows.read().drop("day")


def track_station_windows(
    topic: Topic, windows: KeyedTable, untimely: AppendTable, run: StreamRun
) -> bool:
    """Update `station_windows_table`, including open windows, and append early or late trips to `untimely`.

    Each batch increments the stored counts. Windows are never finalized, so messages may be read in any order;
    a watermark would drop trips from a lagging partition.
    """
    reason = F.when(F.col("sent_at") < F.col("start_date"), "early").otherwise("late")

    def process_batch(departures: DataFrame, batch_id: BatchId) -> None:
        with cached(departures):
            counts = (
                departures.filter(is_on_time())
                .groupBy(
                    F.window("start_date", "1 hour", "15 minutes"), "start_station_id"
                )
                .agg(
                    F.count("*").alias("trips"),
                    F.sum("duration").alias("total_duration"),
                )
                .withColumns(
                    {
                        "window_start": F.col("window.start"),
                        "day": utc_day("window.start"),
                    }
                )
            )
            windows.upsert(counts, batch_id)
            untimely.append(
                departures.filter(~is_on_time()).withColumn("reason", reason), batch_id
            )

    trips = run.trips(topic, "start_date", "start_station_id", "duration")
    return run.for_each_batch(
        trips.filter(all_not_null("start_date", "start_station_id")), process_batch
    )


def topic_health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of volume, undecodable messages and reporting delay per partition and send hour."""
    schema = (
        "partition_no bigint, hour_start timestamp, messages bigint, payload_bytes bigint, "
        "undecodable bigint, late bigint, max_delay double"
    )
    return KeyedTable(spark, path, schema, ["partition_no", "hour_start"])


def track_topic_health(
    topic: Topic, health: KeyedTable, run: StreamRun, late_after: timedelta = HOUR
) -> bool:
    """Update `topic_health_table`. Delay is measured from the trip's end time to the message's send time.

    No watermark is used, since the monitor must not drop data from lagging partitions. The state holds
    one row per partition and hour, regardless of message volume.
    """
    delay = seconds_between("end_date", "sent_at")
    by_partition_hour = run.trips(topic).groupBy(
        "partition_no", utc_hour("sent_at").alias("hour_start")
    )
    metrics = by_partition_hour.agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce(F.length("payload"), F.lit(0))).alias("payload_bytes"),
        F.count_if(is_undecodable()).alias("undecodable"),
        F.count_if(delay > late_after.total_seconds()).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    return run.finish(run.launch_updates(metrics, health))


def busy_stations_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of heavy hitters: stations with a significant share of all departures."""
    return KeyedTable(
        spark,
        path,
        "start_station_id string, trips_estimate bigint, all_trips bigint",
        ["start_station_id"],
    )


def track_busy_stations(
    topic: Topic, busy_stations: KeyedTable, run: StreamRun, inverse_support: int = 1000
) -> bool:
    """Update `busy_stations_table` from a Misra-Gries summary of at most `2 * inverse_support` stations.

    For N departures and k = `inverse_support`, stations with at least 2N / k are always listed and those below
    N / k never are. Estimates never overcount, and undercount by less than N / (2k), regardless of arrival order.
    """
    capacity = 2 * inverse_support
    station = F.col("start_station_id")
    trips = F.col("trips")
    # The summary row with a null station holds the grand total, N.
    state = MicroBatchState(
        busy_stations.spark,
        f"{run.checkpoint}/summary",
        "start_station_id string, trips bigint",
    )

    def process_batch(departures: DataFrame, batch_id: BatchId) -> None:
        batch_counts = departures.rollup("start_station_id").agg(
            F.count("*").alias("trips")
        )
        merged = (
            batch_counts.unionByName(state.before(batch_id))
            .groupBy(station)
            .agg(F.sum(trips).alias("trips"))
        )
        with cached(merged):
            station_counts = merged.filter(station.isNotNull())
            largest_evicted = (
                station_counts.orderBy(trips.desc()).offset(capacity).first()
            )
            decrement = largest_evicted.trips if largest_evicted else 0
            retained_counts = station_counts.filter(trips > decrement).withColumn(
                "trips", trips - decrement
            )
            state.save(
                retained_counts.unionByName(merged.filter(station.isNull())), batch_id
            )
        summary = state.after(batch_id)
        total_trips = summary.filter(station.isNull()).agg(F.sum(trips)).scalar()
        estimates = summary.select(
            station, trips.alias("trips_estimate"), total_trips.alias("all_trips")
        )
        heavy_hitters = estimates.filter(
            station.isNotNull()
            & (F.col("trips_estimate") * inverse_support >= F.col("all_trips"))
        )
        busy_stations.replace(busy_stations.read(), heavy_hitters, batch_id)

    return run.for_each_batch(
        run.trips(topic, "start_station_id")
        .filter(station.isNotNull())
        .select(station),
        process_batch,
    )
