"""Streaming jobs that track each bike's latest docking station and usage sessions from the trip topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.times import HOUR, shift_timestamp, utc_day
from spokeline.operators.intervals import merge_spans
from spokeline.schemas import MESSAGE_ORDER
from spokeline.session import cached
from spokeline.sources.batches import BatchId
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.topics import Topic
from spokeline.streaming.monitors import is_on_time
from spokeline.streaming.runs import StreamRun


def positions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest bike positions, versioned by docking time so late events can't overwrite newer ones."""
    schema = (
        "bike_id string, station_id string, docked_at timestamp, "
        "sent_at timestamp, partition_no bigint, offset_no bigint"
    )
    return KeyedTable(
        spark, path, schema, ["bike_id"], version=["docked_at", *MESSAGE_ORDER]
    )


def track_positions(topic: Topic, positions: KeyedTable, run: StreamRun) -> bool:
    """Upsert dockings into `positions_table`. Those dated after their message was sent are dropped as clock errors."""
    trips = run.trips(topic, "bike_id", "end_station_id", "end_date").filter(
        all_not_null("bike_id", "end_station_id")
    )
    dockings = trips.filter(F.col("end_date") <= F.col("sent_at")).select(
        "bike_id",
        F.col("end_station_id").alias("station_id"),
        F.col("end_date").alias("docked_at"),
        *MESSAGE_ORDER,
    )
    return run.for_each_batch(dockings, positions.upsert)


def current_positions(
    positions: KeyedTable, idle_threshold: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return bike positions, flagged `silent` if docked more than `idle_threshold` before the fleet's latest docking."""
    df = positions.read().select("bike_id", "station_id", "docked_at")
    return df.withColumn(
        "silent",
        F.col("docked_at")
        < df.agg(shift_timestamp(F.max("docked_at"), -idle_threshold)).scalar(),
    )


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of open and closed sessions, partitioned by last trip date so reads can prune old ones."""
    schema = (
        "bike_id string, first_start timestamp, last_start timestamp, trips bigint, total_duration double, "
        "last_day date"
    )
    return KeyedTable(
        spark,
        path,
        schema,
        ["bike_id", "first_start", "last_day"],
        partition_by="last_day",
    )


def current_sessions(sessions: KeyedTable) -> DataFrame:
    """Return one row per session in `sessions_table`."""
    return sessions.read().drop("last_day")


def track_sessions(
    topic: Topic, sessions: KeyedTable, run: StreamRun, pause: timedelta = HOUR
) -> bool:
    """Sessionize each bike's on-time trips, ending a session when the gap between start times exceeds `pause`.

    Each micro-batch is merged with the stored sessions it could extend, so a late trip may merge two sessions. A
    streaming `session_window` would not emit a session until a day after it ended.
    """

    def merge_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            min_epoch_day = batch_df.agg(
                F.unix_date(utc_day(shift_timestamp(F.min("first_start"), -pause)))
            ).first()[0]
            recent_sessions = sessions.read(
                F.col("last_day") >= F.date_from_unix_date(F.lit(min_epoch_day))
            )
            existing_sessions = recent_sessions.join(
                batch_df.select("bike_id").distinct(), "bike_id", "left_semi"
            )
            combined_sessions = batch_df.unionByName(existing_sessions.drop("last_day"))
            merged_sessions = merge_spans(
                combined_sessions,
                "bike_id",
                "first_start",
                "last_start",
                pause,
                ["trips", "total_duration"],
            )
            sessions.replace(
                existing_sessions,
                merged_sessions.withColumn("last_day", utc_day("last_start")),
                batch,
            )

    trips = run.trips(topic, "bike_id", "start_date", "duration").filter(
        all_not_null("bike_id") & is_on_time()
    )
    single_trip_sessions = trips.select(
        "bike_id",
        F.col("start_date").alias("first_start"),
        F.col("start_date").alias("last_start"),
        F.lit(1).alias("trips"),
        F.col("duration").alias("total_duration"),
    )
    return run.for_each_batch(single_trip_sessions, merge_batch)
