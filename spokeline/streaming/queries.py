"""Streaming jobs exposed as queries over a warehouse folder.

Each query replays an archived topic from the beginning into new outputs in the shared folder, and returns
the results once the topic is drained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_POSITION,
    TEXT_BIKE_TRIP_SCHEMA,
    WINNER_COLUMNS,
)
from spokeline.session import scratch_path
from spokeline.sources.batches import AppendTable, BatchId, json_collection
from spokeline.sources.topics import FileTopic
from spokeline.sources.warehouse import (
    archived_lines,
    archived_topic,
    copy_winners_table,
    table_path,
)
from spokeline.sources.winners import rejects_table, winners_table
from spokeline.streaming import (
    bikes,
    delivery,
    documents,
    ingest,
    leaders,
    monitors,
    routing,
    watch,
    winners,
)
from spokeline.streaming.runs import SCHEDULED_RUN_SECONDS, create_replay_run


def _create_rejects_table(spark: SparkSession) -> AppendTable:
    return rejects_table(spark, scratch_path(spark, "rejects"))


def _trip_topic_for_decoding(spark: SparkSession, warehouse: str) -> FileTopic:
    """Return the trip topic for jobs that decode every field, which costs more than shuffling the messages.

    A batch can be a single row group read by one task, so every batch is repartitioned across all cores.
    """
    return archived_topic(
        spark, warehouse, "trip_messages", tasks=spark.sparkContext.defaultParallelism
    )


def topic_to_keyed_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert all winner messages in time-limited runs and return the stored winners."""
    topic = archived_topic(spark, warehouse, "winner_messages")
    table = copy_winners_table(spark, warehouse)
    rejects = _create_rejects_table(spark)
    run = create_replay_run(spark, SCHEDULED_RUN_SECONDS)
    while not winners.upsert_winners(topic, table, rejects, run):
        continue
    return table.read().select(*WINNER_COLUMNS)


def replace_winners_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replace each day's winners with its latest publication and return the stored winners."""
    topic = archived_topic(spark, warehouse, "winner_messages")
    table = copy_winners_table(spark, warehouse)
    winners.replace_winners(
        topic, table, _create_rejects_table(spark), create_replay_run(spark)
    )
    return table.read().select(*WINNER_COLUMNS)


def winner_dead_letters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the rejected winner messages with their rejection reasons."""
    rejects = _create_rejects_table(spark)
    winners.collect_dead_letters(
        archived_topic(spark, warehouse, "winner_messages"),
        rejects,
        create_replay_run(spark),
    )
    return rejects.read().select(*MESSAGE_POSITION, "reason", "payload")


def topic_to_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write one document per trip message and return the collection."""
    collection = json_collection(
        spark, scratch_path(spark, "collection"), TEXT_BIKE_TRIP_SCHEMA
    )
    documents.store_trips(
        _trip_topic_for_decoding(spark, warehouse),
        collection.append,
        create_replay_run(spark),
    )
    return collection.read()


def topic_to_console(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every decoded trip message sent to the console writer, including rows beyond the display limit."""
    transcript = AppendTable(
        spark, scratch_path(spark, "transcript"), documents.POSITIONED_TRIP_SCHEMA
    )
    display_writer = watch.console_writer(transcript=transcript.append)
    watch.watch_trips(
        _trip_topic_for_decoding(spark, warehouse),
        create_replay_run(spark),
        display_writer,
    )
    return transcript.read()


def json_stream_inspect(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every schemaless message, either parsed and reserialized or marked as invalid."""
    run = create_replay_run(spark)
    output_path = scratch_path(spark, "inspected")
    inspected = watch.inspect_json(
        run.messages(archived_topic(spark, warehouse, "text_messages"))
    )
    run.to_parquet(inspected, output_path)
    return spark.read.schema(inspected.schema).parquet(output_path)


def stream_bounded_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive the trip topic in time-limited runs and return an offset report for the archive."""
    topic = archived_topic(spark, warehouse, "trip_messages")
    archive_path = scratch_path(spark, "archive")
    run = create_replay_run(spark, SCHEDULED_RUN_SECONDS)
    while not ingest.archive_topic(topic, archive_path, run):
        continue
    return ingest.build_offset_report(
        spark.read.schema(MESSAGE_SCHEMA).parquet(archive_path)
    )


def stream_foreach_batch(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count messages per partition of the trip topic using a custom batch writer."""
    log = AppendTable(
        spark, scratch_path(spark, "batch-log"), "partition_no bigint, count bigint"
    )

    def count_messages(messages: DataFrame, batch_id: BatchId) -> None:
        log.append(messages.groupBy("partition_no").count(), batch_id)

    run = create_replay_run(spark)
    run.for_each_batch(
        run.messages(archived_topic(spark, warehouse, "trip_messages")), count_messages
    )
    return log.read().groupBy("partition_no").agg(F.sum("count").alias("messages"))


def route_mixed_topic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the route of each message on the trip topic: trip, winner or reject."""
    routes = routing.Routes.under(spark, scratch_path(spark, "routes"))
    routing.route_messages(
        _trip_topic_for_decoding(spark, warehouse), routes, create_replay_run(spark)
    )
    return routing.routed_messages(routes)


def stream_dedupe_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate redelivered trip messages and return the resulting collection."""
    topic = archived_topic(spark, warehouse, "trip_messages")
    collection = json_collection(
        spark, scratch_path(spark, "collection"), documents.POSITIONED_TRIP_SCHEMA
    )
    documents.store_trips_once(
        spark, topic, collection.append, create_replay_run(spark)
    )
    return collection.read()


def stream_upsert_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert trips into a collection and return the latest version of each."""
    topic = archived_topic(spark, warehouse, "trip_messages")
    collection = documents.latest_trips_collection(
        spark, scratch_path(spark, "collection")
    )
    documents.upsert_trips(
        topic, collection, _create_rejects_table(spark), create_replay_run(spark)
    )
    return documents.get_latest_trips(collection)


def stream_daily_top(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each day's top bikes, computed from the trip stream."""
    table = leaders.live_winners_table(spark, scratch_path(spark, "live-winners"))
    leaders.track_daily_winners(
        archived_topic(spark, warehouse, "trip_messages"),
        table,
        create_replay_run(spark),
    )
    return table.read()


def stream_record_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the alerts raised when a bike's running total exceeded the day's stored record."""
    stored_winners = winners_table(spark, table_path(warehouse, "stored_winners"))
    alerts = leaders.alerts_table(spark, scratch_path(spark, "alerts"))
    leaders.alert_on_records(
        archived_topic(spark, warehouse, "trip_messages"),
        stored_winners,
        alerts,
        create_replay_run(spark),
    )
    return alerts.read()


def stream_station_windows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return departures and ride time per station in sliding one-hour windows."""
    topic = archived_topic(spark, warehouse, "trip_messages")
    windows = monitors.station_windows_table(spark, scratch_path(spark, "windows"))
    monitors.track_station_windows(
        topic, windows, _create_rejects_table(spark), create_replay_run(spark)
    )
    return monitors.current_windows(windows)


def stream_topic_health(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the trip topic's volume, undecodable message count and delay per partition and hour."""
    health = monitors.topic_health_table(spark, scratch_path(spark, "health"))
    monitors.track_topic_health(
        archived_topic(spark, warehouse, "trip_messages"),
        health,
        create_replay_run(spark),
    )
    return health.read()


def approx_busy_stations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the busiest start stations in the trip stream using a bounded-size summary."""
    busy_stations = monitors.busy_stations_table(
        spark, scratch_path(spark, "busy-stations")
    )
    monitors.track_busy_stations(
        archived_topic(spark, warehouse, "trip_messages"),
        busy_stations,
        create_replay_run(spark),
    )
    return busy_stations.read()


def stream_bike_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each bike's sessions of continuous use."""
    sessions = bikes.sessions_table(spark, scratch_path(spark, "sessions"))
    bikes.track_sessions(
        archived_topic(spark, warehouse, "trip_messages"),
        sessions,
        create_replay_run(spark),
    )
    return bikes.current_sessions(sessions)


def stream_bike_positions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each bike's last docking location and whether the bike is inactive."""
    positions = bikes.positions_table(spark, scratch_path(spark, "positions"))
    bikes.track_positions(
        archived_topic(spark, warehouse, "trip_messages"),
        positions,
        create_replay_run(spark),
    )
    return bikes.current_positions(positions)


def stream_delivery_match(spark: SparkSession, warehouse: str) -> DataFrame:
    """Match each trip in the nightly files to the stream messages that reported it."""
    files = archived_lines(spark, warehouse)
    topic = archived_topic(spark, warehouse, "trip_messages")
    matches = delivery.matches_table(spark, scratch_path(spark, "matches"))
    delivery.match_deliveries(files, topic, matches, create_replay_run(spark))
    return delivery.current_matches(matches)
