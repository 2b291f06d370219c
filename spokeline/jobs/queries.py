"""Batch jobs exposed as queries over a warehouse directory.

The warehouse is treated as read-only. Each job writes to a new path in the shared scratch directory, and the
query reads back and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.payloads import payload_text
from spokeline.jobs import amendments, convert, serving
from spokeline.operators.records import decode_messages
from spokeline.schemas import (
    TEXT_BIKE_TRIP_SCHEMA,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    WINNER_COLUMNS,
)
from spokeline.session import cached, scratch_path
from spokeline.sources.files import read_csv
from spokeline.sources.topics import FileTopic
from spokeline.sources.warehouse import (
    archived_lines,
    archived_topic,
    copy_winners_table,
    read_table,
    table_path,
)
from spokeline.sources.winners import rejects_table, winners_index


def publish_daily_top(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish each day's most ridden bikes and return the message payloads."""
    topic = FileTopic(spark, scratch_path(spark, "winners-topic"))
    serving.publish_winners(spark, table_path(warehouse, "trips"), topic)
    return topic.read().select(payload_text("payload").alias("payload"))


def trips_to_csv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the archive in the incoming CSV format and read it back."""
    export_path = scratch_path(spark, "csv-export")
    convert.export_csv(spark, table_path(warehouse, "trips"), export_path)
    return read_csv(spark, export_path, TRIP_SCHEMA)


def trips_to_topic(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill a topic from the archive and return the decoded trips with each message's JSON key count."""
    topic = FileTopic(spark, scratch_path(spark, "trips-topic"))
    convert.publish_archive(spark, table_path(warehouse, "trips"), topic)
    key_count = F.size(F.json_object_keys(F.col("payload").cast("string")))
    decoded_df = decode_messages(topic.read(), TEXT_BIKE_TRIP_SCHEMA)
    return decoded_df.select(*TRIP_COLUMNS, key_count.alias("key_count"))


def partition_trips_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Partition the archive by start date and read it back."""
    output_path = scratch_path(spark, "trips-by-day")
    convert.partition_by_day(spark, table_path(warehouse, "trips"), output_path)
    return convert.read_by_day(spark, output_path)


def merge_trip_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert all incoming files into a copy of the archive by trip id and return the result."""
    ledger = amendments.get_ledger_table(
        spark, scratch_path(spark, "ledger"), by_day=False
    )
    quarantine = amendments.get_quarantine_table(
        spark, scratch_path(spark, "quarantine")
    )
    amendments.open_ledger(table_path(warehouse, "trips"), ledger)
    amendments.merge_files(archived_lines(spark, warehouse), ledger, quarantine)
    return amendments.read_ledger_trips(ledger)


def purge_stale_winners(spark: SparkSession, warehouse: str) -> DataFrame:
    """Delete stale winners from a copy of the keyed table and return the remaining rows."""
    table = copy_winners_table(spark, warehouse)
    serving.purge_winners(table)
    return table.read().select(*WINNER_COLUMNS)


def winner_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the revision history of each published winner."""
    history_path = scratch_path(spark, "winner-history")
    serving.write_history(
        archived_topic(spark, warehouse, "winner_messages"), history_path
    )
    return spark.read.parquet(history_path)
