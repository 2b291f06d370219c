"""Streaming ingestion of raw data: incoming files to a topic or table, and a topic to an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from spokeline.functions.numbers import finite_or_null
from spokeline.operators.records import encode_messages
from spokeline.schemas import (
    TEXT_BIKE_TRIP_SCHEMA,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    with_fields,
)
from spokeline.sources.files import stream_csv
from spokeline.sources.topics import Topic
from spokeline.streaming.runs import StreamRun

LOADED_TRIP_SCHEMA = with_fields(
    TRIP_SCHEMA, file_name=StringType(), run_no=IntegerType()
)


def stream_trip_file_payloads(
    spark: SparkSession, input_dir: str, run: StreamRun
) -> DataFrame:
    """Stream one JSON payload per row of each CSV file that arrives in `input_dir`."""
    trips = stream_csv(
        spark,
        input_dir,
        TEXT_BIKE_TRIP_SCHEMA,
        bytes_per_batch=run.bytes_per_batch(spark),
    )
    return encode_messages(trips.select(*TRIP_COLUMNS))


def publish_trip_files(
    spark: SparkSession, input_dir: str, topic: Topic, run: StreamRun
) -> bool:
    """Publish the rows of incoming CSV files with at-least-once delivery. Fully processed files are not read again."""
    return run.for_each_batch(
        stream_trip_file_payloads(spark, input_dir, run), topic.publish
    )


def load_trip_files(
    spark: SparkSession, input_dir: str, table_path: str, run: StreamRun, run_no: int
) -> bool:
    """Incrementally append trips from new files to a Parquet table, tagged with the file name and run number."""
    trips = stream_csv(
        spark, input_dir, TRIP_SCHEMA, bytes_per_batch=run.bytes_per_batch(spark)
    )
    return run.to_parquet(trips.withColumn("run_no", F.lit(run_no)), table_path)


def summarize_loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the run number, trip count and total duration for each file loaded by `load_trip_files`."""
    trips = spark.read.schema(LOADED_TRIP_SCHEMA).parquet(table_path)
    return trips.groupBy("file_name", "run_no").agg(
        F.count("*").alias("trips"),
        F.sum(finite_or_null("duration")).alias("total_duration"),
    )


def archive_topic(topic: Topic, archive: str, run: StreamRun) -> bool:
    """Copy every message, with its partition, offset and timestamp, to a Parquet table before topic retention expires."""
    return run.to_parquet(run.messages(topic), archive)


def build_offset_report(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range, missing offset count and payload size for each partition."""
    message_count = F.count("*")
    first_offset = F.min("offset_no")
    last_offset = F.max("offset_no")
    return messages.groupBy("partition_no").agg(
        message_count.alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
        F.sum(F.coalesce(F.length("payload"), F.lit(0))).alias("payload_bytes"),
    )
