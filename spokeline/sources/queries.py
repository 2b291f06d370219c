"""Standalone queries that run each source and sink against a warehouse folder. Sink queries read back their output."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.functions import all_not_null
from spokeline.functions.payloads import payload_text
from spokeline.functions.text import join_fields
from spokeline.operators.leaders import daily_winners
from spokeline.operators.records import encode_messages
from spokeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_POSITION,
    TRIP_SCHEMA,
    WINNER_SCHEMA,
    WINNER_COLUMNS,
)
from spokeline.session import scratch_path
from spokeline.sources import files
from spokeline.sources.batches import AppendTable, json_collection
from spokeline.sources.topics import FileTopic
from spokeline.sources.warehouse import (
    archived_topic,
    copy_winners_table,
    read_table,
    table_path,
)
from spokeline.sources.winners import winners_index, winners_table
from spokeline.streaming.runs import create_replay_run
from spokeline.streaming.watch import console_writer


def parquet_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the trip archive and validate it against the declared schema."""
    return files.read_parquet(spark, table_path(warehouse, "trips"), TRIP_SCHEMA)


def topic_stream_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the winners topic as a new consumer and return every message received."""
    run = create_replay_run(spark)
    output_path = scratch_path(spark, "received")
    run.to_parquet(
        run.messages(archived_topic(spark, warehouse, "winner_messages")), output_path
    )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(output_path)


def keyed_table_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the current row for each key in the winners table."""
    return (
        winners_table(spark, table_path(warehouse, "stored_winners")).as_stored().read()
    )


def parquet_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the trips to a new Parquet folder."""
    output_path = scratch_path(spark, "parquet")
    files.write_parquet(read_table(spark, warehouse, "trips"), output_path)
    return files.read_parquet(spark, output_path, TRIP_SCHEMA)


def repartition_output(spark: SparkSession, warehouse: str) -> DataFrame:
    """Repartition the trips and write one evenly sized Parquet file per core."""
    output_path = scratch_path(spark, "parquet")
    files.write_parquet(
        read_table(spark, warehouse, "trips"),
        output_path,
        files=spark.sparkContext.defaultParallelism,
    )
    return files.read_parquet(spark, output_path, TRIP_SCHEMA)


def csv_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the stored winners as CSV with a header."""
    output_path = scratch_path(spark, "csv")
    files.write_csv(read_table(spark, warehouse, "stored_winners"), output_path)
    return files.read_csv(spark, output_path, WINNER_SCHEMA)


def text_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the stored winners as plain text lines."""
    output_path = scratch_path(spark, "text")
    files.write_text(
        read_table(spark, warehouse, "stored_winners").select(
            join_fields(*WINNER_COLUMNS)
        ),
        output_path,
    )
    return files.read_text(spark, output_path)


def topic_batch_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Publish the stored winners to a topic in one batch."""
    topic = FileTopic(spark, scratch_path(spark, "topic"))
    topic.publish(encode_messages(read_table(spark, warehouse, "stored_winners")))
    return topic.read().select(payload_text("payload").alias("payload"))


def topic_stream_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the schemaless topic's payloads to another topic."""
    run = create_replay_run(spark)
    topic = FileTopic(spark, scratch_path(spark, "topic"))
    run.for_each_batch(
        run.messages(archived_topic(spark, warehouse, "text_messages")), topic.publish
    )
    return topic.read().select("payload")


def keyed_upsert_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the archive's daily winners into a copy of the stored winners, skipping rows with a null `bike_id` key."""
    table = copy_winners_table(spark, warehouse)
    table.upsert(
        daily_winners(read_table(spark, warehouse, "trips")).filter(
            all_not_null("bike_id")
        )
    )
    return table.read().select(*WINNER_COLUMNS)


def document_append_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append the trips to a collection as JSON documents."""
    collection = json_collection(spark, scratch_path(spark, "collection"), TRIP_SCHEMA)
    collection.append(read_table(spark, warehouse, "trips"))
    return collection.read()


def index_overwrite_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Index the stored winners, then overwrite the index with the archive's daily winners."""
    index = winners_index(spark, scratch_path(spark, "index"))
    index.overwrite(read_table(spark, warehouse, "stored_winners"))
    index.overwrite(daily_winners(read_table(spark, warehouse, "trips")))
    return index.read()


def console_sink(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the winner messages to the console as text and return every row passed to the sink."""
    run = create_replay_run(spark)
    messages = run.messages(archived_topic(spark, warehouse, "winner_messages"))
    output_df = messages.select(
        *MESSAGE_POSITION, payload_text("payload").alias("payload_text")
    )
    transcript = AppendTable(spark, scratch_path(spark, "transcript"), output_df.schema)
    run.for_each_batch(output_df, console_writer(transcript=transcript.append))
    return transcript.read()
