"""Streaming jobs that write the trip topic to document collections: all messages, deduplicated, or latest per trip."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from spokeline.functions import all_null, all_not_null
from spokeline.functions.times import to_micros, epoch_period_index, shift_timestamp
from spokeline.operators.joins import bloom_filter_condition
from spokeline.operators.records import decode_messages
from spokeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    TEXT_BIKE_TRIP_SCHEMA,
    TRIP_COLUMNS,
    select_fields,
    with_fields,
)
from spokeline.session import cached
from spokeline.sources.batches import AppendTable, BatchId
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.topics import Topic
from spokeline.streaming.ordering import TimePartitionedLog, for_each_in_order
from spokeline.streaming.runs import BatchWriter, StreamRun

REDELIVERY_HORIZON = timedelta(hours=24)

POSITIONED_TRIP_SCHEMA = StructType(
    [*select_fields(MESSAGE_SCHEMA, *MESSAGE_POSITION), *TEXT_BIKE_TRIP_SCHEMA]
)
_VERSIONED_TRIP_SCHEMA = StructType(
    [*TEXT_BIKE_TRIP_SCHEMA, *select_fields(MESSAGE_SCHEMA, *MESSAGE_ORDER)]
)


def is_undecodable() -> Column:
    """Return a condition that is true when all trip columns of a decoded message are null."""
    return all_null(*TRIP_COLUMNS)


def stream_trip_documents(topic: Topic, run: StreamRun) -> DataFrame:
    """Stream one trip per message, with its partition and offset. Duplicates are kept; undecodable messages yield nulls."""
    return run.trips(topic).select(*POSITIONED_TRIP_SCHEMA.names)


def store_trips(topic: Topic, write: BatchWriter, run: StreamRun) -> bool:
    """Pass each micro-batch of `stream_trip_documents` to `write`, e.g. a collection's `append` or a console writer."""
    return run.for_each_batch(stream_trip_documents(topic, run), write)


def _summarize_deliveries(messages: DataFrame, horizon: timedelta) -> DataFrame:
    """Return the `first` message and the latest `sent_at` per payload and tumbling window of length `horizon`.

    Any later message in the same window is a redelivery, so partial aggregation reduces even a heavily
    duplicated payload to one row per window before the shuffle.
    """
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    return (
        messages.filter(all_not_null("payload"))
        .groupBy(digest, epoch_period_index("sent_at", horizon).alias("period"))
        .agg(
            F.min(F.struct(*MESSAGE_ORDER, "payload")).alias("first"),
            F.max("sent_at").alias("sent_at"),
        )
    )


def _drop_redeliveries(
    delivery_summary: DataFrame, seen_digests: DataFrame, horizon: timedelta
) -> DataFrame:
    preceding_window = (
        Window.partitionBy("digest")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_redelivery = F.col("first.sent_at") <= shift_timestamp(
        F.max("sent_at").over(preceding_window), horizon
    )
    flagged_df = delivery_summary.unionByName(
        seen_digests, allowMissingColumns=True
    ).withColumn("repeats", is_redelivery)
    return flagged_df.filter(
        all_not_null("first") & ~F.col("repeats").eqNullSafe(True)
    ).select("first.*")


def store_trips_once(
    spark: SparkSession,
    topic: Topic,
    write: BatchWriter,
    run: StreamRun,
    horizon: timedelta = REDELIVERY_HORIZON,
) -> bool:
    """Write trips like `store_trips`, but deduplicate redeliveries and drop undecodable messages.

    A redelivery has the same payload as any message, kept or dropped, sent at most `horizon` earlier. Each
    duplicate therefore extends the horizon, unlike with `dropDuplicatesWithinWatermark`. Messages are processed in
    send order, regardless of read order. Each batch logs its payload digests once; earlier digests are scanned while
    they can still match, and shuffled only if they pass a Bloom filter built from the batch's digests.
    """
    digest_log = TimePartitionedLog(
        spark, f"{run.checkpoint}/recent-payloads", "digest binary, sent_at timestamp"
    )

    def deduplicate_and_write(messages: DataFrame, batch: BatchId) -> None:
        if digest_log.holds(batch):
            return
        with cached(_summarize_deliveries(messages, horizon)) as delivery_summary:
            row_count, min_sent_micros = delivery_summary.agg(
                F.count("*"), F.unix_micros(F.min("first.sent_at"))
            ).first()
            if not row_count:
                return
            cutoff_micros = min_sent_micros - to_micros(horizon)
            seen_digests = digest_log.since(cutoff_micros).filter(
                bloom_filter_condition(delivery_summary.select("digest"), row_count)
            )
            trips = decode_messages(
                _drop_redeliveries(delivery_summary, seen_digests, horizon),
                TEXT_BIKE_TRIP_SCHEMA,
            )
            write(trips.filter(~is_undecodable()), batch)
            digest_log.append(delivery_summary, batch)
        digest_log.forget_before(cutoff_micros)

    return for_each_in_order(topic, run, deduplicate_and_write)


def latest_trips_collection(spark: SparkSession, path: str) -> KeyedTable:
    """Return the collection that holds the latest version and the `deliveries` count for each trip id."""
    schema = with_fields(_VERSIONED_TRIP_SCHEMA, deliveries=LongType())
    return KeyedTable(
        spark, path, schema, ["id"], version=MESSAGE_ORDER, counters=["deliveries"]
    )


def upsert_trips(
    topic: Topic, collection: KeyedTable, rejects: AppendTable, run: StreamRun
) -> bool:
    """Upsert trips into `latest_trips_collection`, routing messages without an id to `rejects`.

    The stream is stateless and never reads the collection, so updates may arrive arbitrarily late.
    """

    def upsert_batch(trips: DataFrame, batch: BatchId) -> None:
        with cached(trips):
            collection.upsert(
                trips.filter(all_not_null("id")).withColumn("deliveries", F.lit(1)),
                batch,
            )
            rejects.append(
                trips.filter(all_null("id")).withColumn("reason", F.lit("no_id")), batch
            )

    return run.for_each_batch(run.trips(topic), upsert_batch)


def get_latest_trips(collection: KeyedTable) -> DataFrame:
    """Return the documents in `latest_trips_collection`, each with its last update time."""
    return collection.read().select(
        *TRIP_COLUMNS, F.col("sent_at").alias("updated_at"), "deliveries"
    )
