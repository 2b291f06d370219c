"""Reconciliation of the nightly files against the live topic, to find trips that were never reported live."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import all_null, all_not_null
from spokeline.functions.times import shift_timestamp, utc_day
from spokeline.operators.intervals import count_nearby
from spokeline.operators.joins import lookup_join
from spokeline.operators.lines import parse_csv_lines
from spokeline.schemas import LINE_POSITION, TRIP_SCHEMA, select_fields
from spokeline.session import cached
from spokeline.sources.batches import BatchId
from spokeline.sources.drops import LineSource
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.topics import Topic
from spokeline.streaming.runs import StreamRun

# A live message matches a trip from a file if it was sent within this window around the file's arrival time.
SENT_BEFORE_FILE = timedelta(hours=48)
SENT_AFTER_FILE = timedelta(hours=24)

_FILE_TRIP_COLUMNS = (*LINE_POSITION, "id", "arrived_at")


def matches_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of file trips and their live message counts, partitioned by file arrival date."""
    schema = (
        "file_name string, line_no bigint, id string, matches bigint, first_sent_at timestamp, "
        "arrived_at timestamp, day date"
    )
    return KeyedTable(spark, path, schema, [*LINE_POSITION, "day"], partition_by="day")


def current_matches(matches: KeyedTable) -> DataFrame:
    """Return one row per file trip in `matches_table`. Trips with no matches have not been reported live."""
    return matches.read().drop("arrived_at", "day")


def _match_window_filter(batch_df: DataFrame) -> Column:
    """Build a `day` partition filter covering the lines this batch can match and the messages those lines can match."""
    event_time = F.coalesce("arrived_at", "sent_at")
    window_size = SENT_BEFORE_FILE + SENT_AFTER_FILE
    bounds = (
        F.unix_date(utc_day(shift_timestamp(F.min(event_time), -window_size))),
        F.unix_date(utc_day(shift_timestamp(F.max(event_time), window_size))),
    )
    return F.col("day").between(
        *(F.date_from_unix_date(F.lit(day)) for day in batch_df.agg(*bounds).first())
    )


def match_deliveries(
    files: LineSource, topic: Topic, matches: KeyedTable, run: StreamRun
) -> bool:
    """Update `matches_table` as files and messages arrive, in any order and at any rate.

    Each file trip is written immediately and recounted when a message with its id arrives. Unlike a stream-stream
    outer join, this does not wait for a watermark, and heavily duplicated ids do not cause a join explosion.
    """
    message_counts = KeyedTable(
        matches.spark,
        f"{run.checkpoint}/live-reports",
        "id string, instant timestamp, day date, events bigint",
        ["id", "instant", "day"],
        counters=["events"],
        partition_by="day",
    )

    def reconcile_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            partition_filter = _match_window_filter(batch_df)
            new_messages = batch_df.filter(all_not_null("sent_at")).select(
                "id", F.col("sent_at").alias("instant")
            )
            message_counts.upsert(
                new_messages.withColumns(
                    {"day": utc_day("instant"), "events": F.lit(1)}
                ),
                batch,
            )

            lines = files.batch_lines(
                batch_df.filter(all_null("sent_at")).drop("id", "sent_at")
            )
            file_trips = (
                parse_csv_lines(lines, select_fields(TRIP_SCHEMA, "id"))
                .filter(all_not_null("id"))
                .select(*_FILE_TRIP_COLUMNS)
            )
            affected_trips = lookup_join(
                matches.read(partition_filter),
                new_messages.select("id").distinct(),
                ["id"],
                "left_semi",
            )
            with cached(
                file_trips.unionByName(affected_trips.select(*_FILE_TRIP_COLUMNS))
            ) as trips_to_match:
                candidate_messages = message_counts.read(partition_filter)
                match_counts = count_nearby(
                    trips_to_match,
                    candidate_messages,
                    "id",
                    "arrived_at",
                    SENT_BEFORE_FILE,
                    SENT_AFTER_FILE,
                )
                derived_columns = {
                    "first_sent_at": F.col("first_match"),
                    "day": utc_day("arrived_at"),
                }
                matches.upsert(match_counts.withColumns(derived_columns), batch)

    messages = run.trips(topic, "id").filter(all_not_null("id")).select("id", "sent_at")
    lines = files.stream(run.bytes_per_batch(matches.spark))
    return run.for_each_batch(
        lines.unionByName(messages, allowMissingColumns=True), reconcile_batch
    )
