"""Streaming daily totals per bike, used to track current winners and alert when a stored record is broken.

Trips are counted however late they arrive, so the totals can't expire. They are kept in a table partitioned
by day rather than in the state store, and each batch reads only the partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokeline.functions import all_not_null
from spokeline.functions.times import utc_day
from spokeline.operators.days import distinct_days, is_in_days
from spokeline.operators.joins import lookup_join
from spokeline.operators.leaders import (
    as_winners,
    daily_ride_totals,
    top_rows_per_group,
)
from spokeline.operators.records import decode_messages
from spokeline.operators.running import (
    with_range_buckets,
    with_running_aggregates,
    total,
)
from spokeline.schemas import (
    MESSAGE_ORDER,
    TEXT_BIKE_TRIP_SCHEMA,
    WINNER_SCHEMA,
    WINNER_KEY,
    select_fields,
    with_fields,
)
from spokeline.session import cached, materialize
from spokeline.sources.batches import AppendTable, BatchId
from spokeline.sources.keyed import KeyedStore, KeyedTable
from spokeline.sources.topics import Topic
from spokeline.streaming.ordering import for_each_in_order
from spokeline.streaming.runs import StreamRun

_RIDE_FIELDS = ("start_date", "bike_id", "duration")
_BIKE_DAY_KEY = ("trip_date", "bike_id")


def live_winners_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each day's current top bikes."""
    return KeyedTable(
        spark, path, with_fields(WINNER_SCHEMA, bike_id=StringType()), WINNER_KEY
    )


def track_daily_winners(topic: Topic, winners: KeyedTable, run: StreamRun) -> bool:
    """Update `live_winners_table` after every micro-batch to match the batch result over all trips so far."""
    totals = KeyedTable(
        winners.spark,
        f"{run.checkpoint}/daily-totals",
        "day date, bike_id string, total double",
        ["day", "bike_id"],
        counters=["total"],
        partition_by="day",
    )

    def process_batch(trips: DataFrame, batch_id: BatchId) -> None:
        with cached(daily_ride_totals(trips)) as batch_totals:
            days = distinct_days(batch_totals, "day")
            totals.upsert(batch_totals, batch_id)
        top_bikes = top_rows_per_group(
            totals.read(is_in_days("day", days)), ["day"], "total"
        )
        winners.replace(
            winners.read(is_in_days("max_date", days)), as_winners(top_bikes), batch_id
        )

    return run.for_each_batch(
        run.trips(topic, *_RIDE_FIELDS).select(*_RIDE_FIELDS), process_batch
    )


def alerts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of alerts raised when a bike exceeds a day's stored record."""
    schema = "trip_date date, bike_id string, alerted_at timestamp, running_total double, stored_record int"
    return AppendTable(spark, path, schema)


def _daily_max_durations(stored_winners: DataFrame) -> DataFrame:
    valid_winners = stored_winners.filter(all_not_null("max_duration"))
    return valid_winners.groupBy(F.col("max_date").alias("trip_date")).agg(
        F.max("max_duration").alias("stored_record")
    )


def _compute_totals_and_alerts(
    rides: DataFrame, previous_totals: DataFrame, daily_max: DataFrame
) -> DataFrame:
    """Return the batch's `total` duration and first `alert`, if any, for each day and bike.

    Previous totals use a sort-merge join, since a broadcast would collect them on the driver for every batch.
    Like the batch size, the sample size for range bucketing scales with the number of cores.
    """
    num_cores = rides.sparkSession.sparkContext.defaultParallelism
    bucketed = with_range_buckets(rides, _BIKE_DAY_KEY, MESSAGE_ORDER, num_cores).hint(
        "merge"
    )
    cumulative = with_running_aggregates(
        bucketed,
        _BIKE_DAY_KEY,
        MESSAGE_ORDER,
        F.col("_range"),
        through={"in_batch": total("duration")},
    )
    joined = lookup_join(
        lookup_join(cumulative, previous_totals.hint("merge"), _BIKE_DAY_KEY, "left"),
        daily_max,
        ["trip_date"],
        "left",
    )
    running_total = F.coalesce("total", F.lit(0.0)) + F.col("in_batch")
    should_alert = (running_total > F.col("stored_record")) & (
        F.coalesce("alerts", F.lit(0)) == 0
    )
    first_alert = F.min(
        F.when(
            should_alert,
            F.struct(
                *MESSAGE_ORDER, running_total.alias("running_total"), "stored_record"
            ),
        )
    )
    return joined.groupBy(*_BIKE_DAY_KEY).agg(
        F.sum("duration").alias("total"), first_alert.alias("alert")
    )


def alert_on_records(
    topic: Topic, stored_winners: KeyedStore, alerts: AppendTable, run: StreamRun
) -> bool:
    """Append an alert for the first message that takes a bike's daily total above the day's stored record.

    Alerts are never duplicated or retracted. Messages are processed in send order, regardless of read order.
    """
    totals = KeyedTable(
        alerts.spark,
        f"{run.checkpoint}/daily-totals",
        "trip_date date, bike_id string, total double, alerts bigint",
        _BIKE_DAY_KEY,
        counters=["total", "alerts"],
        partition_by="trip_date",
    )

    def process_batch(messages: DataFrame, batch_id: BatchId) -> None:
        trips = decode_messages(
            messages, select_fields(TEXT_BIKE_TRIP_SCHEMA, *_RIDE_FIELDS)
        ).filter(all_not_null(*_RIDE_FIELDS))
        rides = trips.select(
            utc_day("start_date").alias("trip_date"),
            "bike_id",
            "duration",
            *MESSAGE_ORDER,
        )
        with cached(rides):
            previous_totals = totals.read(
                is_in_days("trip_date", distinct_days(rides, "trip_date"))
            )
            updates = materialize(
                _compute_totals_and_alerts(
                    rides, previous_totals, _daily_max_durations(stored_winners.read())
                ),
                "progress",
            )
        new_alerts = updates.filter(all_not_null("alert")).select(
            *_BIKE_DAY_KEY, "alert.*"
        )
        # Write alerts first: a retry produces the same alerts as long as the totals don't include this batch.
        alerts.append(new_alerts.withColumnRenamed("sent_at", "alerted_at"), batch_id)
        totals.upsert(
            updates.withColumn("alerts", all_not_null("alert").cast("int")), batch_id
        )

    return for_each_in_order(topic, run, process_batch)
