"""Reconciliation checks between datasets that should match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_null, all_not_null
from spokeline.operators.joins import lookup_join
from spokeline.operators.leaders import daily_winners
from spokeline.schemas import TRIP_COLUMNS, WINNER_KEY
from spokeline.session import materialize


def audit_winners(trips: DataFrame, stored_winners: DataFrame) -> DataFrame:
    """Reconcile the stored winners with those recomputed from the trips, returning one row per key on either side.

    `status` is "match" or "differs" for a key on both sides and "missing" for a computed-only key. A stored-only
    key is "stale" if its day has a computed winner, and "no_trips" otherwise.
    """
    winners = materialize(daily_winners(trips), "winners")
    computed = winners.withColumnRenamed("max_duration", "computed_duration")
    stored = stored_winners.select(
        *WINNER_KEY, F.col("max_duration").alias("stored_duration")
    )
    joined = computed.join(
        stored.withColumn("is_stored", F.lit(True)), list(WINNER_KEY), "full"
    )
    winner_dates = (
        winners.select("max_date").distinct().withColumn("has_winner", F.lit(True))
    )
    status = (
        F.when(all_null("is_stored"), "missing")
        .when(F.col("computed_duration") == F.col("stored_duration"), "match")
        .when(all_not_null("computed_duration"), "differs")
        .when(F.col("has_winner"), "stale")
        .otherwise("no_trips")
    )
    return lookup_join(joined, winner_dates, ["max_date"], "left").select(
        *WINNER_KEY, "computed_duration", "stored_duration", status.alias("status")
    )


def audit_delivery(file_trips: DataFrame, topic_trips: DataFrame) -> DataFrame:
    """Reconcile the trips in the CSV files with those in the topic, returning one row per id.

    `status` is "file_only" or "topic_only" if the id is on one side only, "same" if both sides have the same set
    of distinct trips, and "differs" otherwise.
    """
    in_file = F.col("in_file")
    combined = file_trips.select(*TRIP_COLUMNS, F.lit(True).alias("in_file")).union(
        topic_trips.select(*TRIP_COLUMNS, F.lit(False))
    )
    versions = (
        combined.filter(all_not_null("id"))
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count_if(in_file).alias("filed"), F.count_if(~in_file).alias("sent"))
    )
    status = (
        F.when(F.sum("sent") == 0, "file_only")
        .when(F.sum("filed") == 0, "topic_only")
        .when(F.min(F.least("filed", "sent")) > 0, "same")
        .otherwise("differs")
    )
    return versions.groupBy("id").agg(
        F.sum("filed").alias("file_rows"),
        F.sum("sent").alias("messages"),
        status.alias("status"),
    )
