"""Standalone queries that each run one basic operator against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.payloads import payload_text
from spokeline.operators import leaders, lines, records
from spokeline.schemas import MESSAGE_POSITION, WINNER_COLUMNS, WINNER_MESSAGE_SCHEMA
from spokeline.session import materialize
from spokeline.sources.warehouse import read_table


def daily_top_bikes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each day's most ridden bikes in the trip archive, keeping ties."""
    return leaders.daily_winners(read_table(spark, warehouse, "trips"))


def daily_max_total(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each day's maximum total ride time for a single bike, in seconds."""
    return leaders.daily_max_total(
        leaders.daily_ride_totals(read_table(spark, warehouse, "trips"))
    )


def join_to_group_max(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the totals equal to their day's maximum. They are materialized so both join sides see identical sums."""
    totals = materialize(
        leaders.daily_ride_totals(read_table(spark, warehouse, "trips")), "totals"
    )
    return leaders.join_to_group_max(totals, leaders.daily_max_total(totals))


def drop_header_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the raw trip lines, excluding any that equal the first line."""
    return lines.drop_header_lines(read_table(spark, warehouse, "trip_lines"))


def project_rename(spark: SparkSession, warehouse: str) -> DataFrame:
    """Project trips to short dashboard column names, with the duration in minutes."""
    columns = {
        "trip": "id",
        "bike": "bike_id",
        "origin": "start_station_id",
        "minutes": F.col("duration") / 60,
    }
    return records.project(read_table(spark, warehouse, "trips"), columns)


def flatten_struct(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each bike's latest docking in the archive, aggregated as a struct and flattened into columns."""
    dockings = read_table(spark, warehouse, "trips").filter(
        all_not_null("bike_id", "end_date", "end_station_id")
    )
    latest = dockings.groupBy("bike_id").agg(
        F.max(F.struct("end_date", "end_station_id")).alias("docking")
    )
    return records.flatten_struct(latest, "docking")


def json_encode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Serialize the stored winners as JSON payloads."""
    payloads = records.encode_messages(read_table(spark, warehouse, "stored_winners"))
    return payloads.select(payload_text("payload").alias("payload"))


def json_decode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deserialize every winner message into typed columns."""
    decoded = records.decode_messages(
        read_table(spark, warehouse, "winner_messages"), WINNER_MESSAGE_SCHEMA
    )
    return decoded.select(*MESSAGE_POSITION, *WINNER_COLUMNS)
