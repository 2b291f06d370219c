"""Queries that apply individual column functions to tables in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import numbers, payloads, text, times
from spokeline.schemas import (
    LINE_POSITION,
    MESSAGE_POSITION,
    TRIP_COLUMNS,
    WINNER_COLUMNS,
)
from spokeline.sources.warehouse import read_table


def _read_raw_field(spark: SparkSession, warehouse: str, field_name: str) -> DataFrame:
    field = F.get(text.split_fields("line_text"), TRIP_COLUMNS.index(field_name))
    return read_table(spark, warehouse, "trip_lines").select(
        *LINE_POSITION, field.alias("field")
    )


def split_fields(spark: SparkSession, warehouse: str) -> DataFrame:
    """Explode each raw line into its comma-separated fields and their zero-based positions."""
    fields = F.posexplode(text.split_fields("line_text")).alias("field_no", "field")
    return read_table(spark, warehouse, "trip_lines").select(*LINE_POSITION, fields)


def join_fields(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format the stored winners as comma-separated lines."""
    return read_table(spark, warehouse, "stored_winners").select(
        text.join_fields(*WINNER_COLUMNS).alias("line")
    )


def parse_timestamp(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each line's raw `start_date` field and its parsed timestamp."""
    return _read_raw_field(spark, warehouse, "start_date").withColumn(
        "start_date", times.parse_timestamp("field")
    )


def parse_number(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each line's raw `duration` field and its parsed numeric value."""
    return _read_raw_field(spark, warehouse, "duration").withColumn(
        "duration", numbers.parse_number("field")
    )


def timestamp_to_date(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the UTC start and end dates of each trip."""
    date_columns = (
        times.utc_day(f"{prefix}_date").alias(f"{prefix}_day")
        for prefix in ("start", "end")
    )
    return read_table(spark, warehouse, "trips").select("id", *date_columns)


def truncate_to_int(spark: SparkSession, warehouse: str) -> DataFrame:
    """Truncate each trip's duration to whole seconds."""
    whole_seconds = numbers.truncate_to_int("duration").alias("whole_seconds")
    return read_table(spark, warehouse, "trips").select("id", "duration", whole_seconds)


def payload_to_string(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decode each schemaless message as a string, returning null for invalid UTF-8."""
    decoded = payloads.payload_text("payload").alias("payload_text")
    return read_table(spark, warehouse, "text_messages").select(
        *MESSAGE_POSITION, decoded
    )
