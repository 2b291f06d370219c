"""Data quality checks as queries over a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators.lines import parse_csv_lines
from spokeline.operators.records import decode_messages
from spokeline.quality.audits import audit_delivery, audit_winners
from spokeline.quality.drift import feed_drift
from spokeline.quality.files import check_lines, build_file_report
from spokeline.quality.json_shapes import discover_fields
from spokeline.quality.repairs import write_repaired
from spokeline.quality.trips import profile, split_by_validity, write_deduplicated
from spokeline.schemas import TEXT_BIKE_TRIP_SCHEMA, TRIP_SCHEMA
from spokeline.session import scratch_path
from spokeline.sources.warehouse import archived_lines, read_table


def dedupe_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate the archive to one row per trip, write the result and read it back."""
    output_path = scratch_path(spark, "unique-trips")
    write_deduplicated(read_table(spark, warehouse, "trips"), output_path)
    return spark.read.parquet(output_path)


def validate_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the union of valid and quarantined trips, with the rules that each trip violates."""
    valid_path = scratch_path(spark, "clean-trips")
    quarantine_path = scratch_path(spark, "quarantine")
    split_by_validity(
        read_table(spark, warehouse, "trips"), valid_path, quarantine_path
    )
    return (
        spark.read.parquet(valid_path)
        .withColumn("faults", F.lit(""))
        .unionByName(spark.read.parquet(quarantine_path))
    )


def profile_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the null count, cardinality, skew and string lengths of every trip column."""
    return profile(read_table(spark, warehouse, "trips"))


def typed_projection(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each raw line's typed values under a strict load, with any error that would fail the load."""
    return check_lines(archived_lines(spark, warehouse))


def csv_file_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a quality report with one row per incoming CSV file."""
    return build_file_report(read_table(spark, warehouse, "trip_lines"))


def audit_stored_winners(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile the keyed table with winners recomputed from the archive."""
    return audit_winners(
        read_table(spark, warehouse, "trips"),
        read_table(spark, warehouse, "stored_winners"),
    )


def audit_topic_delivery(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile the CSV files with the trip topic by trip id."""
    file_trips = parse_csv_lines(
        read_table(spark, warehouse, "trip_lines"), TEXT_BIKE_TRIP_SCHEMA
    )
    topic_trips = decode_messages(
        read_table(spark, warehouse, "trip_messages"), TEXT_BIKE_TRIP_SCHEMA
    )
    return audit_delivery(file_trips, topic_trips)


def json_schema_discovery(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the fields and types in the schemaless topic, and when each was first and last seen."""
    return discover_fields(read_table(spark, warehouse, "text_messages"))


def repair_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """Repair missing timestamps, missing stations and implausible durations, write the result and read it back."""
    output_path = scratch_path(spark, "repaired-trips")
    write_repaired(read_table(spark, warehouse, "trips"), output_path)
    return spark.read.parquet(output_path)


def trip_feed_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure the drift of the incoming files from the archive, per day and feature."""
    feed = parse_csv_lines(read_table(spark, warehouse, "trip_lines"), TRIP_SCHEMA)
    return feed_drift(feed, read_table(spark, warehouse, "trips"))
