"""Daily top-bike reports from incoming files: with ties (DataFrame API or SQL), or validated with one winner per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokeline.functions import all_null, all_not_null
from spokeline.functions.text import join_fields, split_fields
from spokeline.operators.leaders import (
    daily_sole_winners,
    daily_winners,
    daily_winners_by_sql,
)
from spokeline.operators.lines import check_trip_lines, require_valid_lines
from spokeline.schemas import (
    LINE_POSITION,
    TEXT_BIKE_TRIP_SCHEMA,
    WINNER_SCHEMA,
    WINNER_COLUMNS,
    with_fields,
)
from spokeline.sources import filesystem
from spokeline.sources.drops import LineSource
from spokeline.sources.files import (
    read_csv,
    read_text,
    replace_parquet,
    write_csv,
    write_text,
)

REPORT_FILES = 10

TRIP_SCHEMA_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString().upper()}"
    for field in TEXT_BIKE_TRIP_SCHEMA
)


def write_report(
    spark: SparkSession, source: str, report: str, files: int = REPORT_FILES
) -> None:
    """Write each day's most ridden bikes, including ties, as CSV. Overwrites any existing report."""
    write_csv(
        daily_winners(read_csv(spark, source, TEXT_BIKE_TRIP_SCHEMA)), report, files
    )


def register_trips_view(
    spark: SparkSession, source: str, view_name: str, schema_ddl: str = TRIP_SCHEMA_DDL
) -> None:
    """Register CSV files as a temporary view with the given DDL schema."""
    read_csv(spark, source, schema_ddl).createOrReplaceTempView(view_name)


def write_sql_report(
    spark: SparkSession, source: str, report: str, view: str = "dropped_trips"
) -> None:
    """Write the same report as `write_report` using Spark SQL. The view remains registered for further queries."""
    register_trips_view(spark, source, view)
    write_csv(daily_winners_by_sql(spark, view), report)


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """Read a CSV report of daily winners."""
    return read_csv(spark, report, with_fields(WINNER_SCHEMA, bike_id=StringType()))


def write_sole_winners(
    spark: SparkSession, source: LineSource, report: str, quarantine: str | None = None
) -> None:
    """Write exactly one most ridden bike per day as `date,bike,seconds` lines.

    If `quarantine` is set, invalid lines are written there with their file name, line number and rejection reason.
    Otherwise any invalid line fails the job before it writes. Always fails without changes if `report` exists.
    """
    filesystem.require_path_absent(spark, report)

    def validate_lines(lines_df: DataFrame) -> DataFrame:
        validated_df = check_trip_lines(
            lines_df.withColumn("is_header", F.col("line_text") == source.first_line())
        )
        invalid_text = F.when(all_not_null("fault"), F.col("line_text"))
        return validated_df.withColumn("line_text", invalid_text).drop(
            "field_count", "end_date"
        )

    validated_df = source.lines(validate_lines).filter("NOT is_header")
    if quarantine is None:
        require_valid_lines(validated_df)
    else:
        replace_parquet(
            validated_df.filter(all_not_null("fault")).select(
                *LINE_POSITION, "line_text", "fault"
            ),
            quarantine,
        )
    winners_df = daily_sole_winners(validated_df.filter(all_null("fault")))
    write_text(winners_df.select(join_fields(*WINNER_COLUMNS)), report)


def read_sole_winners(spark: SparkSession, report: str) -> DataFrame:
    """Read a report written by `write_sole_winners`, returning the parsed fields and the raw `line`."""
    fields = split_fields("line")
    return read_text(spark, report).select(
        fields[0].cast("date").alias("max_date"),
        fields[1].alias("bike_id"),
        fields[2].cast("bigint").alias("max_duration"),
        "line",
    )
