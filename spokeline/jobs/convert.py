"""Convert trips between CSV files, the Parquet archive and the trip topic."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from spokeline.functions.times import DAY, day_start, utc_day
from spokeline.operators.records import encode_messages
from spokeline.schemas import TRIP_SCHEMA, with_fields
from spokeline.sources.files import (
    SchemaDifference,
    read_csv,
    read_parquet,
    replace_parquet,
    require_no_conflict,
    find_schema_differences,
    read_parquet_parts,
    write_csv,
    write_parquet,
)
from spokeline.sources.topics import Topic

log = logging.getLogger(__name__)

ROWS_PER_FILE = 10_000_000

DATED_TRIP_SCHEMA = with_fields(TRIP_SCHEMA, trip_date=DateType())


def convert_csv_to_parquet(
    spark: SparkSession, source_path: str, target_path: str, files: int | None = None
) -> None:
    """Convert incoming CSV files to a new, typed Parquet table. Fails without changes if `target_path` exists."""
    write_parquet(read_csv(spark, source_path, TRIP_SCHEMA), target_path, files)


def export_csv(
    spark: SparkSession, archive_path: str, target_path: str, files: int | None = None
) -> None:
    """Export the archive in the incoming CSV format, overwriting any previous export."""
    write_csv(read_parquet(spark, archive_path, TRIP_SCHEMA), target_path, files)


def publish_archive(spark: SparkSession, archive_path: str, topic: Topic) -> None:
    """Backfill the trip topic with one JSON message per archived trip."""
    topic.publish(encode_messages(read_parquet(spark, archive_path, TRIP_SCHEMA)))


def partition_by_day(
    spark: SparkSession,
    archive_path: str,
    target_path: str,
    rows_per_file: int = ROWS_PER_FILE,
    days: Sequence[date] | None = None,
) -> None:
    """Write the archive partitioned by UTC start date. Trips with a null start date share one partition.

    If `days` is given, only those partitions are overwritten. Rebalancing writes a small partition as one
    file and splits a large one across tasks.
    """
    trips_df = read_parquet(spark, archive_path, TRIP_SCHEMA).withColumn(
        "trip_date", utc_day("start_date")
    )
    selected_df = (
        trips_df if days is None else trips_df.filter(_build_start_day_filter(days))
    )
    writer = selected_df.hint("rebalance", "trip_date").write.options(
        maxRecordsPerFile=rows_per_file,
        partitionOverwriteMode="static" if days is None else "dynamic",
    )
    writer.parquet(target_path, mode="overwrite", partitionBy="trip_date")
    if days:
        # Dynamic partition overwrite skips requested days that no longer have trips, so clear them explicitly.
        for day in set(days) - set(
            selected_df.agg(F.collect_set("trip_date")).first()[0]
        ):
            replace_parquet(
                trips_df.drop("trip_date").limit(0), f"{target_path}/trip_date={day}"
            )


def _build_start_day_filter(days: Sequence[date]) -> Column:
    """Build a filter for `days`. The `start_date` range is logically redundant, but enables row group skipping."""
    if not days:
        return F.lit(False)
    lower_bound = day_start(F.lit(min(days)))
    upper_bound = day_start(F.lit(max(days) + DAY))
    return F.col("start_date").between(lower_bound, upper_bound) & F.col(
        "trip_date"
    ).isin(*days)


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `partition_by_day`. Filtering on `trip_date` enables partition pruning."""
    return spark.read.schema(DATED_TRIP_SCHEMA).parquet(path)


def unify_archives(
    spark: SparkSession,
    archive_paths: Sequence[str],
    target_path: str,
    strict: bool = False,
) -> dict[str, list[SchemaDifference]]:
    """Union archives with schema drift into one table with the trip schema; return each one's schema differences.

    `stored_as` records whether a row's source file stored bike_id as "text" or "integer". Values that can't be
    cast become null. In strict mode, any type conflict fails the job before it writes.
    """
    parts = {path: read_parquet_parts(spark, path) for path in archive_paths}
    differences_by_path = {
        path: find_schema_differences(parts[path], TRIP_SCHEMA)
        for path in archive_paths
    }
    for path, differences in differences_by_path.items():
        for difference in differences:
            log.info("%s: %s", path, difference)
        if strict:
            require_no_conflict(path, differences)
    converted_dfs = (
        _to_trip_schema(part_df) for path in archive_paths for part_df in parts[path]
    )
    write_parquet(reduce(DataFrame.unionByName, converted_dfs), target_path)
    return differences_by_path


def _to_trip_schema(df: DataFrame) -> DataFrame:
    source_types = {field.name: field.dataType for field in df.schema}
    columns = (
        (F.col(field.name) if field.name in source_types else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in TRIP_SCHEMA
    )
    stored_as = (
        "text" if isinstance(source_types.get("bike_id"), StringType) else "integer"
    )
    return df.select(*columns, F.lit(stored_as).alias("stored_as"))
