"""Upsert incoming files into the trip ledger by id and incrementally refresh the daily winners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from spokeline.functions import all_null, all_not_null
from spokeline.functions.times import utc_day
from spokeline.operators.days import distinct_days, is_in_days
from spokeline.operators.joins import lookup_join, bloom_filter_condition
from spokeline.operators.leaders import daily_winners
from spokeline.operators.lines import parse_csv_lines
from spokeline.schemas import (
    LINE_POSITION,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    WINNER_SCHEMA,
    WINNER_KEY,
    with_fields,
)
from spokeline.session import cached, materialize_and_measure
from spokeline.sources.batches import BatchId
from spokeline.sources.drops import LineSource
from spokeline.sources.files import read_parquet
from spokeline.sources.keyed import KeyedTable
from spokeline.streaming.runs import MicroBatchState, StreamRun

_ARRIVAL_ORDER = ("arrived_at", "source_file", "line_no")
_LEDGER_SCHEMA = with_fields(
    TRIP_SCHEMA,
    arrived_at=TimestampType(),
    source_file=StringType(),
    line_no=LongType(),
    trip_date=DateType(),
)


def get_ledger_table(spark: SparkSession, path: str, by_day: bool = True) -> KeyedTable:
    """Return the ledger, an updatable copy of the archive where the latest record replaces all rows with its id.

    Archived rows without amendments are preserved, including duplicates and null ids. Partitioning with
    `by_day` costs a one-time shuffle, but lets a refresh read only the partitions it recomputes.
    """
    partition_column = "trip_date" if by_day else None
    return KeyedTable(
        spark,
        path,
        _LEDGER_SCHEMA,
        ["id"],
        version=_ARRIVAL_ORDER,
        partition_by=partition_column,
    )


def get_ledger_winners_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores a ledger's daily winners."""
    return KeyedTable(spark, path, WINNER_SCHEMA, WINNER_KEY)


def get_quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected lines, keyed by file and line number so that reprocessing adds no duplicates."""
    return KeyedTable(
        spark,
        path,
        "file_name string, line_no bigint, line_text string, fault string",
        LINE_POSITION,
    )


def open_ledger(
    archive_path: str, ledger: KeyedTable, winners: KeyedTable | None = None
) -> None:
    """Initialize `ledger` from the Parquet archive and, if given, `winners` with its daily winners."""
    trips_df = read_parquet(ledger.spark, archive_path, TRIP_SCHEMA)
    ledger.overwrite(trips_df.withColumn("trip_date", utc_day("start_date")))
    if winners is not None:
        winners.overwrite(daily_winners(trips_df))


def read_ledger_trips(ledger: KeyedTable) -> DataFrame:
    """Read the ledger's trips with their `source_file`, which is null for rows from the archive."""
    return ledger.read().select(*TRIP_COLUMNS, "source_file")


def _get_rejection_reason() -> Column:
    return F.when(all_null("id"), "no_id").when(all_null("start_date"), "no_start")


def _extract_amendments(parsed_df: DataFrame) -> DataFrame:
    valid_df = parsed_df.filter(_get_rejection_reason().isNull()).withColumnRenamed(
        "file_name", "source_file"
    )
    return valid_df.withColumn("trip_date", utc_day("start_date")).select(
        *_LEDGER_SCHEMA.names
    )


def merge_files(source: LineSource, ledger: KeyedTable, quarantine: KeyedTable) -> None:
    """Upsert incoming files into the ledger. Lines missing an id or start date are written to `quarantine`.

    Only the new lines are written, in a single upsert. Merging is idempotent and order-independent.
    """
    with cached(parse_csv_lines(source.lines(), TRIP_SCHEMA)) as parsed_df:
        quarantine.upsert(
            parsed_df.withColumn("fault", _get_rejection_reason()).filter(
                all_not_null("fault")
            )
        )
        ledger.upsert(_extract_amendments(parsed_df))


def find_affected_days(ledger: KeyedTable, updates_df: DataFrame) -> DataFrame:
    """Return the distinct dates of the incoming trips and of the existing trips they replace.

    The ledger's ids are scanned and prefiltered with a Bloom filter built from the incoming ids.
    """
    ids_df, metrics = materialize_and_measure(updates_df.select("id").distinct(), "ids")
    candidates_df = ledger.distinct(
        "trip_date", key_filter=bloom_filter_condition(ids_df, metrics["rows"])
    )
    # Avoid a semi-join: Catalyst would push it below the distinct, which must run first to deduplicate skewed ids.
    return (
        updates_df.select("trip_date")
        .union(lookup_join(candidates_df, ids_df, ["id"]).select("trip_date"))
        .distinct()
    )


def read_trips_for_days(ledger: KeyedTable, days: list[int]) -> DataFrame:
    """Read the ledger's trips for `days`, merging amendments only for ids that have a version on one of those days."""
    day_filter = is_in_days("trip_date", days)
    ids_df, metrics = materialize_and_measure(ledger.stored_keys(day_filter), "ids")
    return ledger.read(bloom_filter_condition(ids_df, metrics["rows"])).filter(
        day_filter
    )


def refresh_winners(
    source: LineSource, ledger: KeyedTable, winners: KeyedTable, run: StreamRun
) -> bool:
    """Merge unprocessed files into the ledger and recompute winners only for the affected days."""
    affected_days_state = MicroBatchState(
        ledger.spark, f"{run.checkpoint}/touched-days", "trip_date date"
    )

    def process_batch(files_df: DataFrame, batch_id: BatchId) -> None:
        # Save the affected days first: after the upsert, the ledger no longer shows the dates of replaced trips.
        if not ledger.holds(batch_id):
            with cached(
                _extract_amendments(
                    parse_csv_lines(source.batch_lines(files_df), TRIP_SCHEMA)
                )
            ) as updates_df:
                affected_days_state.save(
                    find_affected_days(ledger, updates_df), batch_id
                )
                ledger.upsert(updates_df, batch_id)
        days = distinct_days(affected_days_state.after(batch_id), "trip_date")
        recomputed_df = daily_winners(read_trips_for_days(ledger, days))
        winners.replace(
            winners.read(is_in_days("max_date", days)), recomputed_df, batch_id
        )

    return run.for_each_batch(
        source.stream(run.bytes_per_batch(ledger.spark)), process_batch
    )
