"""Serving stores for the daily winners."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from spokeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    WINNER_SCHEMA,
    WINNER_KEY,
    select_fields,
    with_fields,
)
from spokeline.sources.batches import AppendTable
from spokeline.sources.index import FileIndex
from spokeline.sources.keyed import KeyedTable

# Each row is versioned by its source message, so replaying an older message can't overwrite a newer row.
STORED_WINNER_SCHEMA = StructType(
    [*WINNER_SCHEMA, *select_fields(MESSAGE_SCHEMA, *MESSAGE_ORDER)]
)

REJECTED_MESSAGE_SCHEMA = with_fields(MESSAGE_SCHEMA, reason=StringType())


def winners_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the winners table, keyed by (max_date, bike_id)."""
    return KeyedTable(
        spark, path, STORED_WINNER_SCHEMA, WINNER_KEY, version=MESSAGE_ORDER
    )


def winners_index(spark: SparkSession, path: str) -> FileIndex:
    """Return the search index of winner documents."""
    return FileIndex(spark, path, WINNER_SCHEMA, WINNER_KEY)


def rejects_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the dead-letter table, which stores rejected messages unmodified, with a reason, for repair and replay."""
    return AppendTable(spark, path, REJECTED_MESSAGE_SCHEMA)
