"""Access to the warehouse, a folder that stores each of the service's tables as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.schemas import LINE_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA, WINNER_SCHEMA
from spokeline.session import scratch_path
from spokeline.sources.drops import LineArchive
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.topics import FileTopic
from spokeline.sources.winners import winners_table

TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_lines": LINE_SCHEMA,
    "trip_messages": MESSAGE_SCHEMA,
    "winner_messages": MESSAGE_SCHEMA,
    "text_messages": MESSAGE_SCHEMA,
    "stored_winners": WINNER_SCHEMA,
}


def table_path(warehouse: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{warehouse}/{table_name}.parquet"


def read_table(spark: SparkSession, warehouse: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if the table is not in `TABLE_SCHEMAS`."""
    return spark.read.load(
        table_path(warehouse, table_name), "parquet", TABLE_SCHEMAS.get(table_name)
    )


def archived_topic(
    spark: SparkSession, warehouse: str, table_name: str, tasks: int | None = None
) -> FileTopic:
    """Return a message table as a replayable topic, optionally repartitioning each batch into `tasks` partitions."""
    return FileTopic(spark, table_path(warehouse, table_name), tasks=tasks)


def archived_lines(spark: SparkSession, warehouse: str) -> LineArchive:
    """Return the archive of raw lines from all delivered trip files."""
    return LineArchive(spark, table_path(warehouse, "trip_lines"))


def copy_winners_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Copy the stored winners to the shared scratch folder, for jobs that modify the table."""
    table = winners_table(spark, scratch_path(spark, "winners"))
    table.overwrite(read_table(spark, warehouse, "stored_winners"))
    return table
