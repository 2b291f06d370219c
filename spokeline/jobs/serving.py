"""Batch serving jobs that publish daily winners and maintain the keyed table and search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import all_null, all_not_null
from spokeline.operators.joins import lookup_join
from spokeline.operators.leaders import daily_winners
from spokeline.operators.records import encode_messages
from spokeline.operators.winner_messages import accepted, revisions, screen_winners
from spokeline.schemas import TRIP_SCHEMA, WINNER_COLUMNS, WINNER_KEY
from spokeline.session import materialize
from spokeline.sources.files import read_parquet, replace_parquet
from spokeline.sources.index import SearchIndex
from spokeline.sources.keyed import KeyedStore, KeyedTable
from spokeline.sources.topics import Topic


def publish_winners(spark: SparkSession, archive_path: str, topic: Topic) -> None:
    """Publish each day's most ridden bikes from the Parquet archive, one JSON message per winner."""
    topic.publish(
        encode_messages(daily_winners(read_parquet(spark, archive_path, TRIP_SCHEMA)))
    )


def export_to_index(table: KeyedStore, index: SearchIndex) -> None:
    """Overwrite the index with a snapshot of the table."""
    index.overwrite(table.read())


def index_changes(table_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the minimal create, update and delete actions, by key, that sync the winners index with the table."""
    source_df = table_df.select(
        *WINNER_KEY,
        F.col("max_duration").alias("new_duration"),
        F.lit(True).alias("wanted"),
    )
    target_df = index_df.select(
        *WINNER_KEY,
        F.col("max_duration").alias("old_duration"),
        F.lit(True).alias("held"),
    )
    action = (
        F.when(all_null("held"), "create")
        .when(all_null("wanted"), "delete")
        .when(~F.col("old_duration").eqNullSafe(F.col("new_duration")), "update")
    )
    joined_df = source_df.join(target_df, list(WINNER_KEY), "full")
    return joined_df.select(
        *WINNER_KEY, action.alias("action"), "old_duration", "new_duration"
    ).filter(all_not_null("action"))


def sync_index(table: KeyedStore, index: SearchIndex) -> DataFrame:
    """Sync the index with the table, writing only changed documents, and return the applied `index_changes`."""
    changes_df = materialize(index_changes(table.read(), index.read()), "index-changes")
    documents_df = changes_df.withColumnRenamed("new_duration", "max_duration")
    is_delete = F.col("action") == "delete"
    if not changes_df.isEmpty():
        index.apply(
            *(
                documents_df.filter(condition).select(*WINNER_COLUMNS)
                for condition in (~is_delete, is_delete)
            )
        )
    return changes_df


def find_stale_winners(winners_df: DataFrame) -> DataFrame:
    """Return rows whose duration is below the maximum for their day. Null ranks below any non-null duration."""
    daily_max_df = winners_df.groupBy("max_date").agg(
        F.max("max_duration").alias("best")
    )
    return (
        lookup_join(winners_df, daily_max_df, ["max_date"])
        .filter(~F.col("max_duration").eqNullSafe(F.col("best")))
        .drop("best")
    )


def purge_winners(table: KeyedTable) -> None:
    """Delete stale winners left behind by upserts."""
    table.delete(find_stale_winners(table.read()))


def write_history(topic: Topic, history_path: str) -> None:
    """Write every revision of each published winner with its validity period."""
    replace_parquet(revisions(accepted(screen_winners(topic.read()))), history_path)
