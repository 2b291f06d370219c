"""Stream the winners topic into the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeline.operators.days import distinct_days, is_in_days
from spokeline.operators.records import decode_messages
from spokeline.operators.winner_messages import (
    accepted,
    latest_publications,
    rejected,
    screen_winners,
)
from spokeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_POSITION,
    WINNER_MESSAGE_SCHEMA,
    select_fields,
)
from spokeline.session import cached
from spokeline.sources.batches import AppendTable, BatchId
from spokeline.sources.keyed import KeyedStore, KeyedTable
from spokeline.sources.topics import Topic
from spokeline.streaming.runs import BatchWriter, StreamRun


def _consume(
    topic: Topic, write_accepted: BatchWriter, rejects: AppendTable, run: StreamRun
) -> bool:
    def write_batch(validated: DataFrame, batch_id: BatchId) -> None:
        with cached(validated):
            write_accepted(accepted(validated), batch_id)
            rejects.append(rejected(validated), batch_id)

    return run.for_each_batch(screen_winners(run.messages(topic)), write_batch)


def upsert_winners(
    topic: Topic, table: KeyedStore, rejects: AppendTable, run: StreamRun
) -> bool:
    """Upsert the latest winner message for each (max_date, bike_id). A day's earlier winners are retained."""
    return _consume(topic, table.upsert, rejects, run)


def replace_winners(
    topic: Topic, table: KeyedTable, rejects: AppendTable, run: StreamRun
) -> bool:
    """Replace each affected day's winners with its latest publication, leaving other days unchanged.

    The latest publication is selected from both the stored rows and the batch, so a publication may span
    batches and replaying an old one has no effect.
    """

    def replace_affected_days(new_winners: DataFrame, batch_id: BatchId) -> None:
        stored_winners = table.read(
            is_in_days("max_date", distinct_days(new_winners, "max_date"))
        )
        table.replace(
            stored_winners,
            latest_publications(stored_winners.unionByName(new_winners)),
            batch_id,
        )

    return _consume(topic, replace_affected_days, rejects, run)


def collect_dead_letters(topic: Topic, rejects: AppendTable, run: StreamRun) -> bool:
    """Append invalid winner messages to `rejects` with their rejection reason and raw payload."""
    return run.for_each_batch(
        rejected(screen_winners(run.messages(topic))), rejects.append
    )


def winner_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of decoded winner messages with their partition and offset."""
    return AppendTable(
        spark,
        path,
        StructType(
            [*select_fields(MESSAGE_SCHEMA, *MESSAGE_POSITION), *WINNER_MESSAGE_SCHEMA]
        ),
    )


def log_winners(topic: Topic, log: AppendTable, run: StreamRun) -> bool:
    """Append every message from the run's starting offsets to `winner_log`, without validation or deduplication."""
    return run.for_each_batch(
        decode_messages(run.messages(topic), WINNER_MESSAGE_SCHEMA), log.append
    )
