"""Manage streaming query lifecycles and time limits, and persist state between micro-batches."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeline.errors import UndrainedStreamError
from spokeline.operators.records import decode_messages
from spokeline.schemas import TEXT_BIKE_TRIP_SCHEMA, Schema, select_fields
from spokeline.session import scratch_path, scratch_scope
from spokeline.sources.batches import BatchId, empty_dataframe
from spokeline.sources.keyed import KeyedStore
from spokeline.sources.topics import Start, Topic

BatchWriter = Callable[[DataFrame, BatchId], None]

# How long a scheduled consumer runs before it stops and reports its topic as undrained.
SCHEDULED_RUN_SECONDS = 60.0

_BATCH_BYTES_PER_CORE = 16 << 20
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a single run of a streaming query.

    A run ends once it has read the input available at its start, or continues indefinitely if `follow` is set. It
    also ends after `time_limit` seconds, though a draining run first completes at least one batch, so repeated
    runs always make progress. An interrupted batch is retried by the next run.

    A backlog is read in batches of about `batch_bytes`, by default a few seconds of work per core, so that the
    time limit can take effect and little work is lost on failure.
    """

    checkpoint: str
    start: Start = Start.EARLIEST
    follow: bool = False
    time_limit: float | None = None
    batch_bytes: int | None = None

    def branch(self, name: str) -> StreamRun:
        """Return a copy of this run with a nested checkpoint, since each stream needs its own."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def bytes_per_batch(self, spark: SparkSession) -> int:
        """Return the target input size of a batch in bytes."""
        return (
            self.batch_bytes
            or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def deadline(self) -> float:
        """Return the monotonic clock deadline for a run that starts now."""
        return time.monotonic() + (
            math.inf if self.time_limit is None else self.time_limit
        )

    def messages(self, topic: Topic) -> DataFrame:
        """Return a stream of the topic's raw messages."""
        return topic.stream(
            self.checkpoint, self.start, self.bytes_per_batch(topic.spark)
        )

    def trips(self, topic: Topic, *fields: str) -> DataFrame:
        """Return the topic's messages decoded as trips. Pass `fields` to decode only those fields."""
        return decode_messages(
            self.messages(topic),
            select_fields(
                TEXT_BIKE_TRIP_SCHEMA, *fields or TEXT_BIKE_TRIP_SCHEMA.names
            ),
        )

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query on this run's checkpoint. Call `finish` to wait for it."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        return (writer if self.follow else writer.trigger(availableNow=True)).start()

    def launch_batches(
        self, stream: DataFrame, batch_writer: BatchWriter
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `batch_writer`. A retried batch keeps the same ID."""
        stream_id: Future[str] = Future()

        def write_batch(rows: DataFrame, batch_number: int) -> None:
            with scratch_scope(stream.sparkSession):
                batch_writer(rows, BatchId(stream_id.result(), batch_number))

        query = self.launch(stream.writeStream.foreachBatch(write_batch))
        stream_id.set_result(str(query.id))
        return query

    def launch_updates(self, aggregate: DataFrame, table: KeyedStore) -> StreamingQuery:
        """Start upserting the rows of a streaming aggregate as they change.

        A retried batch is rewritten rather than skipped: the write is idempotent, and Spark has to evaluate the
        batch to rebuild the aggregation state.
        """
        return self.launch(
            aggregate.writeStream.outputMode("update").foreachBatch(
                lambda rows, _: table.upsert(rows)
            )
        )

    def finish(self, *queries: StreamingQuery) -> bool:
        """Wait for the run to end and return whether the input was drained. If one query fails, all are stopped."""
        deadline = self.deadline()
        try:
            while True:
                active = [
                    query
                    for query in queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                if not active:
                    return True
                if time.monotonic() >= deadline and (
                    self.follow or all(query.lastProgress for query in active)
                ):
                    return False
        finally:
            for query in queries:
                query.stop()

    def for_each_batch(self, stream: DataFrame, batch_writer: BatchWriter) -> bool:
        """Pass each micro-batch and its ID to `batch_writer` until the run ends."""
        return self.finish(self.launch_batches(stream, batch_writer))

    def to_parquet(self, stream: DataFrame, path: str) -> bool:
        """Append the stream to a Parquet table with exactly-once semantics until the run ends."""
        return self.finish(
            self.launch(stream.writeStream.format("parquet").option("path", path))
        )


def create_replay_run(
    spark: SparkSession, time_limit: float | None = None
) -> StreamRun:
    """Create a run with a new checkpoint, so that it reads its input from the beginning."""
    return StreamRun(scratch_path(spark, "checkpoint"), time_limit=time_limit)


def require_drained(drained: bool, job_name: str) -> None:
    """Raise `UndrainedStreamError` if a run reached its time limit before draining its input."""
    if not drained:
        raise UndrainedStreamError(
            f"{job_name} reached its time limit with input left; run it again to go on"
        )


@dataclass(frozen=True)
class MicroBatchState:
    """A state table that each micro-batch fully overwrites, dropping any rows it doesn't save.

    Batches alternate between two folders, so a retried batch can still read the previous batch's state.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def before(self, batch_id: BatchId) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        return (
            self._read(batch_id.number - 1)
            if batch_id.number
            else empty_dataframe(self.spark, self.schema)
        )

    def save(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Save `rows` as the state for the next batch."""
        rows.write.parquet(self._folder(batch_id.number), mode="overwrite")

    def after(self, batch_id: BatchId) -> DataFrame:
        """Return the state saved by this batch."""
        return self._read(batch_id.number)

    def _folder(self, batch_number: int) -> str:
        return f"{self.path}/{'odd' if batch_number % 2 else 'even'}"

    def _read(self, batch_number: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_number))
