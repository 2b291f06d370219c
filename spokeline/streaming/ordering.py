"""Deliver a topic's messages to a consumer in send order, regardless of the order its partitions are read in."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.errors import BadInputError
from spokeline.functions.times import DAY, HOUR, to_micros, epoch_period_index, utc_day
from spokeline.operators.records import conform_to_schema
from spokeline.schemas import MESSAGE_SCHEMA, MESSAGE_POSITION, Schema
from spokeline.session import scratch_scope
from spokeline.sources import filesystem
from spokeline.sources.batches import (
    NUMBER_WIDTH,
    BatchFolders,
    BatchId,
    empty_dataframe,
)
from spokeline.sources.topics import Topic
from spokeline.streaming.runs import BatchWriter, StreamRun

# Maximum allowed delay between a producer timestamping a message and the message becoming readable on the topic.
SETTLING_TIME = timedelta(minutes=1)

_MIN_TIMESTAMP_MICROS = -(2**62)
_IDLE_SECONDS = 1.0


@dataclass(frozen=True)
class TimePartitionedLog:
    """A log of batches, each written once, partitioned by day and named after its maximum `sent_at`.

    Timestamps are microseconds since the Unix epoch.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been appended."""
        return self._folders.holds(batch_id)

    def last_number(self) -> int:
        """Return the number of batches appended so far."""
        return self._folders.last_number()

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append `df` unless it is empty or `batch_id` was already appended. Evaluates `df` twice."""
        max_sent_at = (
            None
            if self.holds(batch_id)
            else df.agg(F.unix_micros(F.max("sent_at"))).first()[0]
        )
        if max_sent_at is not None:
            by_day = (
                conform_to_schema(df, self.schema)
                .withColumn("day", utc_day("sent_at"))
                .hint("rebalance", "day")
            )
            self._folders.add(
                by_day.write.partitionBy("day").format("parquet"),
                batch_id,
                f"until{max(max_sent_at, 0)}",
            )

    def since(
        self,
        start_micros: int,
        batch_numbers: range = range(2**62),
        until: int = -_MIN_TIMESTAMP_MICROS,
    ) -> DataFrame:
        """Read rows sent between `start_micros` and `until`, inclusive, from the given 1-based `batch_numbers`.

        Day partitions outside that range are pruned, so the rest of the backlog is never scanned.
        """
        batch_paths = [
            f"{self.path}/{name}"
            for name in self._reaching(start_micros)
            if int(name[:NUMBER_WIDTH]) in batch_numbers
        ]
        partition_paths = [
            f"{batch_path}/{partition}"
            for batch_path in batch_paths
            for partition in filesystem.iter_names_descending(
                self.spark, batch_path, "day=*"
            )
            if _may_overlap(partition.removeprefix("day="), start_micros, until)
        ]
        if not partition_paths:
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.load(
            partition_paths, "parquet", self.schema, recursiveFileLookup=True
        )
        return df.filter(F.unix_micros("sent_at").between(start_micros, until))

    def forget_before(self, cutoff_micros: int) -> None:
        """Delete this run's batches whose rows were all sent before `cutoff_micros`."""
        self._folders.expire(self._reaching(cutoff_micros))

    @property
    def _folders(self) -> BatchFolders:
        return BatchFolders(self.spark, self.path)

    def _reaching(self, cutoff_micros: int) -> list[str]:
        return [
            name
            for name in self._folders.newest_first()
            if int(re.search(r"until(\d+)", name)[1]) >= cutoff_micros
        ]


def _may_overlap(day: str, start_micros: int, end_micros: int) -> bool:
    """Return whether `day` may overlap the inclusive time range. Days outside Python's date range always match."""
    try:
        day_start = to_micros(date.fromisoformat(day) - date(1970, 1, 1))
    except ValueError:
        return True
    return start_micros - to_micros(DAY) < day_start <= end_micros


class _OrderedBatch(NamedTuple):
    """Output batch `number`: reads the first `staged` staged batches up to its last message, the high-water mark."""

    number: int = -1
    staged: int = 0
    sent_at: int = _MIN_TIMESTAMP_MICROS
    partition_no: int = 0
    offset_no: int = 0

    @property
    def name(self) -> str:
        return "_".join([f"{self.number:0{NUMBER_WIDTH}d}", *map(str, self[1:])])

    def covers(self) -> Column:
        """Return whether a message sorts at or before this batch's high-water mark."""
        return _place() <= F.array(*(F.lit(value).cast("bigint") for value in self[2:]))


def _place() -> Column:
    return F.array(F.unix_micros("sent_at"), *MESSAGE_POSITION)


def for_each_in_order(
    topic: Topic,
    run: StreamRun,
    batch_writer: BatchWriter,
    allowed_lateness: timedelta = SETTLING_TIME,
) -> bool:
    """Process raw messages like `StreamRun.for_each_batch`, but guarantee send order across batches.

    Messages are staged in the checkpoint until the topic is drained, since any unread file or partition might
    hold an earlier message. A draining run then delivers them all, in batches of whole hours. In follow mode, the
    run delivers those sent at least `allowed_lateness` before the read began, then continues reading.

    A message that sorts before one already delivered fails the run before the consumer receives more data, since
    the results would no longer reflect send order. The topic must then be replayed into new outputs.
    """
    staging_log = TimePartitionedLog(
        topic.spark, f"{run.checkpoint}/arrivals", MESSAGE_SCHEMA
    )
    deadline = run.deadline()
    while True:
        cutoff_micros = (
            time.time_ns() // 1000 - to_micros(allowed_lateness)
            if run.follow
            else -_MIN_TIMESTAMP_MICROS
        )
        staging_run = replace(
            run.branch("reading"),
            follow=False,
            time_limit=max(deadline - time.monotonic(), 0),
        )
        query = staging_run.launch_batches(
            staging_run.messages(topic), staging_log.append
        )
        if not staging_run.finish(query):
            return False
        batch_log = _OrderedBatchLog(
            staging_log, f"{run.checkpoint}/releases", str(query.id)
        )
        pending_batches = batch_log.due(cutoff_micros, run.bytes_per_batch(topic.spark))
        for num_delivered, (previous, batch) in enumerate(pending_batches):
            if num_delivered and time.monotonic() >= deadline:
                return False
            batch_log.deliver(previous, batch, batch_writer)
        if not run.follow or time.monotonic() >= deadline:
            return not run.follow
        time.sleep(_IDLE_SECONDS)


@dataclass(frozen=True)
class _OrderedBatchLog:
    """Write-ahead log of batches built from staged messages. Each is logged as a folder so it can be retried."""

    arrivals: TimePartitionedLog
    path: str
    stream: str

    def due(
        self, cutoff_micros: int, bytes_per_batch: int
    ) -> Iterator[tuple[_OrderedBatch, _OrderedBatch]]:
        """Yield (previous, batch) pairs: any uncommitted batch, then new ones for messages sent by `cutoff_micros`."""
        spark = self.arrivals.spark
        logged_batches = self._noted()
        latest = next(logged_batches, _OrderedBatch())
        if latest.number >= 0 and not filesystem.exists(
            spark, f"{self.path}/{latest.name}/done"
        ):
            yield next(logged_batches, _OrderedBatch()), latest

        num_staged = self.arrivals.last_number()
        if latest.number >= 0:
            self._require_none_behind(latest, range(latest.staged + 1, num_staged + 1))
        pending_messages = self.arrivals.since(latest.sent_at).filter(
            ~latest.covers() & (F.unix_micros("sent_at") <= cutoff_micros)
        )
        total_bytes = F.sum(F.coalesce(F.length("payload"), F.lit(0)))
        hourly_stats = sorted(
            pending_messages.groupBy(epoch_period_index("sent_at", HOUR))
            .agg(total_bytes, F.max(_place()))
            .collect()
        )
        batch_bytes = 0
        for hour, payload_bytes, high_water_mark in hourly_stats:
            batch_bytes += payload_bytes
            if batch_bytes >= bytes_per_batch or hour == hourly_stats[-1][0]:
                previous = latest
                latest = _OrderedBatch(latest.number + 1, num_staged, *high_water_mark)
                batch_bytes = 0
                yield previous, latest

    def deliver(
        self, previous: _OrderedBatch, batch: _OrderedBatch, batch_writer: BatchWriter
    ) -> None:
        """Pass the messages between the two batches' high-water marks to `batch_writer`."""
        spark = self.arrivals.spark
        entry_path = f"{self.path}/{batch.name}"
        if not filesystem.exists(spark, entry_path):
            filesystem.make_folder(spark, entry_path)
            filesystem.mark_owned(entry_path)
        messages = self.arrivals.since(
            previous.sent_at, range(batch.staged + 1), until=batch.sent_at
        )
        with scratch_scope(spark):
            batch_writer(
                messages.filter(batch.covers() & ~previous.covers()),
                BatchId(self.stream, batch.number),
            )
        filesystem.make_folder(spark, f"{entry_path}/done")
        filesystem.delete_if_owned(spark, f"{self.path}/{previous.name}")
        self.arrivals.forget_before(batch.sent_at)

    def _noted(self) -> Iterator[_OrderedBatch]:
        names = filesystem.iter_names_descending(
            self.arrivals.spark, self.path, "[0-9]*"
        )
        return (_OrderedBatch(*map(int, name.split("_"))) for name in names)

    def _require_none_behind(
        self, latest: _OrderedBatch, new_batch_numbers: range
    ) -> None:
        late_message = (
            self.arrivals.since(_MIN_TIMESTAMP_MICROS, new_batch_numbers)
            .filter(latest.covers())
            .select(*MESSAGE_POSITION)
            .first()
        )
        if late_message:
            raise BadInputError(
                f"The message at offset {late_message.offset_no} of partition {late_message.partition_no} is out of order: later ones "
                "have been processed already. Replay the topic on a new checkpoint, into new outputs."
            )
