"""Topics: logs of unkeyed messages that consumers can replay or stream."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.errors import BadInputError
from spokeline.schemas import MESSAGE_SCHEMA, MESSAGE_POSITION
from spokeline.sources import filesystem
from spokeline.sources.batches import NUMBER_WIDTH, AppendTable, BatchFolders, BatchId
from spokeline.sources.files import file_stream_options

# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_OFFSETS_PER_PUBLICATION = 2**33

_STORED_BYTES_PER_MESSAGE = 64

_PUBLICATION_PATH_PATTERN = rf"/(\d{{{NUMBER_WIDTH}}})-[^/]*/[^/]*$"


def estimate_message_count(stored_bytes: int) -> int:
    """Estimate the number of messages in `stored_bytes` of compressed files, with a minimum of one."""
    return stored_bytes // _STORED_BYTES_PER_MESSAGE + 1


class Start(StrEnum):
    """Where a consumer without a checkpoint starts reading: at the beginning or the end of the backlog."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    """A message log with the columns (partition_no, offset_no, sent_at, payload)."""

    spark: SparkSession

    def publish(self, payloads: DataFrame, batch: BatchId | None = None) -> None:
        """Append one message per `payload`, with at-least-once delivery."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def stream(
        self,
        checkpoint: str,
        starting_offsets: Start = Start.EARLIEST,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream messages for the consumer that owns `checkpoint`. `starting_offsets` applies only to its first run."""


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic with one numbered folder per published batch.

    Any Parquet table of messages can be replayed as a topic. `files_per_batch` limits the micro-batch size, and
    `tasks` repartitions the messages before decoding, for topics with too few files to use all cores.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    tasks: int | None = None

    def publish(self, payloads: DataFrame, batch: BatchId | None = None) -> None:
        """Publish to one topic partition per task, at offsets above all earlier ones. Idempotent per `batch`."""
        first_offset = (
            BatchFolders(self.spark, self.path).last_number() * _OFFSETS_PER_PUBLICATION
        )
        messages = payloads.select(
            F.spark_partition_id().cast("bigint").alias("partition_no"),
            (
                F.monotonically_increasing_id() % _OFFSETS_PER_PUBLICATION
                + first_offset
            ).alias("offset_no"),
            F.current_timestamp().alias("sent_at"),
            "payload",
        )
        self.append(messages, batch)

    def append(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        """Append messages that already have a partition, offset and timestamp, e.g. when mirroring another topic."""
        AppendTable(self.spark, self.path, MESSAGE_SCHEMA).append(messages, batch)

    def read(self) -> DataFrame:
        return self._spread(AppendTable(self.spark, self.path, MESSAGE_SCHEMA).read())

    def stream(
        self,
        checkpoint: str,
        starting_offsets: Start = Start.EARLIEST,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            filesystem.make_folder(self.spark, self.path)
        options = file_stream_options(bytes_per_batch, self.files_per_batch)
        messages = self.spark.readStream.load(
            self.path, "parquet", MESSAGE_SCHEMA, **options
        )
        if skipped_batches := self._skipped_publications(
            checkpoint, Start(starting_offsets)
        ):
            # A filter on the file path alone is pushed down to the file listing, so backlog files are never opened.
            batch_number = F.regexp_extract(
                "_metadata.file_path", _PUBLICATION_PATH_PATTERN, 1
            )
            messages = messages.filter(
                batch_number.try_cast("bigint") > skipped_batches
            ).select(*MESSAGE_SCHEMA.names)
        return self._spread(messages)

    def _spread(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(self.tasks, *MESSAGE_POSITION)
            if self.tasks
            else messages
        )

    def _skipped_publications(self, checkpoint: str, starting_offsets: Start) -> int:
        """Return the number of published batches to skip, which is set on the first run and saved in the checkpoint."""
        marker_dir = f"{checkpoint}/skipped-publications"
        marker = next(
            filesystem.iter_names_descending(self.spark, marker_dir, "[0-9]*"), None
        )
        if marker is None:
            if starting_offsets is Start.LATEST and not self._has_only_publications():
                raise BadInputError(
                    f"{self.path} is a plain table, which can only be read from its beginning"
                )
            marker = (
                BatchFolders(self.spark, self.path).last_number()
                if starting_offsets is Start.LATEST
                else 0
            )
            filesystem.make_folder(self.spark, f"{marker_dir}/{marker}")
        return int(marker)

    def _has_only_publications(self) -> bool:
        is_outside_batch_folder = ~F.col("_metadata.file_path").rlike(
            _PUBLICATION_PATH_PATTERN
        )
        return (
            AppendTable(self.spark, self.path, MESSAGE_SCHEMA)
            .read()
            .filter(is_outside_batch_folder)
            .isEmpty()
        )
