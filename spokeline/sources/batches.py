"""File sinks with atomic, idempotent batch appends."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spokeline.operators.records import conform_to_schema
from spokeline.schemas import Schema, as_struct
from spokeline.sources import filesystem

# Options that let each file format round-trip values exactly.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}

NUMBER_WIDTH = 10

# Allows a single scan to read multiple independently partitioned folders.
MULTI_FOLDER_READ_OPTIONS = {"ignoreInvalidPartitionPaths": "true"}


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch across restarts by its persistent stream ID and batch number."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(as_struct(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class BatchFolders:
    """Manages subfolders named `<number>-<kind>[-<batch_id>]`, one per committed write.

    Each write goes to a hidden staging folder that is renamed on completion, so readers never see partial
    output. Like a streaming checkpoint, this requires atomic renames and a single writer at a time.
    """

    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[str]:
        """Iterate over the committed subfolder names, newest first."""
        return filesystem.iter_names_descending(
            self.spark, self.path, "[0-9]" * NUMBER_WIDTH + "-*"
        )

    def last_number(self) -> int:
        """Return the sequence number of the latest subfolder, or 0 if there is none."""
        return int(next(self.newest_first(), "0")[:NUMBER_WIDTH])

    def holds(self, batch_id: BatchId | None) -> bool:
        """Return whether `batch_id` has already been committed."""
        return batch_id is not None and any(
            filesystem.iter_names_descending(self.spark, self.path, f"*-{batch_id}")
        )

    def add(
        self,
        writer: DataFrameWriter,
        batch_id: BatchId | None = None,
        kind: str = "rows",
        parts: Iterable[str] = (),
    ) -> None:
        """Commit the output of `writer` as the next subfolder, creating the folders in `parts` even if empty."""
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        writer.save(staging_path)
        for part in parts:
            filesystem.make_folder(self.spark, f"{staging_path}/{part}")
        name = f"{self.last_number() + 1:0{NUMBER_WIDTH}d}-{kind}" + (
            f"-{batch_id}" if batch_id else ""
        )
        filesystem.commit_folder(self.spark, staging_path, f"{self.path}/{name}")
        filesystem.mark_owned(f"{self.path}/{name}")

    def expire(self, retained_names: Iterable[str]) -> None:
        """Delete this run's subfolders except `retained_names` and each stream's latest batch, which may be retried."""
        retained_names = set(retained_names)
        seen_streams = set()
        for name in list(self.newest_first()):
            stream_id = tuple(name.split("-")[2:-1])
            if name not in retained_names and (
                not stream_id or stream_id in seen_streams
            ):
                filesystem.delete_if_owned(self.spark, f"{self.path}/{name}")
            seen_streams.add(stream_id)


def parse_folder_kind(name: str) -> str:
    """Extract the kind from a `BatchFolders` subfolder name."""
    return name.split("-")[1]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, compatible with any reader that supports recursive file lookup."""

    spark: SparkSession
    path: str
    schema: Schema
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Conform `df` to the table schema and append it, unless `batch_id` is already committed."""
        folders = BatchFolders(self.spark, self.path)
        if not folders.holds(batch_id):
            writer = conform_to_schema(df, self.schema).write.format(self.file_format)
            folders.add(writer.options(**FORMAT_OPTIONS[self.file_format]), batch_id)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        if not filesystem.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.path,
            self.file_format,
            self.schema,
            recursiveFileLookup=True,
            **options,
        )


def json_collection(spark: SparkSession, path: str, schema: Schema) -> AppendTable:
    """Return a file-backed document collection stored as JSON Lines."""
    return AppendTable(spark, path, schema, "json")
