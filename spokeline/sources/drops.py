"""Read incoming files as numbered lines, so jobs can trace each row to its source file and line."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.operators.lines import first_line
from spokeline.schemas import LINE_SCHEMA
from spokeline.session import materialize
from spokeline.sources.files import file_stream_options, relative_file_name

# Replaces `line_text` with the derived columns a job needs, preserving all rows and all other columns.
LineTransform = Callable[[DataFrame], DataFrame]


def _identity(lines: DataFrame) -> DataFrame:
    return lines


class LineSource(Protocol):
    """A source of (file_name, line_no, arrived_at, line_text) rows."""

    def lines(self, transform: LineTransform = _identity) -> DataFrame:
        """Read all available lines. Numbering may materialize a copy, whose size `transform` can reduce."""

    def first_line(self) -> Column:
        """Return the text of the first line of the first file."""

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream whole files. Use `batch_lines` to convert each micro-batch to numbered lines."""

    def batch_lines(self, batch_df: DataFrame) -> DataFrame:
        """Return the numbered lines for one micro-batch of `stream`."""


@dataclass(frozen=True)
class DropFolder:
    """A landing folder of text files. Each file's modification time is used as its arrival time."""

    spark: SparkSession
    path: str

    def lines(self, transform: LineTransform = _identity) -> DataFrame:
        return self.batch_lines(
            transform(
                self._located(self.spark.read.text(self.path, recursiveFileLookup=True))
            )
        )

    def first_line(self) -> Column:
        first_splits_df = self._located(
            self.spark.read.text(self.path, recursiveFileLookup=True)
        ).filter("split_start = 0")
        indexed_df = first_splits_df.withColumn(
            "line_no", F.monotonically_increasing_id()
        )
        first_lines_df = indexed_df.groupBy("uri").agg(
            F.min(F.struct("line_no", "line_text")).alias("first")
        )
        return first_line(
            first_lines_df.select(
                relative_file_name(self.spark, self.path, "uri").alias("file_name"),
                "first.*",
            )
        )

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        return self._located(
            self.spark.readStream.load(
                self.path, "text", **file_stream_options(bytes_per_batch)
            )
        )

    def batch_lines(self, batch_df: DataFrame) -> DataFrame:
        """Assign line numbers without shuffling each file into a single partition.

        Each task indexes the lines it reads, then each split is offset by the line count of the file's
        preceding splits. The indexed lines are materialized first so both sides of the join see the same splits.
        """
        indexed_df = materialize(
            batch_df.withColumn("counter", F.monotonically_increasing_id()), "lines"
        )
        splits_df = indexed_df.groupBy("uri", "split_start").agg(
            F.min("counter").alias("first"), F.count("*").alias("size")
        )
        preceding_line_count = F.sum("size").over(
            Window.partitionBy("uri").orderBy("split_start")
        ) - F.col("size")
        offsets_df = splits_df.select(
            "uri",
            "split_start",
            relative_file_name(self.spark, self.path, "uri").alias("file_name"),
            (preceding_line_count + 1 - F.col("first")).alias("shift"),
        )
        line_no = (F.col("counter") + F.col("shift")).alias("line_no")
        joined_df = indexed_df.join(
            materialize(offsets_df, "splits"), ["uri", "split_start"]
        )
        return joined_df.select(
            "file_name", line_no, *batch_df.drop("uri", "split_start").columns
        )

    @staticmethod
    def _located(text_df: DataFrame) -> DataFrame:
        return text_df.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("line_text"),
        )


@dataclass(frozen=True)
class LineArchive:
    """A Parquet table of pre-numbered lines. All lines of a source file must be appended in a single write."""

    spark: SparkSession
    path: str

    def lines(self, transform: LineTransform = _identity) -> DataFrame:
        return transform(
            self.spark.read.schema(LINE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            )
        )

    def first_line(self) -> Column:
        return first_line(self.lines())

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream new files, ignoring `bytes_per_batch` because a source file's lines may span Parquet files."""
        return self.spark.readStream.load(
            self.path, "parquet", LINE_SCHEMA, **file_stream_options()
        )

    def batch_lines(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*LINE_SCHEMA.names)
