"""Read and write CSV, text and Parquet files with explicit schemas."""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.errors import SchemaConflictError
from spokeline.functions import ColumnOrName
from spokeline.functions.text import null_if_empty, replace_line_breaks
from spokeline.functions.times import CSV_TIME_FORMAT
from spokeline.operators.lines import CSV_DIALECT, with_csv_fields
from spokeline.schemas import Schema, as_struct
from spokeline.sources import filesystem

# The CSV reader is used only to skip headers and blank lines while keeping files splittable. The separator and
# quote characters cannot occur within a line, so each line is returned as a single field.
_WHOLE_LINE_READ_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "quote": "\n",
    "recursiveFileLookup": "true",
}

# For each declared type, the stored types that the Parquet reader can upcast to it losslessly.
_UPCAST_SOURCE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
}


class SchemaDifference(NamedTuple):
    """A mismatch between a column's stored and declared types. The type is None where the column is missing."""

    column: str
    stored: str | None
    declared: str | None

    @property
    def is_conflict(self) -> bool:
        """Whether reading with the declared type would fail. Missing, extra and upcastable columns are compatible."""
        return None not in (
            self.stored,
            self.declared,
        ) and self.stored not in _UPCAST_SOURCE_TYPES.get(self.declared, ())

    def __str__(self) -> str:
        return f"{self.column} is stored as {self.stored or 'nothing'} but declared as {self.declared or 'nothing'}"


def relative_file_name(
    spark: SparkSession, folder: str, uri: ColumnOrName = "_metadata.file_path"
) -> Column:
    """Return each row's file path relative to `folder`, distinguishing same-named files in different subfolders."""
    relative_path = F.regexp_extract(
        uri,
        rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{filesystem.depth(spark, folder)}}}/(.*)",
        1,
    )
    encoded_name = F.coalesce(
        null_if_empty(relative_path), F.substring_index(uri, "/", -1)
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def file_stream_options(
    bytes_per_batch: int | None = None, files_per_batch: int | None = None
) -> dict[str, str]:
    """Build file stream options. A batch has at least one file; `files_per_batch` overrides `bytes_per_batch`."""
    # By default, file streams ignore files over a week older than the newest, which could skip late-arriving copies.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if files_per_batch:
        return options | {"maxFilesPerTrigger": str(files_per_batch)}
    return (
        options | {"maxBytesPerTrigger": str(bytes_per_batch)}
        if bytes_per_batch
        else options
    )


def repartition_for_output(rows: DataFrame, files: int | None) -> DataFrame:
    """Repartition evenly into `files` partitions. None keeps the current partitioning and avoids a shuffle."""
    return rows if files is None else rows.repartition(files)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, time_format: str = CSV_TIME_FORMAT
) -> DataFrame:
    """Read CSV files, mapping fields to `schema` by position. Large files are split across tasks.

    Blank lines and each file's header (its first non-blank line) are skipped. Empty, missing and malformed
    fields become null, extra fields are ignored, and malformed rows are never dropped. Timestamps are UTC.
    """
    schema = as_struct(schema)
    lines = spark.read.load(path, "csv", "line_text string", **_WHOLE_LINE_READ_OPTIONS)
    return with_csv_fields(lines, schema, time_format).drop("line_text")


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    time_format: str = CSV_TIME_FORMAT,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream each CSV file in `folder` once, parsing it like `read_csv` and adding a `file_name` column."""
    schema = as_struct(schema)
    options = _WHOLE_LINE_READ_OPTIONS | file_stream_options(bytes_per_batch)
    lines = spark.readStream.load(folder, "csv", "line_text string", **options)
    lines_with_file_name = lines.withColumn(
        "file_name", relative_file_name(spark, folder)
    )
    return with_csv_fields(lines_with_file_name, schema, time_format).select(
        *schema.names, "file_name"
    )


def write_csv(
    rows: DataFrame,
    path: str,
    files: int | None = None,
    time_format: str = CSV_TIME_FORMAT,
) -> None:
    """Write CSV files with headers, overwriting any existing output.

    Line breaks in strings are replaced with spaces to keep one row per line, so the files stay splittable.
    """
    sanitized_columns = {
        name: replace_line_breaks(name)
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    writer = (
        repartition_for_output(rows, files)
        .withColumns(sanitized_columns)
        .write.options(**CSV_DIALECT, timeZone="UTC")
    )
    writer.csv(
        path, mode="overwrite", header=True, emptyValue="", timestampFormat=time_format
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single `line` column. Row order is not guaranteed."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def write_text(lines: DataFrame, path: str, files: int | None = None) -> None:
    """Write a single string column as lines without a header or quoting. Fails if `path` exists."""
    with filesystem.drafting(lines.sparkSession, path) as staging_path:
        repartition_for_output(lines, files).write.text(staging_path)


def read_parquet_parts(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Read Parquet files with schema merging, returning one DataFrame, or several if column types conflict.

    A Spark job merges the footer schemas. If that fails, the files are grouped by write and bisected recursively
    until each subset can be merged.
    """
    try:
        return [spark.read.parquet(*paths, mergeSchema=True)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    files = (
        paths
        if len(paths) > 1
        else map(unquote, spark.read.parquet(*paths).inputFiles())
    )
    files = sorted(files, key=lambda file: re.sub(r"part-\d+", "", file))
    return read_parquet_parts(spark, *files[: len(files) // 2]) + read_parquet_parts(
        spark, *files[len(files) // 2 :]
    )


def find_schema_differences(
    parts: list[DataFrame], schema: Schema
) -> list[SchemaDifference]:
    """Return the distinct differences between `schema` and the DataFrames from `read_parquet_parts`."""
    declared_types = {
        field.name: field.dataType.simpleString() for field in as_struct(schema)
    }
    candidates = (
        SchemaDifference(name, stored_types.get(name), declared_types.get(name))
        for stored_types in (dict(part.dtypes) for part in parts)
        for name in declared_types | stored_types
    )
    return [
        candidate
        for candidate in dict.fromkeys(candidates)
        if candidate.stored != candidate.declared
    ]


def require_no_conflict(path: str, differences: list[SchemaDifference]) -> None:
    """Raise SchemaConflictError if any of the differences found at `path` is a type conflict."""
    conflicts = [
        str(difference) for difference in differences if difference.is_conflict
    ]
    if conflicts:
        raise SchemaConflictError(f"{path}: {'; '.join(conflicts)}")


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet with `schema`. Fails fast on a type conflict in any file, even in an unused column."""
    require_no_conflict(
        path, find_schema_differences(read_parquet_parts(spark, path), schema)
    )
    return spark.read.schema(schema).parquet(path).select(*as_struct(schema).names)


def write_parquet(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Write a new Parquet folder atomically via a staging path. Fails if `path` exists."""
    with filesystem.drafting(rows.sparkSession, path) as staging_path:
        repartition_for_output(rows, files).write.parquet(staging_path)


def replace_parquet(rows: DataFrame, path: str) -> None:
    """Write a Parquet folder, overwriting any existing output."""
    rows.write.parquet(path, mode="overwrite")
