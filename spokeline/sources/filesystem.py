"""File operations for any Hadoop-compatible file system.

This module only deletes files and folders created by the current run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


class StorageUsage(NamedTuple):
    """The file count and total size of a folder."""

    files: int
    bytes: int


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    qualified_folder, qualified_path = (
        f"{file_system.makeQualified(hadoop_path).toString().rstrip('/')}/"
        for file_system, hadoop_path in (resolve(spark, folder), resolve(spark, path))
    )
    return qualified_path.startswith(qualified_folder)


def hidden_sibling_path(path: str, suffix: str) -> str:
    """Return a dot-prefixed sibling of `path`, which Spark readers ignore."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    return f"{folder}{separator}.{name}.{suffix}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't already exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def get_storage_usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the count and total size in bytes of all files at or under `path`."""
    file_system, hadoop_path = resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the absolute form of `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield the names in `folder` matching a glob pattern in descending order, fetching each lazily from the JVM."""
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    file_system, glob_path = resolve(spark, f"{escaped_folder}/{pattern}")
    for status in reversed(file_system.globStatus(glob_path) or []):
        yield status.getPath().getName()


def commit_folder(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging folder `draft` to `path`, which must not already exist."""
    file_system, destination = resolve(spark, path)
    if file_system.exists(destination) or not file_system.rename(
        resolve(spark, draft)[1], destination
    ):
        raise OSError(
            f"Could not move {draft} to {path}; is another job writing there?"
        )


def mark_owned(path: str) -> None:
    """Record that the current run created `path`."""
    _made_in_this_run.add(path)


def delete_if_owned(spark: SparkSession, path: str) -> None:
    """Delete `path` if the current run created it. Output from earlier runs is left for its owner to clean up."""
    if path in _made_in_this_run:
        _made_in_this_run.remove(path)
        file_system, hadoop_path = resolve(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def drafting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `path` if the block succeeds. Fails if `path` exists.

    A failed write leaves no partial output at `path` that could be read or would block a retry.
    """
    require_path_absent(spark, path)
    staging_path = hidden_sibling_path(path, f"draft-{uuid.uuid4().hex}")
    yield staging_path
    commit_folder(spark, staging_path, path)
