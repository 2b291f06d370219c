"""Keyed tables: one current row per primary key, updated through upserts."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from spokeline.errors import BadInputError
from spokeline.operators.joins import lookup_join
from spokeline.operators.records import conform_to_schema
from spokeline.operators.versions import latest_per_key
from spokeline.schemas import Schema, as_struct, with_fields
from spokeline.sources import filesystem
from spokeline.sources.batches import (
    MULTI_FOLDER_READ_OPTIONS,
    FORMAT_OPTIONS,
    BatchFolders,
    BatchId,
    parse_folder_kind,
    empty_dataframe,
)

# Folder kinds that hold base rows rather than changes: a full snapshot, or a set of compacted partitions.
_SNAPSHOT, _PARTITIONS = "snapshot", "partitions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITES_BETWEEN_COMPACTIONS = 16
_COMPACTION_THRESHOLD_RATIO = 0.2
_MAX_CHANGE_FOLDERS = 256


class KeyedStore(Protocol):
    """The keyed table interface that the serving jobs depend on."""

    def upsert(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Insert each row, replacing any existing row with the same key."""

    def read(self) -> DataFrame:
        """Return the current rows."""


class _Layout(NamedTuple):
    """A table's active folders: its `base` and the `changes` written since, newest first."""

    base: list[str]
    changes: list[str]


@dataclasses.dataclass(frozen=True)
class KeyedTable:
    """A file-backed, merge-on-read keyed table whose write cost scales with the rows written, not the table size.

    The files directly under `path` form the initial base, so an existing folder can be used without migration.
    Each write adds a folder under `_changes`, and `read` merges those with the base. Once the changes are large
    relative to the base, they are compacted into a new one. If the table is partitioned by a key column, only the
    changed partitions are compacted, every few writes. A run deletes the folders it created once they have been
    superseded twice, which gives readers time to finish; superseded folders from earlier runs are ignored.

    For each key, the row with the highest `version` is kept regardless of write order, with ties broken by the
    latest write. Columns in `counters` are summed instead. Key comparison is null-safe.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    version: Sequence[str] = ()
    counters: Sequence[str] = ()
    partition_by: str | None = None
    file_format: str = "parquet"

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by key. Unchanged rows are not re-aggregated."""
        return self._overlay(
            F.lit(True) if key_filter is None else key_filter, lambda rows: rows
        )

    def distinct(self, *columns: str, key_filter: Column) -> DataFrame:
        """Return the distinct keys and `columns` values. A pre-existing base is deduplicated before it is joined."""
        return self._overlay(
            key_filter, lambda rows: rows.select(*self.keys, *columns).distinct()
        )

    def stored_keys(self, condition: Column) -> DataFrame:
        """Return the key of every stored row matching `condition`, including superseded rows, using a plain scan."""
        base_df, changes_df = (
            self._load(paths, as_struct(self.schema)) for paths in self._layout()
        )
        return base_df.union(changes_df).filter(condition).select(*self.keys)

    def as_stored(self) -> KeyedTable:
        """Return this table with the schema of its latest files. Unlike `read`, raise if the table does not exist."""
        if not filesystem.exists(self.spark, self.path):
            raise BadInputError(f"There is no table at {self.path}")
        base_paths, change_paths = self._layout()
        latest_path = next(
            (
                path
                for path in [*change_paths, *base_paths]
                if path == self.path or self._visible_names(path)
            ),
            None,
        )
        if latest_path is None:
            return self
        schema = self._load([latest_path], None).drop("_write", "_live").schema
        return dataclasses.replace(
            self,
            schema=schema,
            version=[name for name in self.version if name in schema.names],
        )

    def existing(self) -> KeyedTable:
        """Return this table after validating its path and schema, so a wrong path is not read as an empty table."""
        self._conformed(empty_dataframe(self.spark, self.as_stored().schema))
        return self

    def overwrite(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents with `rows`. On failure, the table is unchanged."""
        writer = self._writer(self._conformed(rows))
        if filesystem.exists(self.spark, self.path):
            self._changes.add(writer, kind=_SNAPSHOT)
            self._expire(self._layout())
            return
        with filesystem.drafting(self.spark, self.path) as staging_path:
            writer.save(staging_path)
        for name in self._visible_names(self.path):
            filesystem.mark_owned(f"{self.path}/{name}")

    def upsert(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert `rows` unless `batch` is already committed. Without a version or counters, keys must be unique."""
        rows = self._conformed(rows)
        if self.version or self.counters:
            rows = latest_per_key(rows, self.keys, self.version, self.counters)
        self._add(rows.withColumn("_live", F.lit(True)), batch)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Atomically delete `old_df`, as read from this table, and write `new_df`, whose versions must not be older."""
        tombstones = self._conformed(old_df).withColumn("_live", F.lit(False))
        self._add(
            tombstones.unionByName(
                self._conformed(new_df).withColumn("_live", F.lit(True))
            ),
            batch,
        )

    def delete(self, rows: DataFrame) -> None:
        """Delete `rows`, which must have been read from this table."""
        self.replace(rows, rows.limit(0))

    def holds(self, batch: BatchId) -> bool:
        """Return whether `batch` has already been committed."""
        return self._changes.holds(batch)

    def compact(self) -> None:
        """Merge all changes into the base so that reads become plain scans."""
        previous_layout = self._layout()
        if self.partition_by in self.keys and self._is_partitioned(
            previous_layout.base
        ):
            changed_partitions = {
                name
                for path in previous_layout.changes
                for name in self._visible_names(path)
            }
            partition_value = F.coalesce(
                F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
            )
            partition_filter = partition_value.isin(
                [unquote(name.partition("=")[2]) for name in changed_partitions]
            )
            self._changes.add(
                self._writer(self.read(partition_filter)),
                kind=_PARTITIONS,
                parts=changed_partitions,
            )
        else:
            self._changes.add(self._writer(self.read()), kind=_SNAPSHOT)
        self._expire(previous_layout, self._layout())

    @property
    def _changes(self) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.path}/_changes")

    def _overlay(
        self, wanted: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge the base rows and changes that match `wanted`, applying `transform` to each side before the union."""
        schema = as_struct(self.schema)
        base_paths, change_paths = self._layout()
        base_df = self._load(base_paths, schema).filter(wanted)
        if not change_paths:
            return transform(base_df)
        changes_df = self._load(
            change_paths, with_fields(schema, _write=LongType(), _live=BooleanType())
        ).filter(wanted)
        changed_keys = changes_df.select(*self.keys)
        if self.counters:
            # Use a sort-merge join: streams read totals every batch, and each broadcast would collect keys on the driver.
            changed_keys = changed_keys.hint("merge")
        if base_paths and (self.version or self.counters):
            # An unversioned base row never takes precedence, so a pre-existing table's rows can skip this join.
            candidates_df = (
                base_df
                if self.counters
                else base_df.filter(F.col(self.version[-1]).isNotNull())
            )
            matched_df = lookup_join(
                candidates_df, changed_keys, self.keys, "left_semi"
            )
            changes_df = changes_df.unionByName(
                matched_df.withColumns({"_write": F.lit(0), "_live": F.lit(True)})
            )
        latest_df = latest_per_key(
            changes_df, self.keys, [*self.version, "_write", "_live"], self.counters
        )
        unchanged_df = lookup_join(
            transform(base_df), changed_keys, self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            transform(latest_df.filter("_live").drop("_write", "_live"))
        )

    def _layout(self) -> _Layout:
        if not filesystem.exists(self.spark, self._changes.path):
            return _Layout(
                [self.path] if filesystem.exists(self.spark, self.path) else [], []
            )
        change_paths, compacted_paths, snapshot_path = [], [], self.path
        for name in self._changes.newest_first():
            folder = f"{self._changes.path}/{name}"
            if parse_folder_kind(name) == _SNAPSHOT:
                snapshot_path = folder
                break
            if parse_folder_kind(name) == _PARTITIONS:
                compacted_paths.append(folder)
            elif not compacted_paths:
                change_paths.append(folder)
        if not compacted_paths:
            has_rows = any(
                filesystem.iter_names_descending(self.spark, snapshot_path, "[!_.]*")
            )
            return _Layout([snapshot_path] if has_rows else [], change_paths)
        latest_by_partition = {
            name: folder
            for folder in [snapshot_path, *reversed(compacted_paths)]
            for name in self._visible_names(folder)
        }
        return _Layout(
            [f"{folder}/{name}" for name, folder in latest_by_partition.items()],
            change_paths,
        )

    def _add(self, changes_df: DataFrame, batch: BatchId | None) -> None:
        if self._changes.holds(batch):
            return
        if not filesystem.exists(self.spark, self.path):
            self._changes.add(
                self._writer(changes_df.filter("_live").drop("_live")), batch, _SNAPSHOT
            )
            return
        sequence_number = self._changes.last_number() + 1
        self._changes.add(
            self._writer(
                changes_df.withColumn("_write", F.lit(sequence_number).cast("bigint"))
            ),
            batch,
        )
        if (
            sequence_number % _WRITES_BETWEEN_COMPACTIONS == 0
            and self._is_worth_compacting()
        ):
            self.compact()

    def _is_worth_compacting(self) -> bool:
        """Return whether compaction is per partition, the base needs partitioning, or changes reach a size or count limit."""
        layout = self._layout()
        if self.partition_by and (
            self.partition_by in self.keys or not self._is_partitioned(layout.base)
        ):
            return True
        base_bytes, change_bytes = (
            sum(filesystem.get_storage_usage(self.spark, path).bytes for path in paths)
            for paths in layout
        )
        folder_limit_reached = len(layout.changes) >= _MAX_CHANGE_FOLDERS
        return (
            folder_limit_reached
            or change_bytes >= base_bytes * _COMPACTION_THRESHOLD_RATIO
        )

    def _expire(self, *layouts: _Layout) -> None:
        """Delete data written by this run that none of the `layouts` references."""
        paths = [path for layout in layouts for paths in layout for path in paths]
        changes_prefix = f"{self._changes.path}/"
        referenced_folders = [
            path.removeprefix(changes_prefix).partition("/")[0]
            for path in paths
            if path.startswith(changes_prefix)
        ]
        self._changes.expire(
            [
                *referenced_folders,
                next(self._changes.newest_first()),
                *self._newest_snapshot(),
            ]
        )
        if len(referenced_folders) == len(paths):
            for name in self._visible_names(self.path):
                filesystem.delete_if_owned(self.spark, f"{self.path}/{name}")

    def _newest_snapshot(self) -> list[str]:
        """Return the latest snapshot folder, if any. Even when fully superseded, it keeps older folders from being read."""
        return [
            name
            for name in self._changes.newest_first()
            if parse_folder_kind(name) == _SNAPSHOT
        ][:1]

    def _is_partitioned(self, base_paths: list[str]) -> bool:
        """Return whether the base is empty, consists of partition folders, or is a folder containing them."""
        return not base_paths or any(
            "=" in name
            for name in [
                base_paths[0].rpartition("/")[2],
                *self._visible_names(base_paths[0]),
            ]
        )

    def _visible_names(self, folder: str) -> list[str]:
        return list(filesystem.iter_names_descending(self.spark, folder, "[!_.]*"))

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table schema. Version columns are optional, but versioned rows take precedence."""
        return conform_to_schema(rows, self.schema, optional=self.version)

    def _load(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, schema)
        partition_options = (
            MULTI_FOLDER_READ_OPTIONS | {"basePath": self.path}
            if self.partition_by
            else {}
        )
        rows = self.spark.read.load(
            paths,
            self.file_format,
            schema,
            **FORMAT_OPTIONS[self.file_format],
            **partition_options,
        )
        return rows.to(schema) if schema else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write
        if self.partition_by:
            writer = rows.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        return writer.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
