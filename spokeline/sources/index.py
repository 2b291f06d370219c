"""Search indexes that store one JSON document per row, with an ID derived from the row's key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from spokeline.functions.payloads import to_json_payload
from spokeline.schemas import Schema, as_struct, with_fields
from spokeline.sources.keyed import KeyedTable

DOCUMENT_ID = "document_id"


class SearchIndex(Protocol):
    """The search index interface used by serving jobs."""

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire contents of the index with `df`."""

    def apply(self, written: DataFrame, deleted: DataFrame) -> None:
        """Upsert the documents in `written` and delete those in `deleted`, leaving all others unchanged."""

    def read(self) -> DataFrame:
        """Read the index as one row per document."""


def with_document_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a deterministic document ID by serializing the key columns as JSON, so distinct keys never collide."""
    return df.withColumn(DOCUMENT_ID, to_json_payload(*keys).cast("string"))


@dataclass(frozen=True)
class FileIndex:
    """A file-backed index that stores documents as JSON Lines for bulk loading."""

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]

    def overwrite(self, df: DataFrame) -> None:
        self._documents.overwrite(with_document_id(df, self.keys))

    def apply(self, written: DataFrame, deleted: DataFrame) -> None:
        self._documents.replace(
            with_document_id(deleted, self.keys), with_document_id(written, self.keys)
        )

    def read(self) -> DataFrame:
        return self._documents.read().drop(DOCUMENT_ID)

    @property
    def _documents(self) -> KeyedTable:
        schema = with_fields(as_struct(self.schema), **{DOCUMENT_ID: StringType()})
        return KeyedTable(
            self.spark, self.path, schema, [DOCUMENT_ID], file_format="json"
        )
