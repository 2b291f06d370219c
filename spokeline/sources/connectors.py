"""Topics, keyed tables, collections and indexes backed by external services.

Each requires its Spark connector on the classpath. Addresses and credentials always come from the caller:
`options` is passed to the connector unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spokeline.operators.versions import latest_per_key
from spokeline.schemas import Schema, as_struct, with_fields
from spokeline.sources.batches import BatchId
from spokeline.sources.index import DOCUMENT_ID, with_document_id
from spokeline.sources.topics import Start, estimate_message_count

_CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast rather than conform to `schema`, since services use their own types, such as strings for dates."""
    return df.select(
        *(F.col(column.name).cast(column.dataType) for column in as_struct(schema))
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Micro-batches are limited by message count, which `maxOffsetsPerTrigger` sets directly."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads: DataFrame, batch_id: BatchId | None = None) -> None:
        """Publish with at-least-once delivery. Kafka can't detect a retried batch, so consumers may see duplicates."""
        payloads.select(F.col("payload").alias("value")).write.save(
            format="kafka", topic=self.name, **self._options
        )

    def read(self) -> DataFrame:
        return self._as_messages(
            self.spark.read.load(format="kafka", subscribe=self.name, **self._options)
        )

    def stream(
        self,
        checkpoint: str,
        start: Start = Start.EARLIEST,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        stream_options = {"subscribe": self.name, "startingOffsets": Start(start).value}
        if bytes_per_batch:
            stream_options["maxOffsetsPerTrigger"] = str(
                estimate_message_count(bytes_per_batch)
            )
        return self._as_messages(
            self.spark.readStream.load(format="kafka", **stream_options | self._options)
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    @staticmethod
    def _as_messages(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.col("timestamp").alias("sent_at"),
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table whose primary key is `keys`.

    Each upsert keeps the latest row per key by `version`. The first version column, a timestamp, is sent as the
    row's write time to resolve conflicts across writes. If write times tie, Cassandra keeps the greater value.
    """

    spark: SparkSession
    keyspace: str
    table: str
    schema: Schema
    keys: Sequence[str]
    version: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def upsert(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        latest_df = latest_per_key(df, self.keys, self.version).withColumn(
            "written_at", F.unix_micros(self.version[0])
        )
        output_df = _cast_to_schema(
            latest_df, with_fields(as_struct(self.schema), written_at=LongType())
        )
        output_df.write.save(
            format=_CASSANDRA_FORMAT,
            mode="append",
            writetime="written_at",
            **self._options,
        )

    def read(self) -> DataFrame:
        return _cast_to_schema(
            self.spark.read.load(format=_CASSANDRA_FORMAT, **self._options), self.schema
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.table, **self.options}


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection populated from a topic."""

    spark: SparkSession
    database: str
    collection: str
    schema: Schema
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append `df`. Streaming writes derive `_id` from stream, partition and offset, so retries are idempotent."""
        columns = [F.col(name) for name in as_struct(self.schema).names]
        if batch_id is not None:
            columns.append(
                F.concat_ws(
                    "-", F.lit(batch_id.stream), "partition_no", "offset_no"
                ).alias("_id")
            )
        df.select(*columns).write.save(format="mongodb", mode="append", **self._options)

    def read(self) -> DataFrame:
        return self.spark.read.load(
            format="mongodb", schema=self.schema, **self._options
        )

    @property
    def _options(self) -> dict[str, str]:
        return {
            "database": self.database,
            "collection": self.collection,
            **self.options,
        }


@dataclass(frozen=True)
class ElasticIndex:
    """An Elasticsearch index."""

    spark: SparkSession
    name: str
    schema: Schema
    keys: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def overwrite(self, df: DataFrame) -> None:
        self._send(df, "overwrite", "index")

    def apply(self, written: DataFrame, deleted: DataFrame) -> None:
        self._send(written, "append", "index")
        self._send(deleted, "append", "delete")

    def read(self) -> DataFrame:
        options = {"es.mapping.date.rich": "false", **self.options}
        return _cast_to_schema(
            self.spark.read.load(self.name, "es", **options), self.schema
        )

    def _send(self, df: DataFrame, mode: str, operation: str) -> None:
        documents_df = with_document_id(_cast_to_schema(df, self.schema), self.keys)
        # Cast dates to strings; the connector would send epoch milliseconds, which the index would map as numbers.
        date_casts = {
            name: F.col(name).cast("string")
            for name, dtype in documents_df.dtypes
            if dtype == "date"
        }
        options = {
            "es.mapping.id": DOCUMENT_ID,
            "es.write.operation": operation,
            **self.options,
        }
        documents_df.withColumns(date_casts).write.save(
            self.name, "es", mode, **options
        )
