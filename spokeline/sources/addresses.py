"""Open data stores by URI. Any address not matching one of these schemes is treated as a file path.

    kafka://host:9092/topic
    cassandra://host/keyspace/table
    mongodb://host:27017/database/collection
    elasticsearch://host:9200/index

Query parameters are passed to the connector as options. If the host is omitted, as in
`mongodb:///database/collection`, the connector reads it from the Spark configuration, where credentials also belong.
"""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from spokeline.schemas import MESSAGE_ORDER, WINNER_SCHEMA, WINNER_KEY, Schema
from spokeline.sources.batches import AppendTable, json_collection
from spokeline.sources.connectors import (
    CassandraTable,
    ElasticIndex,
    KafkaTopic,
    MongoCollection,
)
from spokeline.sources.index import FileIndex, SearchIndex
from spokeline.sources.keyed import KeyedStore
from spokeline.sources.topics import FileTopic, Topic
from spokeline.sources.winners import winners_table


def is_service(address: str) -> bool:
    """Return whether `address` refers to an external service rather than a file path."""
    return urlsplit(address).scheme in (
        "kafka",
        "cassandra",
        "mongodb",
        "elasticsearch",
    )


def _parse_address(
    address: str, path_template: str
) -> tuple[str, list[str], dict[str, str]]:
    """Parse `address` into its host, path segments and options. The path must match `path_template`."""
    parsed = urlsplit(address)
    segments = [segment for segment in parsed.path.split("/") if segment]
    if len(segments) != len(path_template.split("/")):
        raise ValueError(
            f"Expected an address like {parsed.scheme}://host/{path_template}"
        )
    return parsed.netloc, segments, dict(parse_qsl(parsed.query))


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka or file-backed topic."""
    if not address.startswith("kafka://"):
        return FileTopic(spark, address)
    servers, segments, options = _parse_address(address, "topic")
    return KafkaTopic(spark, servers, *segments, options)


def open_winners(spark: SparkSession, address: str) -> KeyedStore:
    """Open the keyed winners table, backed by Cassandra or files."""
    if not address.startswith("cassandra://"):
        return winners_table(spark, address)
    host, segments, options = _parse_address(address, "keyspace/table")
    connection_options = {"spark.cassandra.connection.host": host} if host else {}
    return CassandraTable(
        spark,
        *segments,
        WINNER_SCHEMA,
        WINNER_KEY,
        MESSAGE_ORDER,
        connection_options | options,
    )


def open_existing_winners(spark: SparkSession, address: str) -> KeyedStore:
    """Like `open_winners`, but the table must exist, so a wrong address isn't mistaken for an empty table."""
    return (
        open_winners(spark, address)
        if is_service(address)
        else winners_table(spark, address).as_stored()
    )


def open_collection(
    spark: SparkSession, address: str, schema: Schema
) -> MongoCollection | AppendTable:
    """Open a MongoDB or file-backed document collection."""
    if not address.startswith("mongodb://"):
        return json_collection(spark, address, schema)
    host, segments, options = _parse_address(address, "database/collection")
    connection_options = {"connection.uri": f"mongodb://{host}"} if host else {}
    return MongoCollection(spark, *segments, schema, connection_options | options)


def open_index(
    spark: SparkSession,
    address: str,
    schema: Schema = WINNER_SCHEMA,
    keys: tuple[str, ...] = WINNER_KEY,
) -> SearchIndex:
    """Open an Elasticsearch or file-backed search index."""
    if not address.startswith("elasticsearch://"):
        return FileIndex(spark, address, schema, keys)
    host, segments, options = _parse_address(address, "index")
    return ElasticIndex(
        spark, *segments, schema, keys, ({"es.nodes": host} if host else {}) | options
    )
