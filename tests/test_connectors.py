"""Tests for the options and data that external stores pass to their Spark connectors.

No external services are required. Load and save calls are mocked, and all hostnames are placeholders.
"""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from spokeline.schemas import MESSAGE_SCHEMA, WINNER_SCHEMA
from spokeline.sources.addresses import (
    open_collection,
    open_index,
    open_topic,
    open_winners,
)
from spokeline.sources.batches import BatchId
from spokeline.sources.topics import Start
from tests.samples import (
    parse_utc,
    day,
    make_df,
    make_messages_df,
    collect_dicts,
    collect_tuples,
    winner,
)


@pytest.fixture
def connector(monkeypatch):
    calls = SimpleNamespace(saved=[], loaded=[], stored=None)

    def mock_save(writer, path=None, format=None, mode=None, **options):
        calls.saved.append(
            SimpleNamespace(
                target=(format, path, mode),
                options=options,
                rows=collect_dicts(writer._df),
            )
        )

    def mock_load(reader, path=None, format=None, schema=None, **options):
        calls.loaded.append((format, options))
        return calls.stored

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    return calls


def test_kafka_publishes_without_keys_and_reads_with_message_schema(spark, connector):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/trips?maxOffsetsPerTrigger=5"
    )
    kafka_options = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "maxOffsetsPerTrigger": "5",
    }
    topic.publish(make_messages_df(spark, [{}]))
    (call,) = connector.saved
    assert (call.target[0], call.options) == (
        "kafka",
        {"topic": "trips", **kafka_options},
    )
    assert call.rows == [{"value": b"{}"}]

    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    connector.stored = make_df(
        spark, kafka_schema, [(None, b"{}", 2, 9, parse_utc("2024-06-01"))]
    )
    messages_df = topic.stream("unused", Start.LATEST)
    assert connector.loaded == [
        ("kafka", {"subscribe": "trips", "startingOffsets": "latest", **kafka_options})
    ]
    topic.stream("unused", bytes_per_batch=2**20)
    open_topic(spark, "kafka://a.example/trips").stream("unused", bytes_per_batch=2**20)
    assert [options["maxOffsetsPerTrigger"] for _, options in connector.loaded[1:]] == [
        "5",
        "16385",
    ]
    assert (messages_df.schema, collect_tuples(messages_df)) == (
        MESSAGE_SCHEMA,
        [(2, 9, parse_utc("2024-06-01"), b"{}")],
    )


def test_mongodb_batch_retry_reuses_document_ids(spark, connector):
    collection = open_collection(spark, "mongodb:///fleet/trips", "payload binary")
    for _ in range(2):
        collection.append(make_messages_df(spark, [1, 1]), BatchId("stream", 3))
    first, retry = connector.saved
    assert (first.target, first.options) == (
        ("mongodb", None, "append"),
        {"database": "fleet", "collection": "trips"},
    )
    assert (
        first.rows
        == retry.rows
        == [{"payload": b"1", "_id": f"stream-0-{offset}"} for offset in (0, 1)]
    )


def test_elasticsearch_writes_use_deterministic_document_ids(spark, connector):
    index = open_index(spark, "elasticsearch://search.example:9200/winners")
    winners_df = make_df(spark, WINNER_SCHEMA, [(day("2024-03-01"), 1, 5)])
    index.overwrite(winners_df)
    index.apply(written=winners_df, deleted=winners_df)
    assert [
        (*call.target, call.options["es.write.operation"]) for call in connector.saved
    ] == [
        ("es", "winners", "overwrite", "index"),
        ("es", "winners", "append", "index"),
        ("es", "winners", "append", "delete"),
    ]
    document = {
        **winner("2024-03-01", 1, 5),
        "document_id": '{"max_date":"2024-03-01","bike_id":1}',
    }
    for call in connector.saved:
        assert (call.rows, call.options["es.mapping.id"]) == ([document], "document_id")


def test_rejects_incomplete_connection_uri(spark):
    with pytest.raises(ValueError, match="cassandra://host/keyspace/table"):
        open_winners(spark, "cassandra://db.example/winners")
