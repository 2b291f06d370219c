"""A stream's result doesn't depend on how its input is cut into batches, nor on restarts and repeated batches."""

from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokeline.schemas import MESSAGE_SCHEMA, MESSAGE_ORDER
from spokeline.sources.batches import AppendTable
from spokeline.sources.drops import LineArchive
from spokeline.sources.topics import FileTopic
from spokeline.specs import load_sql_spec
from spokeline.streaming import (
    bikes,
    delivery,
    documents,
    ingest,
    leaders,
    monitors,
    queries,
    routing,
    winners,
)
from tests.comparison import assert_matches_sql
from tests.faults import remove_last_commit

IN_ORDER, OUT_OF_ORDER = (0, 1, 2), (2, 0, 1)

# Each query, the job that it runs, and the order in which the thirds of its topic may arrive.
STREAMS = [
    (queries.topic_to_keyed_table, winners.upsert_winners, OUT_OF_ORDER),
    (queries.replace_winners_by_day, winners.replace_winners, OUT_OF_ORDER),
    (queries.replace_winners_by_day, winners.replace_winners, IN_ORDER),
    (queries.winner_dead_letters, winners.collect_dead_letters, OUT_OF_ORDER),
    (queries.topic_to_documents, documents.store_trips, OUT_OF_ORDER),
    (queries.stream_dedupe_trips, documents.store_trips_once, IN_ORDER),
    (queries.stream_upsert_trips, documents.upsert_trips, OUT_OF_ORDER),
    (queries.stream_bounded_run, ingest.archive_topic, OUT_OF_ORDER),
    (queries.route_mixed_topic, routing.route_messages, OUT_OF_ORDER),
    (queries.stream_daily_top, leaders.track_daily_winners, OUT_OF_ORDER),
    (queries.stream_record_alerts, leaders.alert_on_records, IN_ORDER),
    (queries.stream_station_windows, monitors.track_station_windows, OUT_OF_ORDER),
    (queries.stream_topic_health, monitors.track_topic_health, OUT_OF_ORDER),
    (queries.stream_bike_sessions, bikes.track_sessions, OUT_OF_ORDER),
    (queries.stream_bike_positions, bikes.track_positions, OUT_OF_ORDER),
    (queries.stream_delivery_match, delivery.match_deliveries, OUT_OF_ORDER),
]


@pytest.mark.parametrize(("query", "job", "order"), STREAMS)
def test_three_runs_with_a_crash_equal_one(
    spark, rough_warehouse, tmp_path, monkeypatch, query, job, order
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    files = tmp_path / "lines"
    replayed = []
    files.mkdir()

    def deliver(third):
        messages = pq.read_table(f"{rough_warehouse}/{replayed[0]}.parquet")
        in_order = messages.sort_by([(name, "ascending") for name in MESSAGE_ORDER])
        size = len(messages) // 3 + 1
        topic.append(
            spark.createDataFrame(in_order.slice(third * size, size), MESSAGE_SCHEMA)
        )
        lines = pq.read_table(f"{rough_warehouse}/trip_lines.parquet")
        names = lines["file_name"].unique().to_pylist()[third::3]
        pq.write_table(
            lines.filter(pc.field("file_name").isin(names)), files / f"{third}.parquet"
        )

    def in_three_runs(*arguments):
        for number, third in enumerate(order):
            deliver(third)
            assert job(*arguments)
            if number == 1:
                remove_last_commit(arguments[-1].checkpoint)
        return True

    def empty_topic(spark, warehouse, name, tasks=None):
        replayed.append(name)
        return replace(topic, tasks=tasks)

    monkeypatch.setattr(queries, "archived_topic", empty_topic)
    monkeypatch.setattr(
        queries,
        "archived_lines",
        lambda spark, warehouse: LineArchive(spark, str(files)),
    )
    monkeypatch.setattr(f"{job.__module__}.{job.__name__}", in_three_runs)
    assert_matches_sql(
        query(spark, rough_warehouse), rough_warehouse, load_sql_spec(query)
    )


@pytest.mark.parametrize(
    ("query", "job"),
    [
        (queries.stream_station_windows, monitors.track_station_windows),
        (queries.stream_record_alerts, leaders.alert_on_records),
        (queries.stream_dedupe_trips, documents.store_trips_once),
    ],
)
def test_one_partition_after_another_with_a_crash_equals_one_batch(
    spark, rough_warehouse, tmp_path, monkeypatch, query, job
):
    messages = pq.read_table(f"{rough_warehouse}/trip_messages.parquet")
    topic = tmp_path / "topic"
    topic.mkdir()
    for partition in messages["partition_no"].unique():
        pq.write_table(
            messages.filter(pc.field("partition_no") == partition),
            topic / f"{partition}.parquet",
        )
    append, batches = AppendTable.append, []

    def crash_after_the_second_batch(table, rows, batch):
        append(table, rows, batch)
        batches.append(batch.number)
        if len(batches) == 2:
            raise OSError("the machine is gone")

    def in_small_batches(*arguments):
        arguments = (*arguments[:-1], replace(arguments[-1], batch_bytes=40_000))
        with pytest.raises((OSError, StreamingQueryException)):
            job(*arguments)
        return job(*arguments)

    monkeypatch.setattr(AppendTable, "append", crash_after_the_second_batch)
    monkeypatch.setattr(
        queries,
        "archived_topic",
        lambda *_: FileTopic(spark, str(topic), files_per_batch=1),
    )
    monkeypatch.setattr(f"{job.__module__}.{job.__name__}", in_small_batches)
    assert_matches_sql(
        query(spark, rough_warehouse), rough_warehouse, load_sql_spec(query)
    )
    assert batches[:4] == [0, 1, 1, 2]
