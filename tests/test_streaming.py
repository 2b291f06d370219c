"""Tests for stream startup, shutdown and recovery. The malformed payloads are synthetic."""

import json
import os
import random
import re
import time
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spokeline.errors import BadInputError
from spokeline.operators.records import decode_messages
from spokeline.quality.json_shapes import discover_fields
from spokeline.schemas import MESSAGE_SCHEMA, TEXT_BIKE_TRIP_SCHEMA
from spokeline.sources.batches import AppendTable, json_collection
from spokeline.sources.drops import DropFolder
from spokeline.sources.topics import FileTopic, Start
from spokeline.sources.winners import rejects_table, winners_table
from spokeline.streaming import (
    delivery,
    documents,
    ingest,
    leaders,
    monitors,
    queries,
    routing,
    watch,
    winners,
)
from spokeline.streaming.ordering import for_each_in_order
from spokeline.streaming.runs import StreamRun
from tests.faults import fail_once, remove_last_commit
from tests.samples import (
    HEADER,
    parse_utc,
    collect_multiset,
    csv_line,
    make_messages_df,
    collect_dicts,
    collect_tuples,
    winner,
    write_lines,
)
from tests.traffic import executions


@pytest.fixture
def topic(spark, folder):
    return FileTopic(spark, f"{folder}/topic")


@pytest.fixture
def run(folder):
    return StreamRun(f"{folder}/checkpoint")


@pytest.fixture
def send(spark, topic):
    offsets = iter(range(0, 10**9, 10_000))
    return lambda *payloads, sent_at="2024-07-01": topic.append(
        make_messages_df(spark, payloads, sent_at, next(offsets)).coalesce(1)
    )


@pytest.mark.parametrize(
    ("first", "later", "expected"),
    [(Start.EARLIEST, Start.LATEST, [1, 2, 3]), (Start.LATEST, Start.EARLIEST, [2, 3])],
)
def test_starting_offsets_apply_only_without_checkpoint(
    spark, topic, run, send, folder, first, later, expected
):
    log = winners.winner_log(spark, f"{folder}/log")
    for bike_id, starting_offsets in enumerate([first, first, later], 1):
        send(winner("2024-03-01", bike_id, 60))
        winners.log_winners(topic, log, replace(run, start=starting_offsets))
    assert sorted(row.bike_id for row in log.read().collect()) == expected


def test_time_limited_runs_report_backlog_and_always_make_progress(
    spark, topic, run, send, folder
):
    for payload in range(4):
        send(payload)
    archive = AppendTable(spark, f"{folder}/archive", MESSAGE_SCHEMA)
    drained_flags = []

    def append_with_delay(messages, batch):
        time.sleep(0.5)
        archive.append(messages, batch)

    time_limited_run = replace(run, time_limit=0)
    while True not in drained_flags:
        drained_flags.append(
            time_limited_run.for_each_batch(
                time_limited_run.messages(replace(topic, files_per_batch=1)),
                append_with_delay,
            )
        )
    assert 2 <= len(drained_flags) <= 5
    assert collect_multiset(archive.read()) == collect_multiset(topic.read())
    assert not spark.streams.active


def test_follow_mode_consumes_new_messages_until_time_limit(topic, run, send):
    received = []

    def record_and_reply(messages, batch):
        received.extend(
            (batch.number, bytes(row.payload)) for row in messages.collect()
        )
        if len(received) == 1:
            send(2)

    send(1)
    follow_run = replace(run, follow=True, time_limit=8)
    assert (
        follow_run.for_each_batch(follow_run.messages(topic), record_and_reply) is False
    )
    assert received == [(0, b"1"), (1, b"2")]


def test_each_file_is_loaded_exactly_once(spark, run, tmp_path):
    drop_dir = tmp_path / "drop"
    table_path = str(tmp_path / "table")
    write_lines(drop_dir / "a b.csv", HEADER, csv_line(), csv_line())
    ingest.load_trip_files(spark, str(drop_dir), table_path, run, run_no=1)
    remove_last_commit(run.checkpoint)
    write_lines(drop_dir / "copy.csv", HEADER, csv_line(duration="--"))
    for run_no in (2, 3):
        ingest.load_trip_files(spark, str(drop_dir), table_path, run, run_no)
    assert collect_multiset(
        ingest.summarize_loaded_files(spark, table_path)
    ) == collect_multiset([("a b.csv", 1, 2, 120), ("copy.csv", 2, 1, None)])


def test_csv_file_with_old_mtime_is_still_read(spark, topic, run, tmp_path):
    drop_dir = tmp_path / "drop"
    for name, mtime in {
        "fresh.csv": time.time(),
        "restored.csv": time.time() - 90 * 86_400,
    }.items():
        write_lines(drop_dir / name, HEADER, csv_line())
        os.utime(drop_dir / name, (mtime, mtime))
        ingest.publish_trip_files(spark, str(drop_dir), topic, run)
    assert topic.read().count() == 2


def test_plain_table_rejects_latest_starting_offsets(spark, small_warehouse, run):
    with pytest.raises(BadInputError, match="plain table"):
        FileTopic(spark, f"{small_warehouse}/text_messages.parquet").stream(
            run.checkpoint, Start.LATEST
        )


def test_processed_files_are_not_republished(spark, topic, run, tmp_path, monkeypatch):
    drop_dir = tmp_path / "drop"
    write_lines(drop_dir / "a.csv", HEADER, "1,60,3/1/2024 8:05,,,,,,007")
    ingest.publish_trip_files(spark, str(drop_dir), topic, run)
    write_lines(drop_dir / "b.csv", HEADER, ",,")
    fail_once(monkeypatch, FileTopic, "publish", on=topic)
    with pytest.raises(StreamingQueryException):
        ingest.publish_trip_files(spark, str(drop_dir), topic, run)
    ingest.publish_trip_files(spark, str(drop_dir), topic, run)
    first_payload = b'{"id":"1","duration":60.0,"start_date":"2024-03-01T08:05:00.000Z","bike_id":"007"}'
    assert collect_multiset(topic.read().select("payload")) == collect_multiset(
        [(first_payload,), (b"{}",)]
    )


def test_routing_is_exactly_once_after_failure_between_writes(
    spark, topic, run, send, folder, monkeypatch
):
    send({"id": None}, {"max_date": None, "id": "1"}, {"Id": "1"}, b"junk")
    routes = routing.Routes.under(spark, f"{folder}/routes")
    fail_once(monkeypatch, AppendTable, "append", on=routes.winners)
    with pytest.raises(StreamingQueryException):
        routing.route_messages(topic, routes, run)
    routing.route_messages(topic, routes, run)
    routed = routing.routed_messages(routes).select("offset_no", "route")
    assert collect_multiset(routed) == collect_multiset(
        [(0, "trip"), (1, "winner"), (2, "reject"), (3, "reject")]
    )
    assert {bytes(row.payload) for row in routes.rejects.read().collect()} == {
        b'{"Id": "1"}',
        b"junk",
    }


def test_console_output_does_not_truncate_long_values(topic, run, send, capsys):
    send({"zip_code": "9" * 300})
    watch.watch_trips(topic, run)
    assert "9" * 300 in capsys.readouterr().out


def test_dedupe_extends_ttl_on_redelivery_and_evicts_expired_state(
    spark, topic, run, send, folder
):
    collection = json_collection(spark, f"{folder}/collection", TEXT_BIKE_TRIP_SCHEMA)
    send({"id": "again"}, {"id": "once"}, sent_at="2024-07-01")
    for sent_at in ("2024-07-02", "2024-07-03", "2024-07-04 00:00:00.000001"):
        send({"id": "again"}, sent_at=sent_at)
    documents.store_trips_once(
        spark,
        replace(topic, files_per_batch=1),
        collection.append,
        replace(run, batch_bytes=1),
    )
    assert Counter(row.id for row in collection.read().collect()) == {
        "again": 2,
        "once": 1,
    }
    assert (
        spark.read.parquet(
            f"{run.checkpoint}/recent-payloads", recursiveFileLookup=True
        ).count()
        == 1
    )


def test_dedupe_does_not_rewrite_digests_and_rejects_out_of_order_messages(
    spark, topic, run, send, folder
):
    collection = json_collection(spark, f"{folder}/collection", TEXT_BIKE_TRIP_SCHEMA)
    digest_files = []
    for hour in (10, 11):
        send({"id": "again"}, {"id": hour}, sent_at=f"2024-07-01 {hour}:00")
        documents.store_trips_once(spark, topic, collection.append, run)
        digest_files.append(
            set(Path(run.checkpoint, "recent-payloads").rglob("part-*"))
        )
    assert (
        digest_files[0] < digest_files[1]
        and spark.read.parquet(*map(str, digest_files[1] - digest_files[0])).count()
        == 2
    )

    send({"id": "behind"}, sent_at="2024-07-01 09:00")
    send({"id": "ahead"}, sent_at="2024-07-01 12:00")
    for _ in range(2):
        with pytest.raises(BadInputError, match="out of order"):
            documents.store_trips_once(spark, topic, collection.append, run)
    assert sorted(row.id for row in collection.read().collect()) == [
        "10",
        "11",
        "again",
    ]


def test_follow_mode_emits_messages_in_order_up_to_watermark(topic, run, send):
    for payload, sent_at in ((3, "2999-01-01"), (2, "2024-07-02"), (1, "1969-07-01")):
        send(payload, sent_at=sent_at)
    received = []
    single_batch_topic = replace(topic, files_per_batch=9)
    follow_run = replace(run, follow=True, time_limit=0, batch_bytes=1)
    for _ in range(3):
        assert not for_each_in_order(
            single_batch_topic, follow_run, lambda df, _: received.extend(df.collect())
        )
    assert [bytes(row.payload) for row in received] == [b"1", b"2"]


def test_topic_file_with_old_mtime_is_still_read(spark, topic, run, send, folder):
    send("fresh")
    ingest.archive_topic(topic, f"{folder}/archive", run)
    send("restored")
    for file in Path(topic.path).glob("*2-rows/part-*"):
        os.utime(file, (time.time() - 90 * 86_400,) * 2)
    assert ingest.archive_topic(topic, f"{folder}/archive", run)
    assert spark.read.parquet(f"{folder}/archive").count() == 2


def test_upsert_consumers_reject_invalid_messages_with_original_payload(
    spark, topic, run, send, folder
):
    send({"id": "1"}, winner("2024-03-01", 1, 60), b"junk")
    trip_rejects, winner_rejects = (
        rejects_table(spark, f"{folder}/{name}") for name in ("no-trips", "no-winners")
    )
    collection = documents.latest_trips_collection(spark, f"{folder}/trips")
    documents.upsert_trips(topic, collection, trip_rejects, run.branch("a"))
    winners.replace_winners(
        topic,
        winners_table(spark, f"{folder}/winners"),
        winner_rejects,
        run.branch("b"),
    )
    assert collect_multiset(
        trip_rejects.read().select("offset_no", "reason")
    ) == collect_multiset([(1, "no_id"), (2, "no_id")])
    expected_rejects = [(b'{"id": "1"}', "no_date"), (b"junk", "not_object")]
    assert collect_multiset(
        winner_rejects.read().select("payload", "reason")
    ) == collect_multiset(expected_rejects)


def test_station_windows_reject_late_and_early_trips_but_count_lagging_partition(
    spark, topic, run, send, folder
):
    windows = monitors.station_windows_table(spark, f"{folder}/windows")
    rejects = rejects_table(spark, f"{folder}/untimely")

    def make_departure(start_time):
        return {
            "start_station_id": "1",
            "start_date": parse_utc(start_time).isoformat(),
        }

    send(
        *map(make_departure, ["2024-07-09", "2024-07-08 23:59", "2024-07-10 00:01"]),
        sent_at="2024-07-10",
    )
    monitors.track_station_windows(topic, windows, rejects, run)
    assert [row.trips for row in windows.read().collect()] == [1] * 4
    assert collect_multiset(
        rejects.read().select("offset_no", "reason")
    ) == collect_multiset([(1, "late"), (2, "early")])

    send(make_departure("2024-07-01"), sent_at="2024-07-01")
    monitors.track_station_windows(topic, windows, rejects, run)
    assert [row.trips for row in windows.read().collect()] == [1] * 8


def test_drop_folder_lines_match_messages_that_arrive_later(
    spark, topic, run, tmp_path
):
    write_lines(
        tmp_path / "drop/a.csv", HEADER, csv_line("reported"), "", csv_line("never")
    )
    drop_folder = DropFolder(spark, str(tmp_path / "drop"))
    matches = delivery.matches_table(spark, str(tmp_path / "matches"))
    for message_count in range(3):
        delivery.match_deliveries(drop_folder, topic, matches, run)
        actual = delivery.current_matches(matches).drop("first_sent_at")
        assert collect_multiset(actual) == collect_multiset(
            [("a.csv", 2, "reported", message_count), ("a.csv", 4, "never", 0)]
        )
        topic.publish(make_messages_df(spark, [{"id": "reported"}]))


def test_busy_station_estimates_stay_within_error_bounds_when_summary_is_full(
    spark, topic, run, send, folder
):
    rng, threshold_divisor = random.Random(6), 10
    busy_stations = monitors.busy_stations_table(spark, f"{folder}/busy")
    exact_counts = Counter()
    for run_index, hot_station in enumerate(["early", "steady", "late", "late"]):
        stations = rng.choices(
            [hot_station, "steady"] * 20
            + [str(station_id) for station_id in range(40)],
            k=300,
        )
        exact_counts.update(stations)
        send(*({"start_station_id": station} for station in [*stations, None]))
        monitors.track_busy_stations(topic, busy_stations, run, threshold_divisor)
        if run_index == 1:
            remove_last_commit(run.checkpoint)

    estimates = {row.start_station_id: row for row in busy_stations.read().collect()}
    threshold = exact_counts.total() / threshold_divisor
    assert {
        station for station, count in exact_counts.items() if count >= 2 * threshold
    } <= set(estimates)
    for station, row in estimates.items():
        assert exact_counts[station] >= threshold
        assert (
            exact_counts[station] - threshold / 2
            < row.trips_estimate
            < exact_counts[station]
        )
        assert row.all_trips == exact_counts.total()
    assert (
        spark.read.parquet(f"{run.checkpoint}/summary/odd").count()
        <= 2 * threshold_divisor + 1
    )


VALID_JSON = [
    b'{\n "b": [1, 2.50, null],\r\n "text": "\\u00e9\\n\\ud83d\\udeb2" }',
    b'{"text": 5, "Text": "other"}',
    b'{"text": "first", "text": "last"}',
    b'[{"text": "nested"}]',
    b'"text"',
    b'"\\ud800"',
    b" null ",
    b"true",
    b"-1e400",
    b"123456789012345678901234567890123456789012345",
]
INVALID_JSON = [
    None,
    b"",
    b" ",
    b"1 2",
    b"1,2",
    b"1]",
    b"{}x",
    b"[1,]",
    b"NaN",
    b"'a'",
    b"01",
    b'"\xff"',
    b'{"text":',
]
INVALID_JSON += [b'1,"other":2', b'1],"other":[2', b'"', b'"tab\there"', b'"\\x"']


def test_json_inspection_normalizes_valid_json_and_flags_invalid(spark, tmp_path):
    payloads = VALID_JSON + INVALID_JSON
    make_messages_df(spark, payloads).write.parquet(
        str(tmp_path / "text_messages.parquet")
    )
    rows = collect_dicts(
        queries.json_stream_inspect(spark, str(tmp_path)).orderBy("offset_no")
    )
    kind_by_type = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    assert len(rows) == len(payloads)
    for payload, row in zip(VALID_JSON, rows):
        value = json.loads(payload, parse_float=Decimal)
        text = value.get("text") if isinstance(value, dict) else None
        assert row["kind"] == kind_by_type.get(type(value), "number")
        assert json.loads(row["json_text"], parse_float=Decimal) == value
        assert len(row["json_text"].splitlines()) == 1
        assert row["text_value"] == (text if isinstance(text, str) else None)
    for row in rows[len(VALID_JSON) :]:
        assert (row["kind"], row["json_text"], row["text_value"]) == (
            "invalid",
            None,
            None,
        )


def test_discover_fields_handles_deep_nesting_and_counts_invalid_json(spark):
    fields = discover_fields(
        make_messages_df(spark, [b"[" * 300 + b"1, 2" + b"]" * 300, *INVALID_JSON])
    )
    counts = {
        (row.json_path, row.kind): (row.occurrences, row.messages)
        for row in fields.collect()
    }
    assert counts["$" + "[]" * 300, "number"] == (2, 1)
    assert counts["$", "invalid"] == (len(INVALID_JSON), len(INVALID_JSON))
    assert len(counts) == 302


def test_valid_json_exceeding_parser_limits_is_accepted(spark):
    oversized_json = {
        "array": '[{"a":' * 6000 + '"]"' + "}]" * 6000,
        "number": "1" * 1001 + ".5",
        "object": json.dumps({'é"' * 30_000: "k" * 60_000}),
    }
    object_template = f'{{"{"k" * 50_001}":VALUE,"text":"[a]","duration":VALUE,"zip_code":VALUE,"id":7}}'
    nested_json = [
        object_template.replace("VALUE", value) for value in oversized_json.values()
    ]
    malformed_json = [
        oversized_json["array"][:-2] + "]}",
        oversized_json["number"] + ".",
        oversized_json["object"][:-2],
        nested_json[0] + "x",
    ]
    messages = make_messages_df(
        spark,
        [
            text.encode()
            for text in (*oversized_json.values(), *nested_json, *malformed_json)
        ],
    )

    inspected = collect_tuples(
        watch.inspect_json(messages).select("kind", "text_value")
    )
    assert inspected == [
        *((kind, None) for kind in oversized_json),
        *[("object", "[a]")] * 3,
        *[("invalid", None)] * 4,
    ]
    decoded = collect_tuples(
        decode_messages(messages, TEXT_BIKE_TRIP_SCHEMA).select(
            "id", "duration", "zip_code"
        )
    )
    assert decoded[3:] == [("7", None, None)] * 3 + [(None, None, None)] * 4


def test_discover_fields_does_not_hit_recursion_limit(spark):
    nested_json = b"[" * 12_000 + b'{"]": true}' + b"]" * 12_000
    fields = discover_fields(
        make_messages_df(
            spark,
            [
                nested_json,
                nested_json[:-1],
                nested_json + b"]",
                nested_json.replace(b"true", b"NaN"),
            ],
        )
    )
    expected = [("array", 12_000), ("object", 1), ("boolean", 1), ("invalid", 3)]
    assert collect_multiset(
        fields.groupBy("kind").sum("occurrences")
    ) == collect_multiset(expected)


def test_ordered_batch_reads_only_day_partitions_between_watermarks(topic, send, run):
    days = [f"2024-07-0{day_of_month}" for day_of_month in range(1, 5)]
    batch_reads = []
    for day in days:
        send({}, sent_at=day)

    def record_partitions(messages, batch):
        partitions = {
            Path(file).parent.name.removeprefix("day=")
            for file in messages.inputFiles()
        }
        batch_reads.append((messages.count(), sorted(partitions)))

    assert for_each_in_order(topic, replace(run, batch_bytes=1), record_partitions)
    assert batch_reads == [(1, days[:1]), (1, days[:2]), (1, days[1:3]), (1, days[2:])]


def test_alert_totals_persist_across_batches_and_are_not_broadcast(
    spark, topic, send, run, folder
):
    stored_winners = winners_table(spark, f"{folder}/winners")
    alerts = leaders.alerts_table(spark, f"{folder}/alerts")
    stored_winners.overwrite(
        spark.sql(
            "SELECT DATE '2024-06-30' AS max_date, 1L AS bike_id, 250 AS max_duration"
        )
    )
    for hour in range(3):
        trips = [
            {"start_date": "2024-06-30T12:00:00Z", "bike_id": bike_id, "duration": 100}
            for bike_id in "abb"
        ]
        send(*trips, sent_at=f"2024-07-01 0{hour}:00")
    with executions(spark) as sql_executions:
        assert leaders.alert_on_records(
            topic, stored_winners, alerts, replace(run, batch_bytes=1)
        )
    assert sorted(alerts.read().select("bike_id", "running_total").collect()) == [
        ("a", 300),
        ("b", 300),
    ]
    plans = "".join(execution.physicalPlanDescription() for execution in sql_executions)
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", plans)
    assert broadcast_inputs and not any(
        "bike_id" in columns for columns in broadcast_inputs
    )
