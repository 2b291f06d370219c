"""Tests for stage ordering, retries and failure recovery in flows."""

from dataclasses import replace

import pytest

from spokeline.plans.flows import (
    ServingConfig,
    relay_trip_files,
    serve_archive,
    serve_csv_files,
)
from spokeline.plans.stages import RetryPolicy
from spokeline.schemas import TEXT_BIKE_TRIP_SCHEMA
from spokeline.sources.batches import json_collection
from spokeline.sources.files import read_csv
from spokeline.sources.index import FileIndex
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.topics import FileTopic
from spokeline.streaming.runs import StreamRun
from tests.faults import fail_once
from tests.samples import (
    HEADER,
    parse_utc,
    collect_multiset,
    csv_line,
    day,
    make_trips_df,
    write_lines,
)


def test_failing_stage_aborts_flow_after_two_retries_ten_seconds_apart(monkeypatch):
    events = []
    monkeypatch.setattr("time.sleep", events.append)

    def failing_stage():
        events.append("broken")
        raise OSError

    with pytest.raises(OSError):
        RetryPolicy().run(
            {
                "a": lambda: events.append("first"),
                "b": failing_stage,
                "c": lambda: events.append("last"),
            }
        )
    assert events == ["first", "broken", 10, "broken", 10, "broken"]


def test_serve_archive_retries_failed_stage_and_can_be_rerun(
    spark, folder, monkeypatch
):
    rides = [("2024-03-01", 1, 60), ("2024-03-02", None, 90), ("2024-03-02", 2, 30)]
    trips = [
        {"start_date": parse_utc(start), "bike_id": bike, "duration": duration}
        for start, bike, duration in rides
    ]
    make_trips_df(spark, trips).write.parquet(f"{folder}/archive")
    serving = ServingConfig.under(spark, folder)
    fail_once(monkeypatch, KeyedTable, "upsert", on=serving.table)
    for run_count in (1, 2):
        serve_archive(spark, f"{folder}/archive", serving, RetryPolicy(delay=0))
        assert collect_multiset(serving.index.read()) == collect_multiset(
            [(day("2024-03-01"), 1, 60)]
        )
        assert [row.reason for row in serving.rejects.read().collect()] == [
            "no_bike"
        ] * run_count


def test_serve_csv_files_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    write_lines(tmp_path / "drop/a.csv", HEADER, csv_line(bike="007"))
    drop_dir = str(tmp_path / "drop")
    archive_dir = str(tmp_path / "archive")
    serving = ServingConfig.under(spark, str(tmp_path))
    fail_once(monkeypatch, FileIndex, "overwrite", on=serving.index)
    with pytest.raises(OSError):
        serve_csv_files(spark, drop_dir, archive_dir, serving, RetryPolicy(count=0))
    serve_csv_files(spark, drop_dir, archive_dir, serving, RetryPolicy(count=0))
    assert collect_multiset(serving.index.read()) == collect_multiset(
        [(day("2024-03-01"), 7, 60)]
    )
    assert serving.topic.read().count() == 1


def test_serve_csv_files_rejects_archive_it_did_not_create(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    with pytest.raises(FileExistsError):
        serve_csv_files(
            spark,
            str(tmp_path / "drop"),
            str(tmp_path / "archive"),
            ServingConfig.under(spark, str(tmp_path)),
        )


def test_relay_preserves_trips_in_drain_and_follow_modes(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    topic = FileTopic(spark, str(tmp_path / "topic"))
    collection = json_collection(
        spark, str(tmp_path / "collection"), TEXT_BIKE_TRIP_SCHEMA
    )
    drain_run = StreamRun(str(tmp_path / "checkpoints"))
    for file_name, run in {
        "a.csv": drain_run,
        "b.csv": replace(drain_run, follow=True, time_limit=10),
    }.items():
        write_lines(
            drop_dir / file_name,
            HEADER,
            csv_line(duration=0.1, bike="007"),
            ",,",
            '" é ",1e-7,1/1/0001 0:0,"a, b"',
        )
        relay_trip_files(spark, str(drop_dir), topic, collection.append, run)
        assert collect_multiset(collection.read()) == collect_multiset(
            read_csv(spark, str(drop_dir), TEXT_BIKE_TRIP_SCHEMA)
        )
