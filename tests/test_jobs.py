"""Tests for batch job output, input validation and rerun behavior."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokeline.errors import BadInputError, SchemaConflictError
from spokeline.jobs import amendments, convert, reports, serving
from spokeline.operators.leaders import daily_winners
from spokeline.quality.files import check_lines
from spokeline.quality.trips import profile, split_by_validity
from spokeline.schemas import WINNER_SCHEMA, WINNER_COLUMNS
from spokeline.sources.drops import DropFolder
from spokeline.sources.files import SchemaDifference
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.winners import winners_index, winners_table
from spokeline.streaming.runs import StreamRun
from tests.faults import fail_once
from tests.samples import (
    HEADER,
    parse_utc,
    collect_multiset,
    csv_line,
    day,
    make_df,
    make_trips_df,
    write_lines,
)

MARCH_1, MARCH_2, MARCH_3 = (day(f"2024-03-0{number}") for number in (1, 2, 3))


def make_ride(trip_id, start, bike_id, duration):
    return {
        "id": trip_id,
        "start_date": start and parse_utc(start),
        "bike_id": bike_id,
        "duration": duration,
    }


@pytest.fixture
def drop(tmp_path):
    write_lines(
        tmp_path / "drop/a.csv",
        HEADER,
        csv_line(bike="007"),
        csv_line(bike=7),
        csv_line(bike=8, duration=5),
    )
    return str(tmp_path / "drop")


@pytest.fixture
def archive(spark, folder):
    rides = [
        make_ride("moved", "2024-03-01 08:00", 1, 500),
        make_ride("moved", "2024-03-01 08:00", 1, 500),
        make_ride("second", "2024-03-01 09:00", 2, 100),
        make_ride(None, "2024-03-03 09:00", 3, 50),
        make_ride("undated", None, 4, 10),
    ]
    make_trips_df(spark, rides).write.parquet(f"{folder}/archive")
    return f"{folder}/archive"


def test_conversion_writes_requested_number_of_files(spark, drop, tmp_path):
    convert.convert_csv_to_parquet(spark, drop, str(tmp_path / "table"), files=2)
    assert len(list(tmp_path.glob("table/part-*"))) == 2


@pytest.mark.parametrize("write", [reports.write_report, reports.write_sql_report])
def test_rerun_overwrites_report(spark, drop, folder, write):
    write(spark, drop, f"{folder}/report")
    assert collect_multiset(
        reports.read_report(spark, f"{folder}/report")
    ) == collect_multiset([(MARCH_1, "007", 60), (MARCH_1, "7", 60)])
    write_lines(Path(drop, "b.csv"), HEADER, csv_line(bike="", duration=61.5))
    write(spark, drop, f"{folder}/report")
    assert collect_multiset(
        reports.read_report(spark, f"{folder}/report")
    ) == collect_multiset([(MARCH_1, None, 61)])


def test_registered_trips_view_is_queryable(spark, drop):
    reports.register_trips_view(spark, drop, "offered", "id STRING, duration DOUBLE")
    assert spark.sql("SELECT sum(duration) FROM offered").first()[0] == 125


def test_malformed_line_raises_in_strict_mode_and_is_quarantined_otherwise(
    spark, drop, folder
):
    write_lines(Path(drop, "b.csv"), HEADER, csv_line(bike=9), csv_line(duration="n/a"))
    source = DropFolder(spark, drop)
    report_path = f"{folder}/report"
    with pytest.raises(BadInputError, match="b.csv, line 3: fault 'duration'"):
        reports.write_sole_winners(spark, source, report_path)
    with pytest.raises(BadInputError, match="b.csv, line 3"):
        check_lines(source, strict=True)
    assert not Path(report_path).exists()

    reports.write_sole_winners(spark, source, report_path, quarantine=f"{folder}/bad")
    assert (
        "".join(part.read_text() for part in Path(report_path).glob("part-*"))
        == "2024-03-01,007,60\n"
    )
    assert collect_multiset(spark.read.parquet(f"{folder}/bad")) == collect_multiset(
        [("b.csv", 3, csv_line(duration="n/a"), "duration")]
    )

    with pytest.raises(FileExistsError):
        reports.write_sole_winners(
            spark, source, report_path, quarantine=f"{folder}/other"
        )
    assert not Path(folder, "other").exists()


def test_partition_by_day_overwrites_only_requested_partitions(
    spark, archive, tmp_path
):
    table_path = tmp_path / "by_day"
    convert.partition_by_day(spark, archive, str(table_path), rows_per_file=2)
    assert len(list(table_path.glob("trip_date=2024-03-01/part-*"))) == 2
    null_partition_files = set(table_path.glob("*DEFAULT*/part-*"))

    corrected = [
        make_ride("new", "2024-03-01 10:00", 5, 1),
        make_ride("other day", "2024-03-02 10:00", 5, 1),
    ]
    make_trips_df(spark, corrected).write.parquet(str(tmp_path / "corrected"))
    convert.partition_by_day(
        spark, str(tmp_path / "corrected"), str(table_path), days=[MARCH_1, MARCH_3]
    )
    rewritten = convert.read_by_day(spark, str(table_path)).select("id", "trip_date")
    assert collect_multiset(rewritten) == collect_multiset(
        [("new", MARCH_1), ("undated", None)]
    )
    assert null_partition_files and null_partition_files <= set(
        table_path.glob("*/part-*")
    )


def test_schema_drift_is_reported_and_reconciled_unless_strict(spark, archive, folder):
    legacy_archive = f"{folder}/old"
    target = f"{folder}/unified"
    spark.read.parquet(archive).withColumn("bike_id", F.lpad("bike_id", 3, "0")).drop(
        "zip_code"
    ).write.parquet(legacy_archive)
    with pytest.raises(SchemaConflictError):
        convert.unify_archives(spark, [archive, legacy_archive], target, strict=True)

    report = convert.unify_archives(spark, [archive, legacy_archive], target)
    expected_drift = [
        SchemaDifference("bike_id", "string", "bigint"),
        SchemaDifference("zip_code", None, "string"),
    ]
    assert report == {archive: [], legacy_archive: expected_drift}
    unified = (
        spark.read.parquet(target)
        .filter("id = 'second'")
        .select("bike_id", "stored_as")
    )
    assert collect_multiset(unified) == collect_multiset([(2, "integer"), (2, "text")])


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, archive, tmp_path, monkeypatch
):
    write_lines(
        tmp_path / "new/a.csv",
        HEADER,
        csv_line("moved", 1),
        csv_line("", 2),
        csv_line("moved", 3),
    )
    source = DropFolder(spark, str(tmp_path / "new"))
    ledger = amendments.get_ledger_table(spark, str(tmp_path / "ledger"))
    quarantine = amendments.get_quarantine_table(spark, str(tmp_path / "quarantine"))
    amendments.open_ledger(archive, ledger)

    fail_once(monkeypatch, KeyedTable, "upsert", on=ledger)
    with pytest.raises(OSError):
        amendments.merge_files(source, ledger, quarantine)
    for _ in range(2):
        amendments.merge_files(source, ledger, quarantine)
        merged = amendments.read_ledger_trips(ledger).select(
            "id", "duration", "source_file"
        )
        unchanged_rows = [
            ("second", 100, None),
            (None, 50, None),
            ("undated", 10, None),
        ]
        assert collect_multiset(merged) == collect_multiset(
            [("moved", 3, "a.csv"), *unchanged_rows]
        )
        assert collect_multiset(
            quarantine.read().drop("line_text")
        ) == collect_multiset([("a.csv", 3, "no_id")])


def test_refresh_rewrites_only_affected_days(spark, archive, tmp_path, monkeypatch):
    source = DropFolder(spark, str(tmp_path / "new"))
    run = StreamRun(str(tmp_path / "checkpoint"))
    ledger = amendments.get_ledger_table(spark, str(tmp_path / "ledger"))
    winners = amendments.get_ledger_winners_table(spark, str(tmp_path / "won"))
    amendments.open_ledger(archive, ledger, winners)

    write_lines(tmp_path / "new/1.csv", HEADER, csv_line("moved", 7, "3/2/2024 8:00"))
    fail_once(monkeypatch, KeyedTable, "replace", on=winners)
    with pytest.raises(StreamingQueryException):
        amendments.refresh_winners(source, ledger, winners, run)
    amendments.refresh_winners(source, ledger, winners, run)
    assert collect_multiset(winners.read()) == collect_multiset(
        [(MARCH_1, 2, 100), (MARCH_2, 1, 7), (MARCH_3, 3, 50)]
    )

    write_lines(tmp_path / "new/2.csv", HEADER, csv_line("moved", 900, "3/1/2024 8:00"))
    amendments.refresh_winners(source, ledger, winners, run)
    assert collect_multiset(winners.read()) == collect_multiset(
        daily_winners(ledger.read())
    )
    rewritten = spark.read.parquet(*map(str, tmp_path.glob("won/_changes/0*")))
    assert {row.max_date for row in rewritten.collect()} == {MARCH_1, MARCH_2}


def test_sync_index_applies_only_changes_and_is_idempotent(spark, folder):
    table = winners_table(spark, f"{folder}/table")
    index = winners_index(spark, f"{folder}/index")
    expected = [(MARCH_1, 1, None), (MARCH_1, 2, None), (MARCH_2, 1, 30)]
    table.overwrite(make_df(spark, WINNER_SCHEMA, expected))
    index.overwrite(
        make_df(
            spark,
            WINNER_SCHEMA,
            [(MARCH_1, 1, None), (MARCH_1, 2, 20), (MARCH_3, 1, 40)],
        )
    )
    assert collect_multiset(serving.sync_index(table, index)) == collect_multiset(
        [
            (MARCH_1, 2, "update", 20, None),
            (MARCH_2, 1, "create", None, 30),
            (MARCH_3, 1, "delete", 40, None),
        ]
    )
    assert collect_multiset(index.read()) == collect_multiset(expected)
    assert serving.sync_index(table, index).isEmpty()


def test_purge_removes_all_stale_winners(spark, folder):
    table = winners_table(spark, folder)
    expected = [(MARCH_1, 1, 9), (MARCH_1, 2, 9), (MARCH_2, 1, None)]
    table.overwrite(make_df(spark, WINNER_SCHEMA, [*expected, (MARCH_1, 3, None)]))
    table.upsert(
        make_df(spark, WINNER_SCHEMA, [(MARCH_1, 4, 8)]).withColumn(
            "sent_at", F.current_timestamp()
        )
    )
    serving.purge_winners(table)
    assert collect_multiset(table.read().select(*WINNER_COLUMNS)) == collect_multiset(
        expected
    )
    assert serving.find_stale_winners(table.read()).isEmpty()


def test_strict_validation_fails_before_writing(spark, tmp_path):
    with pytest.raises(BadInputError, match="no_bike"):
        split_by_validity(
            make_trips_df(spark, [{"id": "1"}]),
            str(tmp_path / "a"),
            str(tmp_path / "b"),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_profile_of_empty_table_includes_every_column(spark):
    assert collect_multiset(
        profile(make_df(spark, "name string, size int", []))
    ) == collect_multiset(
        [("name", 0, 0, 0, 0, 0, None), ("size", 0, 0, 0, 0, None, None)]
    )
