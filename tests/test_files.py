"""Tests for file readers and writers. The malformed lines are synthetic."""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spokeline.errors import SchemaConflictError
from spokeline.operators.lines import parse_csv_lines
from spokeline.schemas import TEXT_BIKE_TRIP_SCHEMA, TRIP_SCHEMA, TRIP_COLUMNS
from spokeline.sources import files
from spokeline.sources.drops import DropFolder
from tests.samples import (
    HEADER,
    make_arrow_table,
    parse_utc,
    collect_multiset,
    csv_line,
    make_df,
    write_lines,
)


@pytest.fixture
def drop(tmp_path):
    write_lines(
        tmp_path / "drop/a.csv",
        "",
        " \t",
        "any first line is the header",
        csv_line("padded", bike="007"),
        csv_line("label", bike="B-7", duration="12 min", start="2/30/2024 8:00"),
        "",
        HEADER,
        "short,5",
        csv_line("long") + ",extra,fields",
        '"quoted","1.5","3/1/2024 8:05"," Quay, East ",""',
    )
    write_lines(tmp_path / "drop/b.csv", HEADER)
    return str(tmp_path / "drop")


def test_read_csv_keeps_rows_with_malformed_fields(spark, drop):
    start = parse_utc("2024-03-01 08:05")
    trips = files.read_csv(spark, drop, TRIP_SCHEMA).select(
        "id", "duration", "start_date", "start_station_name", "bike_id"
    )
    assert collect_multiset(trips) == collect_multiset(
        [
            ("padded", 60, start, "North", 7),
            ("label", None, None, "North", None),
            ("id", None, None, "start_station_name", None),
            ("short", 5, None, None, None),
            ("long", 60, start, "North", 1),
            ("quoted", 1.5, start, " Quay, East ", None),
        ]
    )
    assert {"007", "B-7"} < {
        row.bike_id
        for row in files.read_csv(spark, drop, TEXT_BIKE_TRIP_SCHEMA).collect()
    }


def test_malformed_and_oversized_lines_each_produce_one_row(spark, tmp_path):
    wide_lines = [csv_line(trip_id) + "," * 200_000 for trip_id in ("wide", '"wide"')]
    lines = [
        *wide_lines,
        f'"{"," * 200_000}",5',
        "x" * 2_000_000,
        '"unclosed,5',
        "#comment,5",
        "\0,5",
        "ends\\",
        '"a"b,5',
    ]
    write_lines(tmp_path / "odd.csv", HEADER, *lines)
    from_files = files.read_csv(spark, str(tmp_path), TRIP_SCHEMA)
    from_lines = parse_csv_lines(
        DropFolder(spark, str(tmp_path)).lines(), TRIP_SCHEMA
    ).select(*TRIP_COLUMNS)
    assert collect_multiset(from_files).total() == len(lines)
    assert collect_multiset(from_files) == collect_multiset(from_lines)
    assert [row.zip_code for row in from_files.collect() if row.id == "wide"] == [
        "01234"
    ] * 2


def test_parse_csv_lines_matches_read_csv(spark, drop):
    from_lines = parse_csv_lines(DropFolder(spark, drop).lines(), TRIP_SCHEMA).select(
        *TRIP_COLUMNS
    )
    assert collect_multiset(from_lines) == collect_multiset(
        files.read_csv(spark, drop, TRIP_SCHEMA)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    root = tmp_path / "drop box"
    line_counts = {"big.csv": 600, "depot 1/é+%20.csv": 3, "depot 2/é+%20.csv": 4}
    for name, count in line_counts.items():
        write_lines(
            root / name,
            *(f"line {number}" if number % 7 else "" for number in range(1, count + 1)),
        )
    (root / "packed.csv.gz").write_bytes(gzip.compress(b"line 1\r\nline 2"))
    assert (
        files.read_text(spark, str(root))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )

    expected = [
        (name, number, f"line {number}" if number % 7 else "")
        for name, count in (line_counts | {"packed.csv.gz": 2}).items()
        for number in range(1, count + 1)
    ]
    assert collect_multiset(
        DropFolder(spark, str(root)).lines().drop("arrived_at")
    ) == collect_multiset(expected)
    assert {
        row.file_name
        for row in DropFolder(spark, str(root / "big.csv")).lines().collect()
    } == {"big.csv"}


def test_csv_round_trip_preserves_text_except_newlines_and_empty_strings(spark, folder):
    rng = random.Random(4)
    alphabet = "\",\\ \t#'aé🚲\r\n"
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(3000)
    ]
    schema = "a string, b string, c string"
    files.write_csv(make_df(spark, schema, rows), folder, files=3)
    expected = [
        tuple(text.replace("\r", " ").replace("\n", " ") or None for text in row)
        for row in rows
    ]
    assert collect_multiset(files.read_csv(spark, folder, schema)) == collect_multiset(
        expected
    )
    assert [
        part.read_text().splitlines()[0] for part in Path(folder).glob("part-*")
    ] == ["a,b,c"] * 3


def test_type_conflict_raises_even_for_unused_column(spark, folder):
    make_df(spark, "id string, bike_id string", [("1", "7")]).write.parquet(
        f"{folder}/text"
    )
    make_df(spark, "id string, bike_id int", [("1", 7)]).write.parquet(
        f"{folder}/narrow"
    )
    with pytest.raises(
        SchemaConflictError, match="bike_id is stored as string but declared as bigint"
    ):
        files.read_parquet(spark, f"{folder}/text", TRIP_SCHEMA)
    assert collect_multiset(
        files.read_parquet(spark, f"{folder}/narrow", TRIP_SCHEMA).select(
            "bike_id", "zip_code"
        )
    ) == collect_multiset([(7, None)])


@pytest.mark.parametrize("write", [files.write_parquet, files.write_text])
def test_write_is_atomic_and_never_overwrites_existing_output(spark, tmp_path, write):
    target = tmp_path / "out"
    df = make_df(spark, "line string", [("a",), ("b",)])
    with pytest.raises(SparkRuntimeException):
        write(
            df.select(
                F.when(F.col("line") == "a", "a").otherwise(F.raise_error("broken"))
            ),
            str(target),
        )
    assert not target.exists()

    write(df, str(target), files=1)
    original_contents = {part: part.read_bytes() for part in target.iterdir()}
    with pytest.raises(FileExistsError):
        write(df.limit(1), str(target))
    assert {part: part.read_bytes() for part in target.iterdir()} == original_contents


def test_read_parquet_validates_every_footer_and_allows_type_widening(spark, folder):
    for bike_type in ("int", "bigint"):
        make_df(spark, f"bike_id {bike_type}", [(1,), (2,)]).repartition(
            2
        ).write.parquet(folder, mode="append")
    assert collect_multiset(
        files.read_parquet(spark, folder, TRIP_SCHEMA).select("bike_id")
    ) == collect_multiset([(1,), (2,)] * 2)
    pq.write_table(
        make_arrow_table("zip_code bigint", [(1234,)]), f"{folder}/zz-last.parquet"
    )
    with pytest.raises(SchemaConflictError, match="zip_code is stored as bigint"):
        files.read_parquet(spark, folder, TRIP_SCHEMA)
