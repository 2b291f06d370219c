"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spokeline.schemas import (
    MESSAGE_SCHEMA,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    Schema,
    as_struct,
)

HEADER = ",".join(TRIP_COLUMNS)

day = date.fromisoformat


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string and set its time zone to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: Schema, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = as_struct(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: Schema, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), as_struct(schema))


def make_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, TRIP_SCHEMA, rows)


def encode_payload(payload: object) -> bytes | None:
    """Serialize a payload as JSON, passing bytes and None through unchanged."""
    return (
        payload
        if payload is None or isinstance(payload, bytes)
        else json.dumps(payload).encode()
    )


def make_messages_df(
    spark: SparkSession,
    payloads: list,
    sent_at: str = "2024-07-01",
    first_offset: int = 0,
) -> DataFrame:
    """Build a DataFrame of messages with the same topic partition and timestamp."""
    with_offsets = enumerate(payloads, first_offset)
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            (0, offset, parse_utc(sent_at), encode_payload(payload))
            for offset, payload in with_offsets
        ],
    )


def winner(max_date: str, bike_id: object, max_duration: object) -> dict:
    return {"max_date": max_date, "bike_id": bike_id, "max_duration": max_duration}


def csv_line(
    trip_id: str = "1",
    duration: object = 60,
    start: str = "3/1/2024 8:05",
    bike: object = 1,
) -> str:
    return f"{trip_id},{duration},{start},North,1,3/9/2024 9:00,South,2,{bike},Member,01234"


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(rows: DataFrame | list) -> Counter:
    """Collect rows into a multiset, ignoring order but preserving duplicate counts."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)
