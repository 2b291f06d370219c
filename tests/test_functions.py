"""Example-based tests for column functions and the JSON codec. The malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from spokeline.functions.numbers import INT_MAX, INT_MIN, parse_number, truncate_to_int
from spokeline.functions.payloads import payload_text
from spokeline.functions.text import (
    normalize_nfc,
    trim_and_lowercase,
    join_fields,
    split_fields,
)
from spokeline.functions.times import (
    DAY,
    parse_iso_timestamp,
    parse_timestamp,
    shift_timestamp,
    utc_day,
    utc_hour,
)
from spokeline.operators.records import (
    decode_messages,
    encode_messages,
    flatten_struct,
    project,
)
from spokeline.schemas import (
    TEXT_BIKE_TRIP_SCHEMA,
    WINNER_SCHEMA,
    WINNER_COLUMNS,
    WINNER_MESSAGE_SCHEMA,
)
from tests.samples import (
    parse_utc,
    day,
    make_df,
    make_messages_df,
    make_trips_df,
    collect_tuples,
    winner,
)


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, input_type, cases):
        input_df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
        assert (
            dict(
                zip(
                    cases,
                    (
                        row[0]
                        for row in collect_tuples(input_df.select(column_fn("given")))
                    ),
                )
            )
            == cases
        )

    return assert_cases


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"60": 60.0, "-0.25": -0.25, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0}
    invalid = dict.fromkeys(
        ["", "1d", "12f", "0x10", "NaN", "Infinity", "1e999", "12 min", "--", None]
    )
    check(parse_number, "string", valid | invalid)


def test_truncate_to_int_rounds_toward_zero_and_clamps(check):
    cases = {
        10.9: 10,
        -10.9: -10,
        3e9: INT_MAX,
        -3e9: INT_MIN,
        float("inf"): INT_MAX,
        float("nan"): None,
        None: None,
    }
    check(truncate_to_int, "double", cases)
    check(
        lambda col: truncate_to_int(col, "bigint"),
        "double",
        {3e9 + 0.5: 3_000_000_000, 1e30: 2**63 - 1},
    )


def test_parse_timestamp_assumes_utc_and_returns_null_for_invalid_input(check):
    valid = {
        "3/1/2024 8:5": parse_utc("2024-03-01 08:05"),
        "03/01/2024 08:05": parse_utc("2024-03-01 08:05"),
        "3/10/2024 2:30": parse_utc("2024-03-10 02:30"),
    }
    invalid = [
        "2/30/2024 1:00",
        "3/1/2024 24:00",
        "2024-03-01 08:05:00",
        "1/1/99999999 1:1",
        "3/1/2024",
        "",
    ]
    check(parse_timestamp, "string", valid | dict.fromkeys(invalid))
    check(
        lambda col: parse_timestamp(col, "d.M.yyyy H:mm"),
        "string",
        {"1.3.2024 8:05": parse_utc("2024-03-01 08:05")},
    )


def test_parse_iso_timestamp_requires_time_zone(check):
    instant = parse_utc("2024-06-01 00:03")
    equivalent = [
        "2024-06-01T00:03:00.000Z",
        "2024-06-01T09:03:00+09:00",
        "2024-05-31T17:03:00-0700",
        "2024-06-01T02:03+02",
    ]
    invalid = [
        "2024-06-01T00:03:00",
        "2024-06-01",
        "2024-02-30T00:03:00Z",
        "2024-06-01T00:03:00+99:00",
    ]
    check(
        parse_iso_timestamp,
        "string",
        dict.fromkeys(equivalent, instant) | dict.fromkeys(invalid),
    )


def test_time_functions_use_utc_before_and_after_epoch(check):
    check(
        utc_day,
        "timestamp",
        {
            parse_utc("2024-03-01"): day("2024-03-01"),
            parse_utc("1969-12-31 23:59"): day("1969-12-31"),
        },
    )
    check(
        utc_hour,
        "timestamp",
        {parse_utc("1969-12-31 23:59:59.5"): parse_utc("1969-12-31 23:00"), None: None},
    )
    check(
        lambda col: shift_timestamp(col, DAY),
        "timestamp",
        {parse_utc("2024-03-09 12:00"): parse_utc("2024-03-10 12:00")},
    )


def test_split_fields_keeps_empty_fields_and_ignores_quotes(check):
    check(
        split_fields, "string", {"": [""], "a,,": ["a", "", ""], '"a,b"': ['"a', 'b"']}
    )
    check(lambda col: split_fields(col, "|"), "string", {"a|b.c|": ["a", "b.c", ""]})


def test_join_fields_writes_null_as_empty_field(spark):
    df = make_df(spark, WINNER_SCHEMA, [(day("2024-03-01"), None, 7)])
    assert collect_tuples(df.select(join_fields(*WINNER_COLUMNS))) == [
        ("2024-03-01,,7",)
    ]


def test_text_variants_normalize_to_same_key(check):
    check(
        lambda col: normalize_nfc(trim_and_lowercase(col)),
        "string",
        {" CAFÉ ": "café", "Café": "café", "  ": None},
    )


def test_payload_text_decodes_only_valid_utf8(check):
    check(
        payload_text, "binary", {"é".encode(): "é", b"": "", b"\xc3(": None, None: None}
    )


def test_projection_and_flattening(spark):
    nested_df = make_df(
        spark, "a int, inner struct<b: int, c: int>, d int", [(1, {"b": 2, "c": 3}, 4)]
    )
    flat_df = flatten_struct(nested_df, "inner")
    assert flat_df.columns == ["a", "b", "c", "d"]
    assert project(
        flat_df, {"first": "a", "sum": F.col("b") + F.col("c")}
    ).first().asDict() == {"first": 1, "sum": 5}


def test_encode_messages_writes_compact_json_and_omits_nulls(spark):
    trips = make_trips_df(
        spark,
        [
            {"id": "", "start_date": parse_utc("2024-03-01 08:05:00.123456")},
            {"duration": float("nan")},
        ],
    )
    assert collect_tuples(encode_messages(trips)) == [
        (b'{"id":"","start_date":"2024-03-01T08:05:00.123Z"}',),
        (b"{}",),
    ]


def test_decode_messages_nulls_mistyped_fields_and_keeps_valid_ones(spark):
    march_1 = day("2024-03-01")
    cases = [
        (winner("2024-03-01", 1, 2**40), (march_1, 1, 2**40)),
        ({"max_date": "2024-03-01", "extra": 1, "Bike_Id": 2}, (march_1, None, None)),
        (winner("2024-03-01", "1", 100.0), (march_1, None, None)),
        (winner("2024-03-01T00:00:00", 2**63, 5), (None, None, 5)),
        ([winner("2024-03-01", 1, 100)], (None, None, None)),
        (b'{"max_date":"2024-03-01","bike_id":1', (None, None, None)),
        (b'{"bike_id":1,"max_date":"\\q}', (None, None, None)),
        (b'{"bike_id":1,"note":"\xff"}', (None, None, None)),
        (None, (None, None, None)),
    ]
    decoded = decode_messages(
        make_messages_df(spark, [payload for payload, _ in cases]),
        WINNER_MESSAGE_SCHEMA,
    )
    assert collect_tuples(decoded.select(*WINNER_COLUMNS)) == [
        expected for _, expected in cases
    ]


def test_string_fields_accept_only_json_strings_and_integers(spark):
    values = ["007", "", "true", 7, -7, 10**25, 7.5, 7.0, True, [7], {"a": 1}, None]
    decoded = decode_messages(
        make_messages_df(spark, [{"bike_id": value} for value in values]),
        TEXT_BIKE_TRIP_SCHEMA,
    )
    assert [row.bike_id for row in decoded.collect()] == [
        "007",
        "",
        "true",
        "7",
        "-7",
        str(10**25),
        *[None] * 6,
    ]
