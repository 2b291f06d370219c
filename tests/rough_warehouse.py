"""Generate a small test warehouse dominated by edge cases.

All data is synthetic, including the corrupt lines and payloads. Values are sampled from short lists and
timestamps at coarse intervals, so ties, duplicates and exact boundary values are frequent.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokeline.schemas import TRIP_COLUMNS
from spokeline.sources.warehouse import TABLE_SCHEMAS
from tests.samples import (
    HEADER,
    make_arrow_table,
    encode_payload,
    parse_utc,
    day,
    winner,
)

_STATIONS = ["1", "1", "1", "1", "1", "2", "10", "01", "", " 2", "é", "z"]
_NAMES = [
    "Café Nord",
    "Café Nord",
    " CAFÉ NORD ",
    "Quay, East",
    'The "Old" Mill',
    "a\\b",
    "",
    "  ",
    "🚲 Lane",
]
_DURATIONS = [
    60,
    60,
    60,
    120,
    120,
    1800,
    1860,
    0.25,
    59.75,
    0,
    -60,
    36000,
    86400,
    200000,
    3e9,
]
_NOT_FINITE = [float("nan"), float("inf"), float("-inf")]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"junk",
    b'{"id":"1","bike_id":',
    b"[1,2]",
    b"{}",
    b"null",
    b'"text"',
    b'{"id":"\xff"}',
]


class _DirtyDataGenerator(random.Random):
    def often(self, values: list) -> object:
        """Return a random element of `values`, or None with 7% probability."""
        return None if self.random() < 0.07 else self.choice(values)

    def time(self, start: datetime, days: int, step_minutes: int = 30) -> datetime:
        return start + timedelta(
            minutes=step_minutes * self.randrange(days * 1440 // step_minutes)
        )

    def trip(self, start: datetime) -> dict:
        end = start + timedelta(minutes=self.choice([-30, 0, 1, 2, 30, 30, 60, 1440]))
        column_choices = [
            ["hot", "", *(str(self.randrange(250)) for _ in range(4))],
            _DURATIONS,
            [start],
            _NAMES,
            _STATIONS,
            [end],
            _NAMES,
            _STATIONS,
            [7, 7, 7, 1, 2, 3, 10, -4, 2**40],
            ["Member", " member", "CASUAL", "Staff", "", " "],
            ["01234", "1234", "", "n/a"],
        ]
        return dict(zip(TRIP_COLUMNS, map(self.often, column_choices)))

    def trips(self) -> list[dict]:
        start_dates = [
            parse_utc("2024-02-27"),
            parse_utc("2024-02-27"),
            parse_utc("2024-03-08"),
            parse_utc("1969-12-29"),
        ]
        trips = [self.trip(self.time(self.choice(start_dates), 5)) for _ in range(500)]
        trips += [
            {**self.choice(trips), "duration": duration} for duration in _NOT_FINITE * 5
        ]
        trips += [
            {},
            {},
            {"start_station_id": "alone"},
            {"start_station_id": "x", "end_station_id": "y"},
        ]
        trips += [
            {
                **self.trip(parse_utc("2024-03-01 23:59:59.999999")),
                "zip_code": "two\r\nlines",
            }
        ]
        return trips + self.choices(trips, k=60)

    def csv_line(self) -> str:
        trip = self.trip(
            self.time(
                self.choice([parse_utc("2024-02-28"), parse_utc("2024-06-01")]), 3
            )
        )
        for column in ("start_date", "end_date"):
            if ts := trip[column]:
                unpadded = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute}"
                trip[column] = self.choice(
                    [
                        *[unpadded, f"{ts:%m/%d/%Y %H:%M}"] * 9,
                        "2/30/2024 8:00",
                        f"{ts:%F %T}",
                    ]
                )
        trip["duration"] = self.choice(
            [*[trip["duration"]] * 20, "1d", "12f", "--", "0x10"]
        )
        trip["bike_id"] = self.choice([*[trip["bike_id"]] * 8, "007", "B-7", "7.5"])
        buffer = io.StringIO()
        fields = [*trip.values(), "extra"][: self.choice([*[11] * 15, 12, 9, 2])]
        csv.writer(
            buffer, quoting=self.choice([*[csv.QUOTE_MINIMAL] * 9, csv.QUOTE_ALL])
        ).writerow(fields)
        return self.choice(
            [
                *[buffer.getvalue().rstrip("\r\n")] * 40,
                "",
                " \t",
                HEADER,
                "# export resumed",
            ]
        )

    def trip_lines(self) -> list[tuple]:
        files = {
            f"night {i}+é.csv": [HEADER, *(self.csv_line() for _ in range(40))]
            for i in range(7)
        }
        files |= {
            "_no_header.csv": [self.csv_line() for _ in range(150)],
            "blank first.csv": ["", "  ", HEADER.upper(), self.csv_line()],
            "only/header.csv": [HEADER],
            "only blank.csv": [""],
            "again.csv": files["night 0+é.csv"],
            "Reversed.csv": [HEADER, *files["night 0+é.csv"][:0:-1]],
        }
        rows = []
        for file_index, (file_name, lines) in enumerate(files.items()):
            arrived_at = self.time(
                parse_utc("2024-05-10" if file_index < 2 else "2024-05-31"), 6, 360
            )
            step = 30_000 if file_name == "again.csv" else 1
            rows += [
                (file_name, line_no * step, arrived_at, line)
                for line_no, line in enumerate(lines, 1)
            ]
        return rows

    def messages(self, records: list[tuple[datetime, object]]) -> list[tuple]:
        with_offsets = enumerate(sorted(records, key=lambda record: record[0]), 5)
        return [
            (self.choice([0, 0, 1, 4]), offset, ts, encode_payload(payload))
            for offset, (ts, payload) in with_offsets
        ]

    def trip_messages(self) -> list[tuple]:
        records = []
        for _ in range(400):
            start = self.time(parse_utc("2024-06-01"), 4)
            trip = self.trip(start)
            for column in ("start_date", "end_date"):
                if ts := trip[column]:
                    iso_with_offset = ts.astimezone(
                        timezone(timedelta(hours=9))
                    ).isoformat()
                    trip[column] = self.choice(
                        [
                            *[f"{ts:%FT%T}.000Z"] * 15,
                            iso_with_offset,
                            f"{ts:%FT%T}",
                            1717200000,
                        ]
                    )
            trip["duration"] = self.choice([*[trip["duration"]] * 15, "60", True])
            trip["bike_id"] = self.choice(
                [*[trip["bike_id"]] * 12, "7", "007", 7.5, [7], False]
            )
            sparse_trip = {
                column: value
                for column, value in trip.items()
                if value is not None or self.random() < 0.5
            }
            schema_mismatches = [
                winner("2024-06-01", 7, 60),
                {"max_date": None, "id": "9"},
                {"ID": "9"},
                {"zip_code": None},
            ]
            payload = self.choice(
                [
                    *[sparse_trip] * 8,
                    self.choice(_MALFORMED_PAYLOADS + schema_mismatches),
                ]
            )
            records.append(
                (
                    start
                    + timedelta(
                        hours=self.choice([0, 0.5, 1, 1, 2, 12, 24, 24.5, 60, -1])
                    ),
                    payload,
                )
            )
        for ts, payload in self.choices(records, k=40):
            for _ in range(self.randint(1, 3)):
                ts += self.choice(
                    [
                        timedelta(0),
                        timedelta(hours=20),
                        timedelta(days=1),
                        timedelta(1, 0, 1),
                    ]
                )
                records.append((ts, payload))
        return self.messages(records)

    def winner_messages(self) -> list[tuple]:
        dates = [
            *(f"2024-03-0{day_no}" for day_no in [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7]),
            "2024-02-30",
            "2024-3-1",
            5,
        ]
        dates += ["3/1/2024", "03/09/2024", "2/30/2024", " 3/1/2024"]
        bike_ids = [
            7,
            7,
            7,
            7,
            1,
            2,
            3,
            10,
            2**40,
            "7",
            "007",
            "-7",
            "1" * 19,
            7.0,
            2**64,
        ]
        durations = [
            100,
            100,
            100,
            200,
            200,
            -5,
            2**31 - 1,
            2**31,
            -(2**31) - 1,
            2**64,
            "100",
            1.5,
        ]
        winners = [
            winner(*map(self.often, (dates, bike_ids, durations))) for _ in range(300)
        ]
        return self.messages(
            [
                (self.time(parse_utc("2024-07-14"), 4, 480), payload)
                for payload in winners + _MALFORMED_PAYLOADS * 2
            ]
        )

    def text_messages(self) -> list[tuple]:
        def generate_json_value(depth: int) -> object:
            scalars = ["note", 'é "quoted"\n🚲', "", 1, -2.5, True, None]
            if depth == 0 or self.random() < 0.3:
                return self.choice(scalars)
            keys = self.sample(
                ["text", "Text", "a.b", "a/b", "größe", ""], self.randrange(4)
            )
            members = {key: generate_json_value(depth - 1) for key in keys}
            return members if self.random() < 0.7 else list(members.values())

        payloads = [
            *(generate_json_value(3) for _ in range(80)),
            *_MALFORMED_PAYLOADS,
            b"1 2",
            b'{"text":"a"} b',
            b'{\n "text" : "spaced"\r\n}',
        ]
        return self.messages(
            [(self.time(parse_utc("2024-06-01"), 3), payload) for payload in payloads]
        )

    def stored_winners(self) -> list[tuple]:
        dates = [
            "2023-01-01",
            "2024-02-28",
            "2024-03-01",
            "2024-03-02",
            "2024-06-01",
            "2024-06-02",
            "2024-06-03",
        ]
        rows = [
            (day(text), bike_id, self.often([100, 100, 200, 1980]))
            for text in dates
            for bike_id in (1, 2, 7, 99)
        ]
        return [
            *rows,
            (day("2024-06-04"), 1, None),
            (day("2024-06-04"), 2, None),
            (day("2024-02-27"), 7, 2**31 - 1),
        ]

    def events(self) -> pa.Table:
        values = [0.005, -0.005, 0.125, 1.0, 1.0, *_NOT_FINITE]
        timestamps = [self.time(datetime(2024, 3, 1), 20) for _ in range(200)]
        columns = {"ts": timestamps, "user_id": [1, 2, 3, None], "value": values}
        return pa.table(
            {
                name: [self.often(choices) for _ in timestamps]
                for name, choices in columns.items()
            }
        )


def write_dirty_warehouse(output_dir: Path, seed: int = 0) -> str:
    """Write each table as Parquet in random row order and return the warehouse path."""
    generator = _DirtyDataGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = getattr(generator, name)()
        pq.write_table(
            make_arrow_table(schema, generator.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
    pq.write_table(generator.events(), output_dir / "events.parquet")
    return str(output_dir)
