"""Test the CSV-reading jobs against the test warehouses' dirty lines, written out as CSV files."""

from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from spokeline.jobs import convert, reports
from spokeline.sources.drops import DropFolder
from tests.comparison import assert_matches_sql
from tests.samples import write_lines

UNTIED_WINNERS_SQL = """
    SELECT timezone('UTC', start_date)::DATE AS max_date, bike_id, trunc(sum(duration))::BIGINT AS max_duration
    FROM {{checked_lines}} WHERE fault IS NULL GROUP BY max_date, bike_id
    QUALIFY row_number() OVER (PARTITION BY max_date ORDER BY sum(duration) DESC, bike_id) = 1
"""


@pytest.fixture(params=["small_warehouse", "rough_warehouse"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def drop(tables, tmp_path):
    lines = sorted(
        pq.read_table(f"{tables}/trip_lines.parquet").to_pylist(),
        key=itemgetter("file_name", "line_no"),
    )
    for file_index, (_, file_lines) in enumerate(
        groupby(lines, itemgetter("file_name"))
    ):
        write_lines(
            tmp_path / f"drop/{file_index:04}.csv",
            *(line["line_text"] for line in file_lines),
        )
    return str(tmp_path / "drop")


def test_csv_to_parquet_preserves_all_rows(spark, tables, drop, folder):
    convert.convert_csv_to_parquet(spark, drop, f"{folder}/trips")
    expected_sql = (
        "SELECT * EXCLUDE (file_name, line_no, arrived_at) FROM {{typed_filed_trips}}"
    )
    assert_matches_sql(spark.read.parquet(f"{folder}/trips"), tables, expected_sql)


@pytest.mark.parametrize("write", [reports.write_report, reports.write_sql_report])
def test_report_includes_all_tied_winners(spark, tables, drop, folder, write):
    write(spark, drop, f"{folder}/report")
    expected_sql = "WITH rides AS {{filed_trips}} FROM {{winners_of_rides}}"
    assert_matches_sql(
        reports.read_report(spark, f"{folder}/report"), tables, expected_sql
    )


def test_strict_report_has_one_winner_per_day(spark, tables, drop, folder):
    reports.write_sole_winners(
        spark, DropFolder(spark, drop), f"{folder}/report", f"{folder}/bad"
    )
    assert_matches_sql(
        reports.read_sole_winners(spark, f"{folder}/report").drop("line"),
        tables,
        UNTIED_WINNERS_SQL,
    )
