"""Parse the numbered lines of input files into typed rows, either leniently as CSV or strictly by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spokeline.errors import BadInputError
from spokeline.functions import all_not_null
from spokeline.functions.numbers import parse_number
from spokeline.functions.text import is_blank, null_if_empty, parse_field, split_fields
from spokeline.functions.times import CSV_TIME_FORMAT, parse_timestamp
from spokeline.operators.records import evaluate_once, flatten_struct
from spokeline.schemas import LINE_POSITION, TRIP_COLUMNS, build_schema
from spokeline.session import materialize

CSV_DIALECT = {
    # RFC 4180: quotes inside a quoted field are doubled, and leading and trailing whitespace is preserved.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_FIELD = r"""(?:"(?:[^"]++|"")*+")?[^,]*+,?"""


def with_csv_fields(
    lines: DataFrame, schema: StructType, time_format: str = CSV_TIME_FORMAT
) -> DataFrame:
    """Add the fields of `schema`, parsed by position from `line_text`. Empty, missing or malformed fields are null.

    Only lines containing a quote need the CSV parser. It fails on very wide rows, so extra fields are stripped first.
    """
    has_quotes = F.col("line_text").contains('"')
    num_fields = len(schema)
    string_schema = build_schema(
        **{f"field{position}": StringType() for position in range(num_fields)}
    )
    truncated_line = F.regexp_extract(
        "line_text", f"^(?:{_CSV_FIELD}){{{num_fields}}}", 0
    )
    csv_struct = F.when(
        has_quotes,
        F.from_csv(truncated_line, string_schema.simpleString(), CSV_DIALECT),
    )
    parsed = evaluate_once(lines, "_quoted", csv_struct)
    quoted = F.array(*(f"_quoted.{name}" for name in string_schema.names))
    split = evaluate_once(
        parsed,
        "_fields",
        F.when(has_quotes, quoted).otherwise(F.split("line_text", ",", num_fields + 1)),
    )
    typed_fields = (
        parse_field(
            null_if_empty(F.get("_fields", position)), field.dataType, time_format
        ).alias(field.name)
        for position, field in enumerate(schema)
    )
    return split.select(*lines.columns, *typed_fields)


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header, taken to be its first non-blank line regardless of content.

    Header positions are materialized first so that Spark knows their size and can avoid shuffling the lines.
    """
    non_blank = lines.filter(~is_blank("line_text"))
    headers = non_blank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return non_blank.join(
        materialize(headers, "headers"), list(LINE_POSITION), "left_anti"
    )


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the data lines with the fields of `schema` added, using the same conversions as the CSV file reader."""
    return with_csv_fields(filter_data_lines(lines), schema)


def first_line(lines: DataFrame) -> Column:
    """Return the text of the first line of the first file as a scalar subquery."""
    return lines.orderBy(*LINE_POSITION).select("line_text").limit(1).scalar()


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every line that equals the first line of the first file."""
    return lines.filter(F.col("line_text") != first_line(lines))


def check_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse the fields required for a strict load and record each line's first validation error in `fault`.

    Lines are split on every comma, so a quoted comma shifts the fields after it. `fault` is "short" (too
    few fields), the name of a field that failed to parse, or null for a valid line.
    """
    split = evaluate_once(lines, "_fields", split_fields("line_text"))
    raw_fields = {
        name: F.get("_fields", position) for position, name in enumerate(TRIP_COLUMNS)
    }
    values = F.struct(
        F.size("_fields").alias("field_count"),
        parse_number(raw_fields["duration"]).alias("duration"),
        parse_timestamp(raw_fields["start_date"]).alias("start_date"),
        parse_timestamp(raw_fields["end_date"]).alias("end_date"),
        raw_fields["bike_id"].alias("bike_id"),
    )
    fault = F.when(F.col("field_count") < len(TRIP_COLUMNS), "short")
    for name in ("duration", "start_date", "end_date"):
        fault = fault.when(F.col(name).isNull(), name)
    parsed = evaluate_once(split, "_values", values).drop("_fields")
    return flatten_struct(parsed, "_values").withColumn("fault", fault)


def require_valid_lines(checked: DataFrame) -> None:
    """Raise `BadInputError` with the file and line number of the first invalid line from `check_trip_lines`."""
    invalid_row = (
        checked.filter(all_not_null("fault"))
        .select(*LINE_POSITION, "fault")
        .orderBy(*LINE_POSITION)
        .first()
    )
    if invalid_row:
        raise BadInputError(
            f"{invalid_row.file_name}, line {invalid_row.line_no}: fault '{invalid_row.fault}'"
        )
