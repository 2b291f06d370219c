"""Line-level and file-level validation of incoming files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_null
from spokeline.functions.text import is_blank
from spokeline.functions.times import utc_day
from spokeline.operators.joins import lookup_join
from spokeline.operators.lines import (
    check_trip_lines,
    drop_header_lines,
    require_valid_lines,
    with_csv_fields,
)
from spokeline.operators.running import with_running_aggregates, total
from spokeline.schemas import LINE_POSITION, TRIP_SCHEMA, TRIP_COLUMNS
from spokeline.session import materialize
from spokeline.sources.drops import LineSource

_LINES_PER_SLICE_BITS = 16


def check_lines(source: LineSource, strict: bool = False) -> DataFrame:
    """Dry-run a strict load, returning each line's typed values and `fault`. If `strict`, raise on the first fault."""
    validated = check_trip_lines(drop_header_lines(source.lines()))
    if strict:
        require_valid_lines(validated)
    return validated.drop("arrived_at", "line_text")


def _summarize_file_contents(lines: DataFrame) -> DataFrame:
    """Compute each file's line and trip counts, arrival time, `header_ok` and content `fingerprint` in one pass.

    The 128-bit fingerprint is the XOR of the hashes of (position, line). It is sensitive to line order but can be
    aggregated in any order, so no task has to read a whole file and no text is shuffled.
    """
    hash_columns = ("high", "low")
    line_metadata = with_csv_fields(lines, TRIP_SCHEMA).select(
        *LINE_POSITION,
        "arrived_at",
        (~is_blank("line_text")).alias("is_filled"),
        (F.col("line_text") == ",".join(TRIP_COLUMNS)).alias("names_columns"),
        (all_null("duration") | all_null("start_date") | all_null("bike_id")).alias(
            "is_unusable"
        ),
        utc_day("start_date").alias("day"),
        *(F.xxhash64(F.lit(name), "line_text").alias(name) for name in hash_columns),
    )
    running_counts = {
        "position": total(F.lit(1)),
        "filled": total(F.col("is_filled").cast("int")),
    }
    slice_id = F.shiftright("line_no", _LINES_PER_SLICE_BITS)
    numbered = with_running_aggregates(
        materialize(line_metadata, "lines"),
        ["file_name"],
        ["line_no"],
        slice_id,
        through=running_counts,
    )
    is_trip = F.col("is_filled") & (F.col("filled") > 1)
    return numbered.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.bool_or(F.col("names_columns") & (F.col("filled") == 1)).alias("header_ok"),
        F.count_if(is_trip).alias("trips"),
        F.count_if(is_trip & F.col("is_unusable")).alias("unusable"),
        F.min(F.when(is_trip, F.col("day"))).alias("first_day"),
        F.max(F.when(is_trip, F.col("day"))).alias("last_day"),
        F.min("arrived_at").alias("arrived_at"),
        F.struct(
            *(
                F.bit_xor(F.xxhash64("position", name)).alias(name)
                for name in hash_columns
            )
        ).alias("fingerprint"),
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, total and unusable trips, date range and the file it duplicates, if any."""
    summaries = materialize(_summarize_file_contents(lines), "files")
    originals = summaries.groupBy("fingerprint").agg(
        F.min(F.struct("arrived_at", "file_name")).alias("original")
    )
    copy_of = F.nullif(F.col("original.file_name"), F.col("file_name"))
    report = lookup_join(summaries, originals, ["fingerprint"]).withColumn(
        "copy_of", copy_of
    )
    return report.drop("arrived_at", "fingerprint", "original")
