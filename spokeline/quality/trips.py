"""Deduplication, validation and profiling of the trip archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, TimestampType

from spokeline.errors import BadInputError
from spokeline.functions import all_null, all_not_null
from spokeline.functions.numbers import is_finite
from spokeline.functions.text import null_if_empty
from spokeline.functions.times import seconds_between
from spokeline.operators.salting import salted_lookup_join
from spokeline.schemas import TRIP_COLUMNS
from spokeline.session import materialize
from spokeline.sources.files import replace_parquet

# Timestamps have minute precision, so the elapsed time may differ from the duration by this many seconds.
CLOCK_TOLERANCE_SECONDS = 60


def _dedup_sort_key() -> Column:
    """Build the sort key that ranks a trip's versions: latest end, longest duration, smallest values; nulls last."""
    descending = {
        "end_date": [-F.unix_micros("end_date")],
        "duration": [~F.isnan("duration"), -F.col("duration")],
    }
    criteria = descending | {
        name: [F.col(name)] for name in TRIP_COLUMNS if name not in descending
    }
    sort_exprs = (
        expr
        for name, exprs in criteria.items()
        for expr in (F.col(name).isNull(), *exprs)
    )
    return F.struct(*sort_exprs, *descending)


def _flag_duplicate_ids(trips: DataFrame) -> DataFrame:
    """Add an `id_repeats` flag that is true if another row has the same id.

    Only the ids are shuffled to find duplicates. The result is materialized so the optimizer knows how small it is.
    """
    duplicate_ids = materialize(
        trips.filter(all_not_null("id")).groupBy("id").count().filter("count > 1"),
        "repeated-ids",
    )
    flags = duplicate_ids.select("id", F.lit(True).alias("id_repeats"))
    flagged = salted_lookup_join(
        trips,
        flags,
        ["id"],
        ["start_date", "bike_id", "duration"],
        "left",
        counts=duplicate_ids,
    )
    return flagged.fillna(False, ["id_repeats"])


def deduplicate(trips: DataFrame) -> DataFrame:
    """Keep one whole row per trip id, with counts of its input rows (`copies`) and distinct `versions`.

    Rows with a null id are duplicates only if they match in every column. Rows with a unique id, the common
    case, bypass the aggregation.
    """
    flagged = _flag_duplicate_ids(trips)
    needs_dedup = all_null("id") | F.col("id_repeats")
    versions = (
        flagged.filter(needs_dedup)
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    null_id_key = F.when(all_null("id"), F.struct(*TRIP_COLUMNS))
    deduplicated = versions.groupBy("id", null_id_key).agg(
        F.min(_dedup_sort_key()).alias("best"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    unique = flagged.filter(~needs_dedup).select(*TRIP_COLUMNS, F.lit(1), F.lit(1))
    return deduplicated.select(
        *(f"best.{name}" for name in TRIP_COLUMNS), "copies", "versions"
    ).union(unique)


def write_deduplicated(trips: DataFrame, output_path: str) -> None:
    """Write the result of `deduplicate` as Parquet, overwriting any existing output."""
    replace_parquet(deduplicate(trips), output_path)


def with_faults(trips: DataFrame) -> DataFrame:
    """Add `faults`: the comma-separated codes of the validation rules a row violates; empty for a valid row."""
    has_valid_duration = F.coalesce(
        (F.col("duration") > 0) & is_finite("duration"), F.lit(False)
    )
    elapsed = seconds_between("start_date", "end_date")
    rules = {
        "no_id": null_if_empty("id").isNull(),
        "repeated_id": F.col("id_repeats") & (F.col("id") != ""),
        "no_bike": all_null("bike_id"),
        "no_station": null_if_empty("start_station_id").isNull()
        | null_if_empty("end_station_id").isNull(),
        "no_time": elapsed.isNull(),
        "bad_duration": ~has_valid_duration,
        "ends_before_start": elapsed < 0,
        "time_mismatch": has_valid_duration
        & (F.abs(elapsed - F.col("duration")) > CLOCK_TOLERANCE_SECONDS),
    }
    faults = F.concat_ws(
        ",", *(F.when(is_violated, code) for code, is_violated in rules.items())
    )
    return _flag_duplicate_ids(trips).select(*trips.columns, faults.alias("faults"))


def split_by_validity(
    trips: DataFrame, valid_path: str, quarantine_path: str, strict: bool = False
) -> None:
    """Write valid trips to `valid_path` and invalid trips, with their `faults`, to `quarantine_path`.

    In strict mode, any invalid trip fails the job before either table is written.
    """
    validated = with_faults(trips)
    invalid = validated.filter(F.col("faults") != "")
    if strict and (example := invalid.first()):
        raise BadInputError(
            f"The trip with id {example.id!r} has the faults {example.faults}"
        )
    replace_parquet(invalid, quarantine_path)
    replace_parquet(validated.filter(F.col("faults") == "").drop("faults"), valid_path)


def _as_distinct_text(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(field.dataType, FractionalType):
        return F.when(value == 0, "0").otherwise(value.cast("string"))
    return value.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact cardinality, top value count, empty string count and maximum length.

    All columns are profiled in one scan by unpivoting them into values that are pre-aggregated before the shuffle.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*map(_as_distinct_text, df.schema))).alias(
            "position", "value"
        )
    )
    # A zero-count null placeholder keeps every column in the profile even when the table is empty.
    placeholders = df.sparkSession.range(len(df.columns)).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value_counts = unpivoted.groupBy("position", "value").count().union(placeholders)

    value = F.col("value")
    position = F.col("position")
    is_string = F.lit([isinstance(field.dataType, StringType) for field in df.schema])[
        position
    ]

    def count_where(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    column_stats = value_counts.groupBy(position).agg(
        F.lit(df.columns)[position].alias("column_name"),
        F.sum("count").alias("row_count"),
        F.sum(count_where(value.isNull())).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(count_where(value.isNotNull())).alias("top_count"),
        F.when(is_string, F.sum(count_where(value == ""))).alias("empty_count"),
        F.when(is_string, F.max(F.length(value))).alias("max_length"),
    )
    return column_stats.drop("position")
