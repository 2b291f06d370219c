"""Imputation of missing timestamps, missing stations and implausible durations from the archive's own data."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.text import null_if_empty
from spokeline.functions.times import SECOND, to_micros, seconds_between
from spokeline.operators.joins import lookup_join
from spokeline.schemas import TRIP_COLUMNS
from spokeline.session import materialize
from spokeline.sources.files import replace_parquet

MAX_PLAUSIBLE_DURATION = timedelta(weeks=1)

_STATION_COLUMNS = (
    ("start_station_id", "start_station_name"),
    ("end_station_id", "end_station_name"),
)


def _null_if_implausible(seconds: Column) -> Column:
    return F.when(
        (seconds > 0) & (seconds <= MAX_PLAUSIBLE_DURATION.total_seconds()), seconds
    )


def _repaired_time_columns() -> dict[str, Column]:
    valid_duration = _null_if_implausible(F.col("duration"))
    duration_micros = valid_duration.cast("bigint") * to_micros(SECOND)
    return {
        "duration": F.coalesce(
            valid_duration,
            _null_if_implausible(seconds_between("start_date", "end_date")).cast(
                "float"
            ),
            "duration",
        ),
        "start_date": F.coalesce(
            "start_date",
            F.timestamp_micros(F.unix_micros("end_date") - duration_micros),
        ),
        "end_date": F.coalesce(
            "end_date",
            F.timestamp_micros(F.unix_micros("start_date") + duration_micros),
        ),
    }


def _build_station_lookups(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables: station name to id (null if ambiguous), and id to its most frequent name."""
    station_structs = F.array(
        *(
            F.struct(F.col(key).alias("id"), F.col(name).alias("name"))
            for key, name in _STATION_COLUMNS
        )
    )
    stations = trips.select(F.inline(station_structs))
    pair_counts = materialize(
        stations.filter("id != '' AND name != ''").groupBy("id", "name").count(),
        "stations",
    )
    id_by_name = pair_counts.groupBy("name").agg(F.when(F.count("*") == 1, F.min("id")))
    return id_by_name, pair_counts.groupBy("id").agg(
        F.min(F.struct(-F.col("count"), "name"))["name"]
    )


def _apply_repairs(trips: DataFrame, repairs: dict[str, Column]) -> DataFrame:
    changed_columns = (
        F.when(~repairs[name].eqNullSafe(F.col(name)), name)
        for name in TRIP_COLUMNS
        if name in repairs
    )
    values = (repairs.get(name, F.col(name)).alias(name) for name in TRIP_COLUMNS)
    return trips.select(*values, F.concat_ws(",", *changed_columns).alias("repaired"))


def repair(trips: DataFrame) -> DataFrame:
    """Return all trips with repairs applied, listing the changed columns in `repaired`.

    An implausible duration is replaced by the elapsed time, and a missing start or end time is derived from a
    plausible duration. A missing station id is looked up by name and vice versa; only trips missing one of those
    are joined. Each rule is evaluated against the original values.
    """
    id_by_name, name_by_id = _build_station_lookups(trips)
    has_missing_station = reduce(
        or_,
        (
            null_if_empty(column).isNull()
            for station in _STATION_COLUMNS
            for column in station
        ),
    )
    incomplete = trips.filter(has_missing_station)
    station_repairs = {}
    for id_column, name_column in _STATION_COLUMNS:
        for lookup_df, join_key, target_column in (
            (id_by_name, name_column, id_column),
            (name_by_id, id_column, name_column),
        ):
            incomplete = lookup_join(
                incomplete,
                lookup_df.toDF(join_key, f"known_{target_column}"),
                [join_key],
                "left",
            )
            station_repairs[target_column] = F.coalesce(
                null_if_empty(target_column), f"known_{target_column}", target_column
            )
    return _apply_repairs(
        trips.filter(~has_missing_station), _repaired_time_columns()
    ).union(_apply_repairs(incomplete, _repaired_time_columns() | station_repairs))


def write_repaired(trips: DataFrame, output_path: str) -> None:
    """Write the result of `repair` as Parquet, overwriting any existing output."""
    replace_parquet(repair(trips), output_path)
