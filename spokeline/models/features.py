"""Trip features shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName
from spokeline.functions.times import DAY, hour_of_day, is_weekend


def time_slot(timestamp: ColumnOrName) -> Column:
    """Return the hour of day as 0 to 23 on weekdays and 24 to 47 on weekends, which have a different usage pattern."""
    return hour_of_day(timestamp) + F.when(is_weekend(timestamp), 24).otherwise(0)


def has_plausible_duration() -> Column:
    """Return whether a trip's duration is positive and at most one day."""
    return (F.col("duration") > 0) & (F.col("duration") <= DAY.total_seconds())


def is_round_trip() -> Column:
    """Return whether a trip starts and ends at the same station, or false if either station is null."""
    return F.coalesce(
        F.col("start_station_id") == F.col("end_station_id"), F.lit(False)
    )
