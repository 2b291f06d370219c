"""Timestamp parsing and UTC date and time arithmetic."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, as_column

# Timestamp format of incoming CSV files: month/day/year hour:minute, with optional zero padding.
CSV_TIME_FORMAT = "M/d/y H:m"

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's parser overflows on very long years instead of returning null, so validate the format first.
_CSV_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}\z"
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][X]"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_period_index(time: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(time)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_period_index(time, DAY).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(epoch_period_index(time, HOUR) * to_micros(HOUR))


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * to_micros(DAY))


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(epoch_period_index(time, HOUR), F.lit(24)).cast("int")


def is_weekend(time: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_day(time)) >= 5


def shift_timestamp(time: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by exactly `offset`. Unlike adding a day interval, this is unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including fractions; negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def parse_timestamp(text: ColumnOrName, time_format: str = CSV_TIME_FORMAT) -> Column:
    """Parse a timestamp without a time zone as UTC, returning null if it is malformed or out of range."""
    text = as_column(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{time_format}X"))
    return (
        F.when(text.rlike(_CSV_TIME_PATTERN), parsed)
        if time_format == CSV_TIME_FORMAT
        else parsed
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or a UTC offset, returning null for any other input."""
    text = as_column(text)
    # Casting is several times faster than the formatter, but doesn't support timestamps without seconds.
    parsed = F.coalesce(
        text.try_cast("timestamp"), F.try_to_timestamp(text, F.lit(_ISO_TIME_FORMAT))
    )
    return F.when(text.rlike(_ISO_TIME_PATTERN), parsed)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
