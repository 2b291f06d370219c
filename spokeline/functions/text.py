"""Splitting, joining, parsing and normalizing text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, TimestampType

from spokeline.functions import ColumnOrName, as_column
from spokeline.functions.numbers import parse_number
from spokeline.functions.times import CSV_TIME_FORMAT, parse_timestamp

# Literals that Spark's CSV writer emits for non-finite numbers, accepted so that exports round-trip.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is empty or whitespace-only, using the same rule as Spark's CSV reader for blank lines."""
    return ~as_column(text).rlike(r"[^\x00-\x20]")


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(as_column(text), F.lit(""))


def replace_line_breaks(text: ColumnOrName) -> Column:
    """Replace each carriage return or line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def trim_and_lowercase(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    return F.lower(null_if_empty(F.trim(text)))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC using the ICU library that Spark bundles for collations."""
    text = as_column(text)
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(text.isNotNull(), normalized)


def split_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Split on every separator, keeping empty fields. Quotes are treated as ordinary characters."""
    return F.split(
        line, "".join(char if char.isalnum() else f"\\{char}" for char in separator), -1
    )


def join_fields(*fields: ColumnOrName, separator: str = ",") -> Column:
    """Join values into a delimited line without quoting. Nulls become empty fields."""
    return F.concat_ws(
        separator,
        *(F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields),
    )


def parse_field(
    text: ColumnOrName, data_type: DataType, time_format: str = CSV_TIME_FORMAT
) -> Column:
    """Parse a text field as `data_type`, returning null if parsing fails."""
    if isinstance(data_type, StringType):
        return as_column(text)
    if isinstance(data_type, TimestampType):
        return parse_timestamp(text, time_format)
    if isinstance(data_type, FloatType | DoubleType):
        non_finite = F.when(
            as_column(text).isin(*_NON_FINITE_LITERALS),
            as_column(text).try_cast(data_type),
        )
        return F.coalesce(parse_number(text, data_type.simpleString()), non_finite)
    return as_column(text).try_cast(data_type)
