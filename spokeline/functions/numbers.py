"""Numeric parsing and safe narrowing casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, as_column

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INTEGER_RANGES = {"int": (INT_MIN, INT_MAX), "bigint": (-(2**63), 2**63 - 1)}

# A plain cast would also accept "1d", "12f" and "0x1p3".
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Uses plain comparisons to allow Parquet predicate pushdown."""
    number = as_column(number)
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), as_column(number))


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse `text` as a finite decimal number, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
    )


def truncate_to_int(number: ColumnOrName, data_type: str = "int") -> Column:
    """Truncate toward zero and clamp to the range of `data_type` ("int" or "bigint"). Return null for NaN."""
    number = as_column(number)
    min_value, max_value = _INTEGER_RANGES[data_type]
    clamped = F.when(number < 0, min_value).when(
        (number > 0) & ~F.isnan(number), max_value
    )
    return F.coalesce(number.try_cast(data_type), clamped)
