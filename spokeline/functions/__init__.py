"""Column expressions that run in the JVM, never raise on invalid values and ignore the session time zone."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def all_null(*names: str) -> Column:
    """Return a predicate that all columns are null."""
    return reduce(and_, (F.col(name).isNull() for name in names))
