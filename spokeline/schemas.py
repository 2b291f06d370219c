"""Explicit schema definitions. No job infers a schema from its input."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Schema = StructType | str


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def as_struct(schema: Schema) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with the given field types, appending any new fields."""
    return build_schema(**{field.name: field.dataType for field in schema} | fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


TRIP_SCHEMA = build_schema(
    id=StringType(),
    duration=FloatType(),
    start_date=TimestampType(),
    start_station_name=StringType(),
    start_station_id=StringType(),
    end_date=TimestampType(),
    end_station_name=StringType(),
    end_station_id=StringType(),
    bike_id=LongType(),
    subscription_type=StringType(),
    zip_code=StringType(),
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# Reports and live streams keep bike_id as a string to preserve values such as "007" and "B-7".
TEXT_BIKE_TRIP_SCHEMA = with_fields(TRIP_SCHEMA, bike_id=StringType())

WINNER_SCHEMA = build_schema(
    max_date=DateType(), bike_id=LongType(), max_duration=IntegerType()
)
WINNER_COLUMNS = tuple(WINNER_SCHEMA.names)
WINNER_KEY = ("max_date", "bike_id")

# Decode totals as longs so that a value that overflows the stored int can be distinguished from a missing one.
WINNER_MESSAGE_SCHEMA = with_fields(WINNER_SCHEMA, max_duration=LongType())

MESSAGE_SCHEMA = build_schema(
    partition_no=LongType(),
    offset_no=LongType(),
    sent_at=TimestampType(),
    payload=BinaryType(),
)
MESSAGE_POSITION = ("partition_no", "offset_no")
MESSAGE_ORDER = ("sent_at", "partition_no", "offset_no")

LINE_SCHEMA = build_schema(
    file_name=StringType(),
    line_no=LongType(),
    arrived_at=TimestampType(),
    line_text=StringType(),
)
LINE_POSITION = ("file_name", "line_no")
