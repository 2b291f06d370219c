"""Row reshaping and message serialization and deserialization, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from spokeline.errors import SchemaConflictError
from spokeline.functions import ColumnOrName, as_column
from spokeline.functions.numbers import finite_or_null
from spokeline.functions.payloads import (
    is_object,
    parse_json_fields,
    to_json_payload,
    extract_top_level_json,
    get_typed_field,
)
from spokeline.schemas import Schema, as_struct


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the given columns or expressions, aliasing each to its key in `columns`."""
    return df.select(
        *(as_column(source).alias(name) for name, source in columns.items())
    )


def conform_to_schema(
    df: DataFrame, schema: Schema, optional: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns by name to match `schema`. Only `optional` ones may be missing; they default to null."""
    schema = as_struct(schema)
    if missing := set(schema.names).difference(df.columns, optional):
        raise SchemaConflictError(
            f"The rows lack the columns {', '.join(sorted(missing))}"
        )
    return df.to(schema)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields, preserving column order."""
    return df.select(
        *(f"`{name}`.*" if name == column else f"`{name}`" for name in df.columns)
    )


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive expression as a column that downstream filters reference instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse
    each row once per predicate. Filters on a generator's output are not pushed down.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))


def encode_messages(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `payload`. NaN and infinity become null because JSON can't represent them."""
    fields = (
        (
            finite_or_null(field.name).alias(field.name)
            if isinstance(field.dataType, FloatType | DoubleType)
            else field.name
        )
        for field in df.schema
    )
    return df.select(to_json_payload(*fields).alias("payload"))


def decode_messages(messages: DataFrame, schema: Schema) -> DataFrame:
    """Add the fields of `schema` parsed from `payload`, and an `is_object` flag for whether it is a JSON object.

    Keys are case-sensitive and unknown keys are ignored. A missing or wrongly typed field is null without
    affecting the others. All fields are null unless the payload is a complete object. No messages are dropped.
    """
    schema, members = as_struct(schema), F.col("_members")
    is_complete = is_object(members)
    fields = (
        F.when(is_complete, get_typed_field("_json", members, field)).alias(field.name)
        for field in schema
    )
    extracted = evaluate_once(messages, "_json", extract_top_level_json("payload"))
    parsed = evaluate_once(extracted, "_members", parse_json_fields("_json", schema))
    return parsed.select(*messages.columns, is_complete.alias("is_object"), *fields)
