"""Serialization and parsing of UTF-8 JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from spokeline.functions import ColumnOrName, as_column
from spokeline.functions.numbers import INT_MAX, finite_or_null
from spokeline.functions.times import parse_iso_date, parse_iso_timestamp
from spokeline.schemas import build_schema

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(INT_MAX)),
}

# Two limits of Spark's JSON parser are not configurable: the nesting depth of a parsed (not skipped) value, and the
# key length. Input of up to this many bytes cannot hit either limit.
_MAX_SAFE_JSON_BYTES = 1000
_STRING_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_KEY_TRUNCATION_PATTERN = rf"""("{_STRING_CHAR_PATTERN}{{0,1000}}+)(?:{_STRING_CHAR_PATTERN}*+(?="\s*+:)|({_STRING_CHAR_PATTERN}*+))("?)"""
_BRACKET_SEGMENT_PATTERN = r"""[\[\]{}](?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)*+"""

_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def payload_text(payload: ColumnOrName) -> Column:
    """Decode the payload as a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def to_json_payload(*fields: ColumnOrName) -> Column:
    """Serialize fields as a compact UTF-8 JSON object, omitting nulls. Timestamps are UTC with millisecond precision."""
    return F.to_json(
        F.struct(*fields), {"timeZone": "UTC", "ignoreNullFields": "true"}
    ).cast("binary")


def extract_top_level_json(payload: ColumnOrName) -> Column:
    """Return the payload as JSON whose top-level values `parse_json_fields` can read within the parser's limits.

    In large objects, nested values are replaced with empty arrays and long keys are truncated. The text is split
    into segments at each bracket; the kth closing bracket returns to the top level if 2k brackets precede it.
    """
    text = payload_text(payload)
    segments = F.regexp_extract_all(
        _truncate_long_keys(text), F.lit(_BRACKET_SEGMENT_PATTERN), 0
    )
    indexed = F.transform(
        segments, lambda seg, pos: F.struct(seg.alias("text"), pos.alias("place"))
    )
    closing = F.filter(
        indexed,
        lambda seg: F.substring(seg["text"], 1, 1).isin("]", "}") | (seg["place"] == 0),
    )
    top_level = F.filter(
        closing, lambda seg, num_closed: seg["place"] == 2 * num_closed
    )
    fragments = F.transform(top_level, lambda seg: F.substr(seg["text"], F.lit(2)))
    pruned_json = F.concat(F.lit("{"), F.array_join(fragments, "[]"), F.lit("}"))
    return F.when(F.length(payload) <= _MAX_SAFE_JSON_BYTES, text).when(
        infer_json_type(text) == "object", pruned_json
    )


def _truncate_long_keys(text: Column) -> Column:
    truncated = F.regexp_replace(text, _KEY_TRUNCATION_PATTERN, "$1$2$3")
    return F.when(F.octet_length(text) <= _MAX_SAFE_JSON_BYTES, text).otherwise(
        truncated
    )


def parse_json_fields(text: ColumnOrName, schema: StructType) -> Column:
    """Parse only the fields in `schema` from `extract_top_level_json` output, for use with `get_typed_field`.

    Values are read as strings, or as variants where `schema` declares them. Type conversion therefore cannot fail,
    so the struct is flagged as a corrupt record only if the payload itself is malformed.
    """
    raw_types = {
        field.name: (
            field.dataType if isinstance(field.dataType, VariantType) else StringType()
        )
        for field in schema
    }
    return F.from_json(
        text,
        build_schema(**raw_types, **{_CORRUPT_RECORD_COLUMN: StringType()}),
        _STRICT_JSON_OPTIONS,
    )


def is_object(parsed_fields: Column) -> Column:
    """Check whether a `parse_json_fields` result came from a complete JSON object."""
    return parsed_fields.isNotNull() & parsed_fields[_CORRUPT_RECORD_COLUMN].isNull()


def get_json_field(text: ColumnOrName, key: str) -> Column:
    """Return the value of `key` in `extract_top_level_json` output as a variant."""
    return parse_json_fields(text, build_schema(**{key: VariantType()}))[key]


def is_json_string(value: ColumnOrName) -> Column:
    """Check whether a variant holds a string."""
    return F.schema_of_variant(value) == "STRING"


def get_typed_field(
    text: ColumnOrName, parsed_fields: Column, field: StructField
) -> Column:
    """Return a field from `parse_json_fields` as its declared type, without coercion: a quoted number is null.

    String fields accept JSON strings and integers. The JSON is reparsed only when a value's type is ambiguous,
    such as "true" or a number that also appears quoted somewhere in the payload.
    """
    text = as_column(text)
    value = parsed_fields[field.name]
    data_type = field.dataType
    if isinstance(data_type, TimestampType):
        return parse_iso_timestamp(value)
    if isinstance(data_type, DateType):
        return parse_iso_date(value)
    is_string = is_json_string(get_json_field(text, field.name))
    if isinstance(data_type, StringType):
        return F.when(value.isNull() | ~_may_be_non_text_json(value) | is_string, value)
    if isinstance(data_type, NumericType):
        might_be_quoted = text.contains(
            F.concat(F.lit('"'), value, F.lit('"'))
        ) | text.contains(r"\u")
        number = value.try_cast(data_type)
        number = (
            finite_or_null(number) if isinstance(data_type, FractionalType) else number
        )
        return F.when(value.isNull() | ~might_be_quoted | ~is_string, number)
    raise TypeError(f"Messages have no fields of type {data_type.simpleString()}")


def _may_be_non_text_json(value: Column) -> Column:
    """Check whether a parsed string could come from a JSON boolean, array, object or floating-point number."""
    first_char = F.substring(value, 1, 1)
    is_float = first_char.between("-", "9") & (
        value.contains(".") | value.contains("e") | value.contains("E")
    )
    return value.isin("true", "false") | first_char.isin('"', "[", "{") | is_float


def infer_json_type(text: Column) -> Column:
    """Return the JSON type (object, array, string, number, boolean or null), or "invalid" for malformed input.

    Spark's parser ignores anything after the first value, so the text's own hash, which it can't contain, is
    appended as a sentinel. The text is embedded as both an array element and an object member because only a
    single value is valid in both positions. The parser skips both copies, which avoids recursion.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.format_string(
        '{"element":[%1$s],"member":%1$s,"mark":%2$s}',
        _truncate_long_keys(text),
        sentinel,
    )
    is_valid = F.from_json(wrapped, "mark bigint", _STRICT_JSON_OPTIONS)[
        "mark"
    ].eqNullSafe(sentinel)
    json_type = F.when(text.isNull() | ~is_valid, "invalid")
    first_char = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == char, type_name)
    return json_type.otherwise("number")


def compact_json(text: Column) -> Column:
    """Minify valid JSON by removing whitespace outside strings. Numbers keep their full precision."""
    return F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|\s+', "$1")
