"""Column expressions that format a surrogate value to match the entity mention it replaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.llm.entities import (
    IPV6_GROUP_PATTERN,
    NUMBER_KINDS,
    NUMBER_CHAR_PATTERN,
    STREET_PART_PATTERN,
    infer_date_order,
    strip_number_formatting,
)


def interleave_text(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of `segments` and `insertions`. The arrays may differ in length."""
    return F.array_join(
        F.zip_with(
            segments,
            insertions,
            lambda segment, insertion: F.concat_ws("", segment, insertion),
        ),
        "",
    )


def format_surrogate(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Format `surrogate` with the punctuation, country code, field order and case of `mention`."""
    unformatted = strip_number_formatting(mention)
    number = F.concat(
        F.left(unformatted, F.length(unformatted) - F.length(surrogate)), surrogate
    )
    is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
    case_matched = F.when(is_uppercase, F.upper(surrogate)).otherwise(surrogate)
    return (
        F.when(
            kind.isin(*NUMBER_KINDS),
            interleave_text(F.split(mention, NUMBER_CHAR_PATTERN), F.split(number, "")),
        )
        .when(kind == "name", F.initcap(surrogate))
        .when(kind == "email", case_matched)
        .when(
            kind == "mac",
            F.replace(case_matched, F.lit(":"), F.substring(mention, 3, 1)),
        )
        .when(
            kind == "ipv6",
            interleave_text(
                F.split(mention, IPV6_GROUP_PATTERN),
                F.array_remove(F.split(case_matched, ":"), "0"),
            ),
        )
        .when(
            kind == "street",
            interleave_text(
                F.split(mention, STREET_PART_PATTERN),
                F.split(F.initcap(surrogate), " "),
            ),
        )
        .when(kind == "birth_date", _format_date_like(surrogate, mention))
        .otherwise(surrogate)
    )


def _format_date_like(iso_date: Column, mention: Column) -> Column:
    is_unpadded = mention.rlike(r"\b\d\b")
    parts = F.split(
        F.when(is_unpadded, F.replace(iso_date, F.lit("-0"), F.lit("-"))).otherwise(
            iso_date
        ),
        "-",
    )
    ordered_parts = F.transform(
        infer_date_order(mention), lambda index: F.get(parts, index)
    )
    return interleave_text(
        ordered_parts, F.regexp_extract_all(mention, F.lit(r"\D"), 0)
    )
